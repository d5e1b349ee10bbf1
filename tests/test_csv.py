"""Tests for ingesting CSV extracts and exporting the cleaned table to CSV."""

import csv
import re
from datetime import date
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.builders import write_tables
from tests.comparison import assert_same_rows, fetch_sql_rows
from tillwright import schema
from tillwright.plans.csv_exchange import ingest_csv_lines
from tillwright.queries import common_sql, files
from tillwright.sinks.csv_files import read_csv, write_csv
from tillwright.sources.csv_extracts import HEADER, parse_lines, read_csv_folder

# Synthetic record.
VALID_LINE = "1,Name A,a@example.com,555,Oldtown,1,laptop,elec,9.5,2,0,45292,Card,successful,Online"


def parse_naively(line):
    """Parse a CSV line in plain Python and return its status and values (empty if invalid)."""
    fields = next(csv.reader([line]), [])
    if len(fields) != len(schema.BUSINESS_COLUMNS):
        return "field_count", {}
    values = {
        name: field for name, field in zip(schema.BUSINESS_COLUMNS, fields) if field
    }
    for name, field in values.items():
        if schema.BUSINESS_COLUMNS[name] == "bigint":
            if not re.fullmatch(r"-?\d+", field) or not -(2**63) <= int(field) < 2**63:
                return "bad_number", {}
            values[name] = int(field)
        elif schema.BUSINESS_COLUMNS[name] == "double":
            if not re.fullmatch(r"-?\d+(\.\d+)?", field):
                return "bad_number", {}
            values[name] = float(field)
    is_serial_date = re.fullmatch(
        r" *-?\d+(\.\d+)? *", values.get("transaction_date", "")
    )
    return "ok", values | {"date_kind": "float" if is_serial_date else "str"}


def test_ingest_matches_python_csv_reader(spark, data_dir, tmp_path):
    lines = [
        line for line in fetch_sql_rows(data_dir, "FROM csv_lines") if line[2] != HEADER
    ]
    parsed = [parse_naively(text) for *_, text in lines]
    typed_rows = fetch_sql_rows(
        write_tables(tmp_path, retail_data1=[values for _, values in parsed]),
        f"""{common_sql.WITH_TABLES} SELECT {common_sql.BUSINESS_COLUMNS}
        FROM (SELECT * REPLACE (day AS transaction_date) FROM raw) ORDER BY row_seq""",
    )
    expected = [
        (*line[:2], status, *row)
        for line, (status, _), row in zip(lines, parsed, typed_rows)
    ]
    assert_same_rows(files.csv_extract_ingest(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("name", "status", "value"),
    [
        ('"never closed', "field_count", None),
        ('"closed" early', "field_count", None),
        ('5" disk', "ok", '5" disk'),
        ('"back\\"', "ok", "back\\"),
        ('"' + 'a,""' * 50_000 + '"', "ok", 'a,"' * 50_000),
    ],
    ids=["open quote", "text after quote", "inner quote", "backslash", "very long"],
)
def test_handles_quoting_edge_cases(spark, name, status, value):
    line = (1, "a.csv", VALID_LINE.replace("Name A", name))
    parsed_df = parse_lines(
        spark.createDataFrame([line], schema.to_ddl(schema.CSV_LINE_COLUMNS))
    )
    assert parsed_df.select("status", "customer_name").collect() == [(status, value)]


def test_ingest_preserves_line_order_across_file_splits(
    spark, configure, tmp_path, output_dir
):
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    folder = tmp_path / "extracts"
    folder.mkdir()
    valid_lines = [f"{transaction_id}{VALID_LINE[1:]}" for transaction_id in range(100)]
    (folder / "a.csv").write_bytes(
        "\r\n".join(["\ufeff" + HEADER, *valid_lines]).encode()
    )
    (folder / "b.csv").write_text(f"{HEADER}\n\nx{VALID_LINE}\n")

    tables = ingest_csv_lines(read_csv_folder(spark, str(folder)), output_dir)
    rows = tables.read("transactions").orderBy("line_id").collect()
    assert [row.transaction_id for row in rows] == list(range(100))
    assert {(row.transaction_date, row.purchase_location) for row in rows} == {
        (date(2024, 1, 1), "Online")
    }
    quarantined = {
        (Path(row.file_name).name, row.line_text, row.status)
        for row in tables.read("quarantine").collect()
    }
    assert quarantined == {
        ("b.csv", "", "field_count"),
        ("b.csv", f"x{VALID_LINE}", "bad_number"),
    }


edge_case_text = (
    st.none()
    | st.text(' \t\r\n,"\\#N\ufeff\u00a0é📦', max_size=6)
    | st.text(max_size=20)
)
edge_case_rows = st.tuples(
    edge_case_text,
    st.none() | st.integers(-(2**63), 2**63 - 1),
    st.none() | st.floats(allow_nan=False),
    st.none() | st.dates(date(1677, 9, 22), date(2262, 4, 11)),
    edge_case_text,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(edge_case_rows, min_size=1, max_size=60))
@example(
    rows=[
        (text, None, None, None, text)
        for text in (None, "", " ", "\r", "\r\n", '""', "#", "\0", "x" * 50_000)
    ]
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, rows):
    source_df = spark.createDataFrame(
        rows, "a string, id bigint, amount double, day date, z string"
    )
    folder = str(tmp_path_factory.mktemp("export") / "csv")
    write_csv(source_df.coalesce(2), folder)
    result_df = read_csv(spark, folder, source_df.schema)
    assert sorted(map(repr, result_df.collect())) == sorted(
        map(repr, source_df.collect())
    )
