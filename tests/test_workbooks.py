"""Tests for reading, validating, reporting on and writing XLSX workbooks."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.builders import arrow_table, sale, workbook_upload, write_tables
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.workbook_files import (
    RawCell,
    read_naively,
    sheet,
    workbook,
    workbook_parts,
    zip_parts,
)
from tillwright import schema
from tillwright.plans.report import REPORT_TABLES
from tillwright.plans.workbook_export import REPORTS, export_workbook_reports
from tillwright.plans.workbooks import ingest_workbooks, run_workbook_reports
from tillwright.queries import common_sql, files, profiling, reports, streams
from tillwright.sinks.xlsx_files import as_cells, write_workbooks
from tillwright.sources.workbooks import (
    read_workbook_folder,
    parse_sheet_rows,
    extract_transaction_rows,
)
from tillwright.sources.xlsx import UnreadableWorkbookError, Workbook
from tillwright.storage.files import Location

SHEET_COLUMNS = {
    "product_details": schema.CATALOGUE_COLUMNS,
    "retail_data1": schema.BUSINESS_COLUMNS,
    "retail_data2": schema.BUSINESS_COLUMNS,
}
VERDICT_SQL = f"""{common_sql.WITH_TABLES}
SELECT CASE WHEN bool_or({common_sql.FAILS_CLEANING_GATE}) THEN 'cleaning_gate'
            WHEN bool_or({common_sql.IS_UNMATCHED}) THEN 'enrichment_gate' ELSE 'ok' END,
       count(*), count(DISTINCT transaction_id), {common_sql.money_sum()} FROM sales"""


def read_expected_workbooks(data_dir):
    uploads = fetch_sql_rows(data_dir, "SELECT workbook_id, file_bytes FROM workbooks")
    return {workbook_id: read_naively(content) for workbook_id, content in uploads}


def expected_sheet_records(book, sheet_name):
    """Yield a sheet's rows as typed records."""

    def cast_value(value, data_type):
        if data_type == "string":
            return None if value is None else str(value)
        if type(value) is int:
            return value if data_type == "bigint" else float(value)
        return value if type(value) is float and data_type == "double" else None

    rows = dict((book or {}).get(sheet_name, {}))
    header = rows.pop(1, {})
    for row_number, cells in rows.items():
        values = {title: cells.get(column) for column, title in header.items()}
        raw_date = values.get("transaction_date")
        columns = {
            title: cast_value(values.get(title), data_type)
            for title, data_type in SHEET_COLUMNS[sheet_name].items()
        }
        yield {
            "row_seq": row_number,
            **columns,
            "date_kind": "null" if raw_date is None else type(raw_date).__name__,
        }


def write_workbook_tables(book, tmp_path_factory):
    tables = {name: list(expected_sheet_records(book, name)) for name in SHEET_COLUMNS}
    return write_tables(tmp_path_factory.mktemp("workbook"), **tables)


def expected_workbook_verdict(book, tmp_path_factory):
    """Return a workbook's status and totals by running the main job's SQL on it in isolation."""
    product_ids = [
        row["product_id"] for row in expected_sheet_records(book, "product_details")
    ]
    if book is None:
        status = "unreadable"
    elif set(SHEET_COLUMNS) - set(book):
        status = "missing_sheet"
    elif any(
        set(required) - set(book[name].get(1, {}).values())
        for name, required in SHEET_COLUMNS.items()
    ):
        status = "missing_column"
    elif len(set(product_ids) - {None}) < len(product_ids):
        status = "bad_product_key"
    else:
        ((status, *totals),) = fetch_sql_rows(
            write_workbook_tables(book, tmp_path_factory), VERDICT_SQL
        )
    return (status, *totals) if status == "ok" else (status, None, None, None)


def test_ingest_matches_reference_reader(spark, data_dir):
    expected = [
        (workbook_id, name, *row.values())
        for workbook_id, book in read_expected_workbooks(data_dir).items()
        for name in schema.EXTRACTS
        for row in expected_sheet_records(book, name)
    ]
    assert_same_rows(files.workbook_ingest(spark, data_dir), expected)


def test_reports_missing_sheets(spark, data_dir):
    expected = []
    for workbook_id, book in read_expected_workbooks(data_dir).items():
        missing = (
            None
            if book is None
            else ",".join(name for name in SHEET_COLUMNS if name not in book)
        )
        expected.append((workbook_id, book is not None, missing, missing == ""))
    assert_same_rows(files.missing_sheets(spark, data_dir), expected)


def test_schema_profile(spark, data_dir):
    expected = []
    for workbook_id, book in read_expected_workbooks(data_dir).items():
        for name, rows in (book or {}).items():
            for column, title in rows.pop(1, {}).items():
                values = [cells.get(column) for cells in rows.values()]
                value_types = "+".join(
                    sorted(
                        {type(value).__name__ for value in values if value is not None}
                    )
                )
                inferred_type = {"": "empty", "float+int": "float"}.get(
                    value_types, "mixed" if "+" in value_types else value_types
                )
                expected.append(
                    (
                        workbook_id,
                        name,
                        column,
                        title,
                        len(values),
                        values.count(None),
                        inferred_type,
                    )
                )
    assert_same_rows(files.workbook_schema_profile(spark, data_dir), expected)


def test_quality_report_matches_sql_per_workbook(spark, odd_dir, tmp_path_factory):
    expected = []
    for workbook_id, book in read_expected_workbooks(odd_dir).items():
        workbook_dir = write_workbook_tables(book, tmp_path_factory)
        for metric, value in fetch_sql_rows(
            workbook_dir, profiling.RAW_QUALITY_REPORT_SQL
        ):
            if book is None:
                expected.append((workbook_id, "unreadable", metric, None))
            else:
                status = (
                    "missing_sheet" if set(SHEET_COLUMNS) - set(book) else "complete"
                )
                expected.append((workbook_id, status, metric, value))
    assert_same_rows(files.workbook_quality_report(spark, odd_dir), expected)


def expected_workbook_profile(book):
    if book is None:
        yield None, "unreadable", None, None, 1
        return
    for name in SHEET_COLUMNS:
        if name not in book:
            yield name, "missing_sheet", None, None, 1
            continue
        header = {title: column for column, title in book[name].get(1, {}).items()}
        rows = [
            {
                title: book[name][record["row_seq"]].get(column)
                for title, column in header.items()
            }
            | {title: record[title] for title in SHEET_COLUMNS[name] if title in header}
            for record in expected_sheet_records(book, name)
        ]
        yield name, "row_count", None, None, len(rows)
        yield name, "duplicate_rows", None, None, len(rows) - len(set(map(str, rows)))
        for title in header:
            values = [row[title] for row in rows]
            yield name, "null_count", title, None, values.count(None)
            yield name, "unique_count", title, None, len(set(values))
            if title == "transaction_id":
                yield name, "duplicate_key_rows", None, None, len(rows) - len(
                    set(values)
                )
    combined_rows = [
        row for name in schema.EXTRACTS for row in expected_sheet_records(book, name)
    ]
    for title in ("category", "city", "payment_method", "payment_status", "date_kind"):
        for value, count in Counter(row[title] for row in combined_rows).items():
            yield "combined", "frequency", title, value, count


def test_profile_matches_reference_counts(spark, data_dir):
    books = read_expected_workbooks(data_dir)
    expected = [
        (key, *metric)
        for key, book in books.items()
        for metric in expected_workbook_profile(book)
    ]
    assert_same_rows(files.workbook_profile_run(spark, data_dir), expected)


def test_gate_report_lists_failure_reasons_per_workbook(
    spark, odd_dir, tmp_path_factory
):
    actual = files.workbook_gate_report(spark, odd_dir).collect()
    books = read_expected_workbooks(odd_dir)
    verdicts = {
        key: expected_workbook_verdict(book, tmp_path_factory)
        for key, book in books.items()
    }
    assert {row[:2] for row in actual} == {
        (key, verdict[0]) for key, verdict in verdicts.items()
    }

    def get_findings(workbook_id):
        rows = [row for row in actual if row.workbook_id == workbook_id]
        return len(rows), {
            (row.finding, row.item): row.value for row in rows if row.value
        }

    assert get_findings(1) == (10, {("final_rows", None): 3})
    assert get_findings(4) == (1, {("unreadable", None): 1})
    assert get_findings(6) == (10, {})
    assert get_findings(9) == (1, {("missing_sheet", "retail_data2"): 1})
    assert (
        get_findings(10)[0] == 13
        and ("missing_column", "retail_data1.city") in get_findings(10)[1]
    )
    assert get_findings(12) == (1, {("bad_product_key", "1"): 2})
    assert get_findings(13) == (1, {("bad_product_key", None): 1})
    metrics = ["final_rows", "unmatched_rows", "std_category_null_rows"]
    unmatched = {
        ("unmatched_product_id", "1"): 1,
        **{(name, None): 1 for name in metrics},
    }
    assert get_findings(14) == (11, unmatched)


@pytest.mark.parametrize(
    "query",
    [
        files.missing_sheets,
        files.workbook_ingest,
        files.workbook_schema_profile,
        files.workbook_quality_report,
        files.workbook_etl_run,
        files.workbook_report_export,
        streams.stream_workbook_intake,
    ],
)
def test_bad_workbooks_do_not_affect_valid_workbook(spark, tmp_path_factory, query):
    # The out-of-range addresses and the barcodes entered as amounts are synthetic test data.
    parts = workbook_parts({"retail_data1": sheet([sale(1)])})
    name = "xl/worksheets/sheet1.xml"
    contents = [
        workbook([sale(1), sale(2)]),
        zip_parts(parts | {name: parts[name].replace('"A1"', '"ZZZZZZZZ1"')}),
        zip_parts(
            parts | {name: parts[name].replace('<row r="2"', f'<row r="{"9" * 20}"')}
        ),
        workbook([sale(n, price=4006381333931, quantity=2**62) for n in (1, 2)]),
    ]
    uploads = [
        workbook_upload(workbook_id, content)
        for workbook_id, content in enumerate(contents)
    ]
    isolated_rows, batch_rows = (
        query(
            spark, write_tables(tmp_path_factory.mktemp("uploads"), workbooks=batch)
        ).collect()
        for batch in (uploads[:1], uploads)
    )
    assert isolated_rows
    assert_same_rows([row for row in batch_rows if row.workbook_id == 0], isolated_rows)
    if query is files.workbook_etl_run:
        assert [row.status for row in sorted(batch_rows)] == [
            "ok",
            "unreadable",
            "unreadable",
            "ok",
        ]
        assert max(batch_rows).total_revenue == pytest.approx(4006381333931 * 2**63)


def test_etl_run_matches_main_job_per_workbook(spark, data_dir, tmp_path_factory):
    books = read_expected_workbooks(data_dir)
    expected = [
        (key, *expected_workbook_verdict(book, tmp_path_factory))
        for key, book in books.items()
    ]
    assert_same_rows(files.workbook_etl_run(spark, data_dir), expected)


def test_edge_case_workbooks_cover_every_status(odd_dir, tmp_path_factory):
    statuses = {
        expected_workbook_verdict(book, tmp_path_factory)[0]
        for book in read_expected_workbooks(odd_dir).values()
    }
    assert len(statuses) == 7


def test_export_matches_main_job_per_workbook(spark, data_dir, tmp_path_factory):
    expected = [
        (workbook_id, REPORT_TABLES.index(name) + 1, name, row_count, revenue)
        for workbook_id, book in read_expected_workbooks(data_dir).items()
        if expected_workbook_verdict(book, tmp_path_factory)[0] == "ok"
        for name, row_count, revenue, _ in fetch_sql_rows(
            write_workbook_tables(book, tmp_path_factory),
            reports.REPORT_RECONCILIATION_SQL,
        )
    ]
    assert_same_rows(files.workbook_report_export(spark, data_dir), expected)


def test_intake_deduplicates_uploads_by_content(spark, data_dir):
    uploads = fetch_sql_rows(
        data_dir,
        "SELECT workbook_id, file_bytes FROM workbooks ORDER BY uploaded_at, 1",
    )
    first_id_by_content, expected = {}, []
    for workbook_id, content in uploads:
        book, original_id = read_naively(content), first_id_by_content.setdefault(
            content, workbook_id
        )
        if original_id != workbook_id:
            expected.append((workbook_id, "duplicate", original_id, 0))
        elif book is None or set(SHEET_COLUMNS) - set(book):
            expected.append(
                (
                    workbook_id,
                    "unreadable" if book is None else "missing_sheet",
                    None,
                    0,
                )
            )
        else:
            row_count = sum(
                len(list(expected_sheet_records(book, name)))
                for name in schema.EXTRACTS
            )
            expected.append((workbook_id, "loaded", None, row_count))
    assert_same_rows(streams.stream_workbook_intake(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ('t="s"><v>0</v>', ("str", " shared ")),
        ('t="s"><v>1</v>', ("str", "rich text")),
        ('t="s"><v>9</v>', None),
        (
            't="inlineStr"><is><t>a_x000D_b _x005F_x0041_</t></is>',
            ("str", "a\rb _x0041_"),
        ),
        ('t="inlineStr"><is><t></t></is>', None),
        ('t="str"><f>A1</f><v>cached</v>', ("str", "cached")),
        ("><f>1+1</f><v>2</v>", ("int", "2")),
        ("><f>1+1</f>", None),
        ('t="e"><v>#DIV/0!</v>', None),
        ('t="b"><v>0</v>', ("bool", "False")),
        ("><v>9007199254740993</v>", ("int", "9007199254740993")),
        ("><v>5.550100001E9</v>", ("int", "5550100001")),
        ("><v>0.10000000000000001</v>", ("float", "0.1")),
        ("><v>1E-7</v>", ("float", "0.0000001")),
        ('s="4"><v>45292.5</v>', ("float", "45292.5")),
        ('s="1"><v>45292</v>', ("datetime", "2024-01-01 00:00:00")),
        ('s="3"><v>45292.9999999</v>', ("datetime", "2024-01-02 00:00:00")),
        ('s="2"><v>1.5</v>', ("datetime", "1900-01-01 12:00:00")),
        ('s="1"><v>1E20</v>', None),
        ('t="d"><v>2024-01-01T10:00:00.6Z</v>', ("datetime", "2024-01-01 10:00:01")),
    ],
)
def test_parses_cell_types(stored, expected):
    shared_strings = [
        "<t> shared </t>",
        "<r><t>rich </t></r><r><t>text</t></r><rPh><t>reading</t></rPh>",
    ]
    book = Workbook(
        zip_parts(workbook_parts({"only": [[RawCell(stored)]]}, shared=shared_strings))
    )
    assert dict(book.rows("only"))[1].get(1) == expected


def test_reads_1904_dates_and_cells_without_addresses():
    parts = workbook_parts({"only": []}, from_1904=True)
    rows_xml = '<sheetData><row/><row><c/><c s="1"><v>43830</v></c></row>'
    sheet_path = "xl/worksheets/sheet1.xml"
    parts[sheet_path] = parts[sheet_path].replace("<sheetData>", rows_xml)
    expected = [(1, {}), (2, {2: ("datetime", "2024-01-01 00:00:00")})]
    assert list(Workbook(zip_parts(parts)).rows("only")) == expected


@pytest.mark.parametrize("part", workbook_parts({"only": []}))
def test_corrupt_or_missing_part_raises_unreadable_error(part):
    # The corruption is synthetic: the part is either truncated or removed.
    parts = workbook_parts({"only": [["header"], ["value"]]})
    for corrupt_parts in (
        parts | {part: parts[part][:-5]},
        {name: parts[name] for name in parts.keys() - {part}},
    ):
        with pytest.raises(UnreadableWorkbookError):
            Workbook(zip_parts(corrupt_parts))


def test_cells_are_matched_by_header_and_cast_to_column_type(spark):
    rows = [
        ["quantity", None, "price", "city", "Phone", "transaction_date", "city"],
        [2.5, "no header", "N/A", 12.0, 555, True, "second city"],
        None,
        [],
        ["3", None, True, " NA", None, "nan"],
    ]
    uploads = spark.createDataFrame(
        arrow_table("workbooks", [workbook_upload(1, workbook(retail_data1=rows))])
    )
    transactions = extract_transaction_rows(parse_sheet_rows(uploads))
    assert transactions.select(
        "row_seq", "quantity", "price", "city", "phone", "date_kind"
    ).collect() == [
        (2, None, None, "12", None, "bool"),
        (4, None, None, None, None, "null"),
        (5, 3, None, " NA", None, "null"),
    ]


def test_jobs_read_workbook_folder_and_overwrite_output(spark, tmp_path, output_dir):
    folder = tmp_path / "uploads"
    (folder / "branch").mkdir(parents=True)
    (folder / "branch" / "sound.XLSX").write_bytes(workbook([sale(1), sale(2)]))
    (folder / "refused.xlsx").write_bytes(workbook([sale(1, payment_status="failed")]))
    (folder / "broken.xlsx").write_bytes(b"made-up damage")
    (folder / "empty.xlsx").touch()
    for name in ("_branch.xlsx", "branch/.hidden.xlsx", "_a=b.xlsx"):
        (folder / name).write_bytes(workbook([sale(1, category=None)], products=[]))
    (folder / "notes.txt").write_text("not a workbook")
    uploads = read_workbook_folder(spark, str(folder))

    raw = ingest_workbooks(uploads, output_dir)
    unreadable = {
        Path(row.file_name).name for row in raw.read("unreadable_files").collect()
    }
    assert unreadable == {"broken.xlsx", "empty.xlsx"}
    assert (raw.read("transactions").count(), raw.read("products").count()) == (6, 12)

    report = run_workbook_reports(uploads, output_dir)
    assert set(report.tables) == {"workbook_status", *REPORT_TABLES}
    assert report.read("workbook_status").count() == 7
    (valid_row,) = report.read("workbook_status").where("status = 'ok'").collect()
    assert Path(valid_row.file_name).name == "sound.XLSX"
    for name in REPORT_TABLES:
        assert report.read(name).select("workbook_id").distinct().collect() == [
            valid_row[:1]
        ]


def test_exported_report_is_typed_sorted_and_masked(spark, output_dir):
    first = [
        sale(2, till_no=7, revenue="typed in"),
        sale(1, city="Southtown", price=250.5),
    ]
    second = [sale(0, discount=None, city=None, transaction_date="2023-12-31")]
    content = workbook(
        retail_data1=sheet(first, [*schema.BUSINESS_COLUMNS, "till_no", "revenue"]),
        second=second,
    )
    uploads = spark.createDataFrame(
        arrow_table("workbooks", [workbook_upload(7, content), workbook_upload(8, b"")])
    )
    (folder,) = export_workbook_reports(uploads, output_dir).folders(REPORTS).values()
    assert [path.name for path in Path(folder).iterdir()] == ["7.xlsx"]

    book = read_naively(Path(folder, "7.xlsx").read_bytes())
    assert tuple(book) == REPORT_TABLES

    def get_column(sheet_name, title):
        header, *rows = book[sheet_name].values()
        (position,) = (position for position, text in header.items() if text == title)
        return [cells.get(position) for cells in rows]

    assert get_column("clean_data", "transaction_id") == [1, 2, 0]
    assert get_column("clean_data", "revenue") == [250.5, 100, None]
    assert get_column("clean_data", "till_no") == [None, 7, None]
    assert get_column("clean_data", "transaction_date")[-1] == datetime(2023, 12, 31)
    contacts = get_column("clean_data", "email") + get_column("clean_data", "phone")
    assert Counter(map(len, contacts)) == {64: 6}
    assert get_column("kpi_revenue_by_city", "city") == ["Southtown", "Northtown"]
    assert get_column("kpi_monthly_trend", "transaction_month") == [
        "2023-12",
        "2024-01",
    ]

    export_workbook_reports(uploads.where("workbook_id = 8"), output_dir)
    assert folder == f"{output_dir}/{REPORTS}" and not list(Path(folder).iterdir())


def test_cells_round_trip_and_sheets_split_at_row_limit(spark, tmp_path):
    texts = [" <a & b> ", "bell\x07 cr\r lf\n", "_x0041_", "=1+1", "📦"]
    days = [
        date(1700, 1, 1),
        date(1900, 2, 28),
        date(1900, 3, 1),
        date(2024, 2, 29),
        date(2262, 4, 11),
    ]
    df = spark.createDataFrame(
        [(None, None, None), *zip(range(5), texts, days)],
        "row_order int, note string, day date",
    )
    sheet_metadata = {
        "workbook_id": lit(1),
        "sheet_position": lit(1),
        "sheet_name": lit("data"),
    }
    rows = df.withColumns(sheet_metadata | {"cells": as_cells(df, ["note", "day"])})
    last_sheet = rows.limit(1).withColumns(
        {"sheet_position": lit(2), "sheet_name": lit("last")}
    )
    write_workbooks(
        rows.union(last_sheet), Location(spark, str(tmp_path)), max_data_rows=2
    )

    book = Workbook((tmp_path / "1.xlsx").read_bytes())
    assert list(book.sheets) == ["data", "last", "data (2)", "data (3)"]
    actual = [
        cells
        for name in book.sheets
        for row_number, cells in book.rows(name)
        if row_number > 1
    ]
    assert actual == [
        {1: ("str", text), 2: ("datetime", f"{day} 00:00:00")}
        for text, day in zip(texts, days)
    ]
