"""Export one XLSX report per valid input workbook."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    flatten,
    get,
    lit,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from tillwright import schema
from tillwright.functions.money import money_sum
from tillwright.operators.combine import union_by_name
from tillwright.operators.kpis import revenue_column
from tillwright.plans.report import CLEAN_DATA, REPORT_TABLES
from tillwright.plans.workbooks import WORKBOOK_KEY, build_report_tables
from tillwright.sinks.xlsx_files import as_cells, write_workbooks
from tillwright.sources.workbooks import read_listed_workbooks, parse_sheet_rows
from tillwright.storage.publication import Publication, Release
from tillwright.storage.scratch import scratch_scope

REPORTS = "reports"


@scratch_scope()
def export_workbook_reports(workbooks: DataFrame, output_dir: str) -> Release:
    """Publish a ``reports`` folder with a nine-sheet ``<workbook_id>.xlsx`` file per workbook.

    Invalid workbooks are skipped, with the reason recorded in ``workbook_status``.
    """
    statuses, tables = build_report_tables(workbooks)
    valid_ids = statuses.where("status = 'ok'").select(WORKBOOK_KEY)
    sheets = []
    for position, (name, table) in enumerate(tables.items(), start=1):
        rows = (
            _build_clean_sheet(table, valid_ids)
            if name == CLEAN_DATA
            else _build_kpi_sheet(name, table, valid_ids)
        )
        sheets.append(
            rows.withColumns({"sheet_position": lit(position), "sheet_name": lit(name)})
        )

    draft = Publication(workbooks.sparkSession, output_dir).blank_draft()
    write_workbooks(union_by_name(sheets), draft.folder_for_files(REPORTS))
    draft.write("workbook_status", statuses)
    return draft.commit()


def read_back_reports(release: Release) -> DataFrame:
    """Read the exported reports and return the row count and total revenue of each sheet."""
    (folder,) = release.folders(REPORTS).values()
    workbook_id = regexp_extract("file_name", r"(-?\d+)\.xlsx$", 1).cast("bigint")
    reports = read_listed_workbooks(release.root.spark, folder).withColumn(
        "workbook_id", workbook_id
    )

    revenue_columns = [revenue_column(name) for name in REPORT_TABLES]
    selected_columns = sorted(set(revenue_columns))
    # Group overflow sheets with the sheet they continue.
    table_name = substring_index("sheet_name", " (", 1)
    sheet_rows = parse_sheet_rows(reports, only=selected_columns).dropna(
        subset="sheet_name"
    )
    revenue_index = coalesce(
        *(
            when(table_name == name, selected_columns.index(column))
            for name, column in zip(REPORT_TABLES, revenue_columns)
        )
    )
    totals = sheet_rows.groupBy("workbook_id", table_name.alias("sheet_name")).agg(
        F.min("sheet_position").alias("sheet_position"),
        count_if(col("row_seq") > 1).alias("data_rows"),
        money_sum(get("texts", revenue_index).cast("double")).alias("revenue"),
    )
    return totals.select(
        "workbook_id", "sheet_position", "sheet_name", "data_rows", "revenue"
    )


def _build_clean_sheet(clean_data: DataFrame, valid_ids: DataFrame) -> DataFrame:
    """Build rows ordered by source and ID. A workbook's extra columns follow the business ones."""
    business_columns = list(schema.BUSINESS_COLUMNS)
    derived_columns = [
        name
        for name in clean_data.columns
        if name not in [*WORKBOOK_KEY, *business_columns, "extra_cells"]
    ]
    extra_cells = F.filter(
        "extra_cells", lambda cell: ~cell["name"].isin(derived_columns)
    )
    cells = concat(
        as_cells(clean_data, business_columns),
        extra_cells,
        as_cells(clean_data, derived_columns),
    )
    row_order = _sort_key(text=col("source"), number=col("transaction_id"))
    rows = clean_data.select(*WORKBOOK_KEY, row_order, cells.alias("cells"))

    # A workbook has at most two lists of extra headers, one for each transaction sheet.
    extra_names = array_distinct(flatten(sort_array(collect_set(extra_cells["name"]))))
    header_names = concat(lit(business_columns), extra_names, lit(derived_columns))
    headers = (
        union_by_name([clean_data, valid_ids])
        .groupBy(WORKBOOK_KEY)
        .agg(_header_cells(header_names))
    )
    return union_by_name([rows, headers])


def _build_kpi_sheet(name: str, table: DataFrame, valid_ids: DataFrame) -> DataFrame:
    """Build rows ordered by month for the trend sheet, and by descending revenue otherwise."""
    columns = table.drop(*WORKBOOK_KEY).columns
    negated_revenue = (
        None if "transaction_month" in columns else -col(revenue_column(name))
    )
    row_order = _sort_key(negated_revenue, text=col(columns[0]))
    rows = table.select(
        *WORKBOOK_KEY, row_order, as_cells(table, columns).alias("cells")
    )
    return union_by_name(
        [rows, valid_ids.select(*WORKBOOK_KEY, _header_cells(lit(columns)))]
    )


def _sort_key(
    amount: Column | None = None,
    text: Column | None = None,
    number: Column | None = None,
) -> Column:
    """Build a sort key with the same struct type for all sheets."""
    key = struct(lit(amount), lit(text), lit(number))
    return key.cast("struct<amount: double, text: string, number: bigint>").alias(
        "row_order"
    )


def _header_cells(names: Column) -> Column:
    def to_cell(name: Column) -> Column:
        return struct(name.alias("name"), lit("str").alias("kind"), name.alias("text"))

    return transform(names, to_cell).alias("cells")
