"""Workbook layout validation and profiling, based on ``sources.workbooks.parse_sheet_rows``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from tillwright.functions.columns import sum_where
from tillwright.functions.labels import first_matching_label
from tillwright.operators import profiling
from tillwright.operators.combine import union_by_name
from tillwright.sources.workbooks import (
    SHEET_COLUMNS,
    cell_values,
    is_null_cell,
    extract_transaction_rows,
)

REQUIRED_SHEETS = tuple(SHEET_COLUMNS)
_SHEET_KEY = ["workbook_id", "sheet_name"]


def layout_report(sheet_rows: DataFrame) -> DataFrame:
    """Return ``readable``, the ``missing_sheets`` array and ``lacks_columns`` for each workbook.

    Sheet names and headers must match exactly. Ordering and extra sheets or columns are ignored.
    """
    sheet_name = col("sheet_name")
    headers = sheet_rows.where("row_seq IS NULL OR row_seq = 1")
    return headers.groupBy("workbook_id").agg(
        (count("error") == 0).alias("readable"),
        array_except(lit(list(REQUIRED_SHEETS)), collect_set(sheet_name)).alias(
            "missing_sheets"
        ),
        (count_if(size(_absent_columns()) > 0) > 0).alias("lacks_columns"),
    )


def file_error_conditions() -> dict[str, Column]:
    """Return the :func:`layout_report` conditions that prevent loading, most severe first."""
    return {"unreadable": ~col("readable"), "missing_sheet": size("missing_sheets") > 0}


def missing_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Return each workbook's missing required sheets, comma-separated, or null if unreadable."""
    return layout_report(sheet_rows).select(
        "workbook_id",
        "readable",
        when(col("readable"), array_join("missing_sheets", ",")).alias(
            "missing_sheets"
        ),
        isnull(first_matching_label(file_error_conditions())).alias("passed"),
    )


def schema_profile(sheet_rows: DataFrame) -> DataFrame:
    """Return the row count, null count and inferred type of each named column in every sheet."""
    column_index = col("slot")
    exploded = sheet_rows.select(
        "*", posexplode(coalesce("names", "texts")).alias("slot", "entry")
    )
    cells = exploded.select(
        *_SHEET_KEY,
        "slot",
        "row_seq",
        get("positions", column_index).alias("position"),
        get("names", column_index).alias("name"),
        when(
            ~is_null_cell(get("texts", column_index)), get("kinds", column_index)
        ).alias("kind"),
    )
    row_count = count_if(col("row_seq") > 1)
    non_null_count = count("kind")

    def has_only_types(*cell_types: str) -> Column:
        return count_if(col("kind").isin(*cell_types)) == non_null_count

    type_conditions = {
        "empty": non_null_count == 0,
        "int": has_only_types("int"),
        "float": has_only_types("int", "float"),
        "datetime": has_only_types("datetime"),
        "bool": has_only_types("bool"),
        "str": has_only_types("str"),
    }
    column_stats = cells.groupBy(*_SHEET_KEY, "slot").agg(
        F.max("position").alias("column_position"),
        F.max("name").alias("column_name"),
        row_count.alias("data_rows"),
        (row_count - non_null_count).alias("null_count"),
        first_matching_label(type_conditions, "mixed").alias("inferred_type"),
    )
    return column_stats.dropna(subset="column_name").drop("slot")


def missing_columns(sheet_rows: DataFrame) -> DataFrame:
    """List each workbook's missing required columns in ``item``, formatted as ``sheet.column``."""
    headers = sheet_rows.where("row_seq = 1")
    missing = headers.select(*_SHEET_KEY, explode(_absent_columns()).alias("name"))
    return missing.select(
        "workbook_id", concat_ws(".", "sheet_name", "name").alias("item")
    )


def sheet_profile(sheet_rows: DataFrame) -> DataFrame:
    """Profile the raw data in the required sheets, one ``figure`` per row, without exposing PII.

    Reports row and duplicate counts per sheet, null and distinct counts per column, and label
    and date kind frequencies for the ``combined`` transaction sheets.
    """
    required_rows = sheet_rows.where(col("sheet_name").isin(*REQUIRED_SHEETS))
    headers = required_rows.where("row_seq = 1")
    data_rows = required_rows.where("row_seq > 1").select(
        *_SHEET_KEY, cell_values().alias("cells")
    )
    layout = layout_report(sheet_rows).withColumn("figure", lit(1))
    unreadable = layout.where("NOT readable").withColumn("metric", lit("unreadable"))
    missing = layout.where("readable").withColumn(
        "sheet_name", explode("missing_sheets")
    )
    frequency_columns = [*profiling.LABEL_COLUMNS, "date_kind"]
    labels = profiling.cells(
        extract_transaction_rows(sheet_rows), frequency_columns, ["workbook_id"]
    )
    frequencies = labels.groupBy(labels.columns).agg(count("*").alias("figure"))
    metrics = [
        _sheet_counts(headers, data_rows),
        _column_counts(headers, data_rows),
        frequencies.withColumns(
            {"sheet_name": lit("combined"), "metric": lit("frequency")}
        ),
        missing.withColumn("metric", lit("missing_sheet")),
        unreadable,
    ]
    return union_by_name(metrics).select(
        *_SHEET_KEY, "metric", "column_name", "value", "figure"
    )


def _sheet_counts(headers: DataFrame, data_rows: DataFrame) -> DataFrame:
    id_index = array_position("names", "transaction_id").cast("int") - 1
    sheets = headers.select(*_SHEET_KEY, id_index.alias("id_slot"))
    grouped_by_id = data_rows.join(sheets, _SHEET_KEY).groupBy(
        *_SHEET_KEY, get("cells", col("id_slot"))
    )
    id_counts = grouped_by_id.agg(
        count("*").alias("rows"), count_distinct("cells").alias("versions")
    )
    totals = id_counts.groupBy(_SHEET_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.sum(col("rows") - col("versions")).alias("duplicate_rows"),
        F.sum(col("rows") - 1).alias("duplicate_key_rows"),
    )
    counts = sheets.join(totals, _SHEET_KEY, "left").fillna(0)
    metrics = counts.unpivot([*_SHEET_KEY, "id_slot"], None, "metric", "figure")
    return metrics.where("metric != 'duplicate_key_rows' OR id_slot >= 0")


def _column_counts(headers: DataFrame, data_rows: DataFrame) -> DataFrame:
    """Count nulls and distinct values per column, keeping the first of any duplicate headers."""
    header_cells = headers.select(
        *_SHEET_KEY, "names", posexplode("names").alias("slot", "column_name")
    )
    columns = header_cells.where("array_position(names, column_name) = slot + 1").drop(
        "names"
    )
    cells = data_rows.select(*_SHEET_KEY, posexplode("cells").alias("slot", "cell"))
    value_counts = cells.groupBy(cells.columns).count()
    totals = value_counts.groupBy(*_SHEET_KEY, "slot").agg(
        sum_where(isnull("cell"), "count").alias("null_count"),
        count("*").alias("unique_count"),
    )
    counts = columns.join(totals, [*_SHEET_KEY, "slot"], "left").fillna(0).drop("slot")
    return counts.unpivot([*_SHEET_KEY, "column_name"], None, "metric", "figure")


def _absent_columns() -> Column:
    sheet_name = col("sheet_name")
    required_columns = (
        when(sheet_name == name, lit(list(columns)))
        for name, columns in SHEET_COLUMNS.items()
    )
    return array_except(coalesce(*required_columns), "names")
