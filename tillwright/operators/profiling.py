"""Exact profiles of raw tables. Every profile uses partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from tillwright import schema
from tillwright.functions.columns import ColumnOrName, count_nulls, quoted, sum_where
from tillwright.functions.dates import parse_date
from tillwright.functions.money import round_half_even
from tillwright.functions.text import digest, normalize_text
from tillwright.operators.combine import HELPER_COLUMNS, tagged_union, union_by_name
from tillwright.scaling.ordered import RunningSum, range_partition_rows

LABEL_COLUMNS = ("category", "city", "payment_method", "payment_status")
SPELLING_CHECK_COLUMNS = ("category", "product_name")


def profiled_columns(df: DataFrame) -> list[str]:
    """Return the data columns, excluding the helper columns for arrival order and cell type."""
    return [name for name in df.columns if name not in HELPER_COLUMNS]


def cells(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` to ``column_name`` and string ``value``, with ``keep`` as id columns."""
    string_columns = [
        _normalize_negative_zero(df, name).cast("string").alias(name)
        for name in columns
    ]
    return df.select(*keep, *string_columns).unpivot(
        list(keep), None, "column_name", "value"
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile table shape, column types and null counts in one scan, shuffling only the totals."""
    counts = {}
    for name, df in tables.items():
        null_counts = [
            count_nulls(quoted(column)).alias(column) for column in profiled_columns(df)
        ]
        totals = df.agg(count("*").alias("_rows"), *null_counts)
        counts[name] = totals.unpivot("_rows", None, "column_name", "_nulls")
    return _describe_columns(tables, tagged_union(counts, "table_name"))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute :func:`null_profile` plus an exact ``unique_count``, counting null as one value."""
    unpivoted = {name: cells(df, profiled_columns(df)) for name, df in tables.items()}
    group_keys = ["table_name", "column_name"]
    frequencies = (
        tagged_union(unpivoted, "table_name").groupBy(*group_keys, "value").count()
    )
    counts = frequencies.groupBy(group_keys).agg(
        F.sum("count").alias("_rows"),
        sum_where(isnull("value"), "count").alias("_nulls"),
        count("*").alias("_values"),
    )
    return _describe_columns(
        tables, counts, zeroifnull(F.sum("_values")).alias("unique_count")
    )


def duplicate_counts(
    tables: Mapping[str, DataFrame], key: str = "transaction_id"
) -> DataFrame:
    """Count duplicate rows and duplicate keys per table, excluding first occurrences.

    The duplicate key count is null for tables without the ``key`` column.
    """
    counts = {name: _count_duplicates(df, key) for name, df in tables.items()}
    return tagged_union(counts, "table_name")


def value_counts(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, *, fixed_labels: bool = False
) -> DataFrame:
    """Count each value, including null, and rank by descending frequency in ``position``.

    Set ``fixed_labels`` for low-cardinality columns, whose values a single task can rank.
    """
    grouped = cells(df, columns).groupBy("column_name", "value")
    counts = grouped.agg(count("*").alias("row_count"))
    sort_keys = {"_rarity": -col("row_count"), "_is_null": isnull("value")}
    if fixed_labels:
        window = Window.partitionBy("column_name").orderBy(*sort_keys.values(), "value")
        return counts.withColumn("position", row_number().over(window).cast("bigint"))
    partitioned = range_partition_rows(
        counts.withColumns(sort_keys), ["column_name"], [*sort_keys, "value"]
    )
    return partitioned.scan(position=RunningSum(lit(1))).rows.drop(*sort_keys)


def date_kind_counts(raw: DataFrame) -> DataFrame:
    """Compute the row count, unparseable row count and date range for each ``date_kind``."""
    dates = raw.select("date_kind", parse_date().alias("day"))
    return dates.groupBy("date_kind").agg(
        count("*").alias("row_count"),
        count_nulls("day").alias("unparseable_rows"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def spelling_variants(
    df: DataFrame, columns: Sequence[str] = SPELLING_CHECK_COLUMNS
) -> DataFrame:
    """Count the raw spellings of each normalised value and report the most frequent one."""
    spellings = (
        cells(df, columns)
        .dropna(subset="value")
        .groupBy("column_name", "value")
        .count()
    )
    return spellings.groupBy(
        "column_name", normalize_text("value").alias("normalized_value")
    ).agg(
        count("*").alias("spellings"),
        F.sum("count").alias("row_count"),
        min_by("value", struct(-col("count"), "value")).alias("commonest_spelling"),
    )


def quality_findings(
    raw: DataFrame, sources: Sequence[str], groups: DataFrame | None = None
) -> DataFrame:
    """Compute data quality metric rows for prices, duplicate ids, quantities, spellings and dates.

    The three aggregations read different columns, so together they scan each column once. If
    ``groups`` is given, metrics are computed for each of its rows, with zeros if no raw rows match.
    """
    within = [] if groups is None else groups.columns
    metric_dfs = [
        _defect_counts(raw, sources, within),
        _repeated_id_counts(raw, sources, within),
        _spelling_counts(raw, within),
    ]
    if groups is not None:
        metric_dfs = [groups.join(df, within, "left").fillna(0) for df in metric_dfs]
    return union_by_name(
        df.unpivot(within, None, "metric", "value") for df in metric_dfs
    )


def preview_without_pii(
    df: DataFrame, order_by: Sequence[ColumnOrName] = ("row_seq",), n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows without the PII columns."""
    return df.drop(*schema.PERSONAL_COLUMNS, "date_kind").orderBy(*order_by).limit(n)


def _normalize_negative_zero(df: DataFrame, name: str) -> Column:
    """Convert -0.0 to 0.0 so that equal numbers have the same string representation."""
    column = col(quoted(name))
    return column + 0 if dict(df.dtypes)[name] in ("double", "float") else column


def _describe_columns(
    tables: Mapping[str, DataFrame], counts: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    # Union the schema metadata with the counts so that columns of empty tables are still reported.
    column_metadata = [
        {
            "table_name": name,
            "column_name": column,
            "dtype": dict(df.dtypes)[column],
            "column_count": len(profiled_columns(df)),
        }
        for name, df in tables.items()
        for column in profiled_columns(df)
    ]
    combined = union_by_name(
        [
            counts,
            counts.sparkSession.createDataFrame(pa.Table.from_pylist(column_metadata)),
        ]
    )
    row_count = zeroifnull(F.sum("_rows"))
    null_count = zeroifnull(F.sum("_nulls"))
    return combined.groupBy("table_name", "column_name").agg(
        F.max("dtype").alias("dtype"),
        row_count.alias("row_count"),
        F.max("column_count").cast("int").alias("column_count"),
        null_count.alias("null_count"),
        round_half_even(try_divide(null_count, row_count) * 100, 2).alias("null_pct"),
        *extra_aggregates,
    )


def _count_duplicates(df: DataFrame, key: str) -> DataFrame:
    # Hash each row with SHA-256 to shuffle 32 bytes instead of the full row.
    columns = [
        _normalize_negative_zero(df, name).alias(name)
        for name in df.columns
        if name != "row_seq"
    ]
    row_hash = unhex(digest(to_json(struct(*columns))))
    has_key = key in df.columns
    key_value = col(key) if has_key else lit(None).cast("bigint")
    key_counts = df.groupBy(key_value).agg(
        count("*").alias("rows"), count_distinct(row_hash).alias("versions")
    )
    row_count = zeroifnull(F.sum("rows"))
    return key_counts.agg(
        row_count.alias("row_count"),
        (row_count - zeroifnull(F.sum("versions"))).alias("duplicate_rows"),
        when(lit(has_key), row_count - count("*")).alias("duplicate_key_rows"),
    )


def _defect_counts(
    raw: DataFrame, sources: Sequence[str], within: Sequence[str]
) -> DataFrame:
    is_price_null = isnull("price")
    quantity = col("quantity")
    conditions = {
        "combined_null_prices": is_price_null,
        "combined_quantity_lte_zero_rows": quantity <= 0,
        "unparseable_transaction_dates": isnull(parse_date()),
    }
    for name in sources:
        in_source = col("source") == name
        conditions[f"{name}_null_prices"] = in_source & is_price_null
        conditions[f"{name}_negative_quantity_rows"] = in_source & (quantity < 0)
        conditions[f"{name}_zero_quantity_rows"] = in_source & (quantity == 0)
    return raw.groupBy(*within).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def _repeated_id_counts(
    raw: DataFrame, sources: Sequence[str], within: Sequence[str]
) -> DataFrame:
    conditions = {name: col("source") == name for name in sources} | {
        "combined": lit(True)
    }
    metrics = {
        f"{name}_duplicate_transaction_rows": condition
        for name, condition in conditions.items()
    }
    duplicates_per_id = raw.groupBy(*within, "transaction_id").agg(
        *(
            greatest(count_if(condition) - 1, lit(0)).alias(name)
            for name, condition in metrics.items()
        )
    )
    return duplicates_per_id.groupBy(*within).agg(
        *(zeroifnull(F.sum(quoted(name))).alias(name) for name in metrics)
    )


def _spelling_counts(raw: DataFrame, within: Sequence[str]) -> DataFrame:
    spellings = cells(raw, SPELLING_CHECK_COLUMNS, within).distinct()
    counts = spellings.groupBy(
        *within, "column_name", normalize_text("value").alias("normal")
    ).count()
    aggregates = []
    for name in SPELLING_CHECK_COLUMNS:
        in_column = col("column_name") == name
        aggregates += [
            sum_where(in_column, "count").alias(f"{name}_raw_unique_values"),
            count_if(in_column & isnotnull("normal")).alias(
                f"{name}_normalized_unique_values"
            ),
        ]
    return counts.groupBy(*within).agg(*aggregates)
