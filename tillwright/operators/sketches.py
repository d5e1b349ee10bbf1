"""Approximate profiles. Each task shuffles a fixed-size sketch instead of its distinct values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tillwright import schema
from tillwright.functions.columns import ColumnOrName, quoted
from tillwright.functions.text import digest, normalize_text
from tillwright.operators.combine import tagged_union
from tillwright.operators.profiling import profiled_columns

# 2^14 registers give a standard error of 0.8% in 8 KB.
HLL_LOG_REGISTERS = 14
MERGE_GROUPS = 1000


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate a column into a HyperLogLog sketch.

    Values are hashed first to support any data type, nulls and empty strings.
    """
    return hll_sketch_agg(xxhash64(column), HLL_LOG_REGISTERS)


def estimate_distinct_count(sketch: ColumnOrName) -> Column:
    """Merge a group's :func:`distinct_sketch` results and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def approx_distinct_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct count of every column, counting null as one value."""
    profiles = {}
    for name, df in tables.items():
        columns = {column: quoted(column) for column in profiled_columns(df)}
        sketches = [
            distinct_sketch(quoted_name).alias(column)
            for column, quoted_name in columns.items()
        ]
        estimates = [
            estimate_distinct_count(quoted_name).alias(column)
            for column, quoted_name in columns.items()
        ]
        partial_sketches = _group_for_partial_merge(df).agg(
            count("*").alias("_rows"), *sketches
        )
        totals = partial_sketches.agg(
            zeroifnull(F.sum("_rows")).alias("_rows"), *estimates
        )
        profiles[name] = totals.unpivot(
            "_rows", None, "column_name", "approx_unique_count"
        )
    return tagged_union(profiles, "table_name").selectExpr(
        "table_name", "column_name", "_rows AS row_count", "approx_unique_count"
    )


def frequent_values(
    df: DataFrame,
    columns: Sequence[str] = ("product_id", "product_name", *schema.CONTACT_COLUMNS),
    min_support: float = 0.01,
) -> DataFrame:
    """Find all non-null values that occur in at least a ``min_support`` fraction of the rows.

    The result may include false positives, but none below half that threshold. Contact values are
    masked. Each group of partitions reports its top values from a frequent-items sketch, and their
    counts are summed. Omitting a group's less frequent values adds an error of at most
    ``min_support / 10``, as does the sketch itself.
    """
    top_k = lit(int(10 / min_support))
    max_items_tracked = lit(int(40 / min_support))
    sketches = []
    for name in columns:
        text = col(quoted(name)).cast("string")
        value = normalize_text(text) if name in schema.CONTACT_COLUMNS else text
        sketches.append(
            call_function("approx_top_k", value, top_k, max_items_tracked).alias(name)
        )
    counts = (
        _group_for_partial_merge(df)
        .agg(*sketches)
        .unpivot("_group", None, "column_name", "commonest")
        .select("column_name", inline("commonest"))
        .dropna(subset="item")
        .groupBy("column_name", "item")
        .agg(F.sum("count").alias("approx_count"))
    )
    row_count = df.agg(count("*")).scalar()
    is_contact = col("column_name").isin(*schema.CONTACT_COLUMNS)
    return counts.where(col("approx_count") >= row_count * (0.75 * min_support)).select(
        "column_name",
        when(is_contact, digest("item")).otherwise(col("item")).alias("value"),
        "approx_count",
    )


def order_value_quantiles(
    sales: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate order value percentiles per category, with relative rank error ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    category_quantiles = (
        sales.dropna(subset=["category", "revenue"])
        .groupBy("category")
        .agg(
            count("*").alias("row_count"),
            percentile_approx("revenue", fractions, accuracy).alias("values"),
        )
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "values")
    return category_quantiles.select(
        "*", explode(percentile_map).alias("percentile", "order_value")
    ).select("category", "percentile", "row_count", "order_value")


def _group_for_partial_merge(df: DataFrame) -> GroupedData:
    """Group partitions for a two-stage merge, so no single task has to merge every sketch."""
    return df.groupBy((spark_partition_id() % MERGE_GROUPS).alias("_group"))
