"""Incremental processing: compute the upserts for a batch and update running KPI totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillwright.functions.money import split_money
from tillwright.operators.cleaning import filter_valid_quantities, dedup_sort_key
from tillwright.operators.combine import BATCH, union_by_name

SUPERSEDED = "_displaced"
# Columns needed to retract a superseded row from any KPI.
SUPERSEDED_COLUMNS = (
    "transaction_id",
    "city",
    "category",
    "transaction_month",
    "quantity",
    "revenue",
)
_COUNT_COLUMNS = ("quantity", "transactions", "sales", "oversized_sales")


def compute_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows that are new transactions or take precedence over the existing row.

    Both inputs must have one row per transaction. The ``_displaced`` struct holds the superseded
    row. A row never supersedes an identical copy, so replaying a batch yields no upserts.
    """
    sort_key = struct(*dedup_sort_key())
    existing_lookup = existing.select(
        col("transaction_id").alias("_held_id"),
        sort_key.alias("_held_rank"),
        struct(*SUPERSEDED_COLUMNS).alias(SUPERSEDED),
    )
    joined = incoming.join(
        existing_lookup, equal_null("transaction_id", "_held_id"), "left"
    )
    is_upsert = isnull("_held_rank") | (sort_key < col("_held_rank"))
    return joined.where(is_upsert).drop("_held_id", "_held_rank")


def compute_upserts_by_batch(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute the upserts for multiple batches in a single shuffle.

    Equivalent to applying :func:`compute_upserts` to each batch in ascending order. ``incoming``
    must have one row per batch and transaction, so a window holds at most one row per batch.
    """
    sort_key = struct(*dedup_sort_key())
    payload = struct(*SUPERSEDED_COLUMNS)
    entry = struct(sort_key.alias("rank"), payload.alias("row"))
    entries = union_by_name(
        [incoming.withColumn("_entry", entry), existing.select(entry.alias("_entry"))]
    )
    window = Window.partitionBy("_entry.row.transaction_id").orderBy(
        asc_nulls_first(BATCH)
    )
    previous_best = F.min("_entry").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = entries.withColumn("_held", previous_best).where(isnotnull(BATCH))
    upserts = candidates.where("_held IS NULL OR _entry.rank < _held.rank")
    return upserts.withColumn(SUPERSEDED, col("_held.row")).drop("_entry", "_held")


def as_inserts(df: DataFrame) -> DataFrame:
    """Mark all rows as inserts, using the output schema of :func:`compute_upserts`."""
    return df.withColumn(SUPERSEDED, when(lit(False), struct(*SUPERSEDED_COLUMNS)))


def get_superseded_rows(upserts: DataFrame) -> DataFrame:
    """Extract the superseded rows from the output of :func:`compute_upserts`."""
    return upserts.where(isnotnull(SUPERSEDED)).select(f"{SUPERSEDED}.*")


def update_totals(
    totals: DataFrame | None, upserts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add upserts to the running KPI totals and retract the rows they supersede.

    Revenue stays a decimal, so rounding error does not accumulate across batches. Amounts that
    would overflow it are summed separately in ``oversized``, which resets to null once all of them
    are retracted. ``sales`` is each group's row count; a group is dropped when it reaches zero.
    """
    deltas = [
        _compute_deltas(upserts, keys, 1),
        _compute_deltas(get_superseded_rows(upserts), keys, -1),
    ]
    updated_totals = (
        union_by_name(deltas if totals is None else [totals, *deltas])
        .groupBy(*keys)
        .agg(
            zeroifnull(F.sum("revenue")).cast("decimal(36,2)").alias("revenue"),
            when(F.sum("oversized_sales") > 0, F.sum("oversized")).alias("oversized"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
    return updated_totals.where(col("sales") > 0)


def as_kpi(totals: DataFrame) -> DataFrame:
    """Convert running totals to the KPI table schema."""
    revenue = col("revenue").cast("double") + zeroifnull("oversized")
    return totals.withColumn("revenue", revenue).drop(
        "sales", "oversized", "oversized_sales"
    )


def _compute_deltas(df: DataFrame, keys: Sequence[str], sign: int) -> DataFrame:
    sales = filter_valid_quantities(df).dropna(subset=list(keys))
    decimal_revenue, oversized_revenue = split_money(sign * col("revenue"))
    return sales.select(
        *keys,
        decimal_revenue.alias("revenue"),
        oversized_revenue.alias("oversized"),
        when(isnull(oversized_revenue), 0).otherwise(sign).alias("oversized_sales"),
        (sign * col("quantity")).alias("quantity"),
        when(isnull("transaction_id"), 0).otherwise(sign).alias("transactions"),
        lit(sign).alias("sales"),
    )
