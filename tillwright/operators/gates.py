"""Data quality gates.

A gate counts rule violations in one aggregation. Its *report* is an ordinary DataFrame with a
``passed`` column: one row, or one row per value of the ``within`` columns. :func:`enforce` raises
an error if a report fails.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from tillwright.errors import QualityGateError
from tillwright.functions.columns import count_nulls, count_duplicates, sum_where
from tillwright.functions.labels import is_failed
from tillwright.session import map_concurrently


@dataclass(frozen=True)
class QualityGate:
    """A named set of checks, each a report column that must be zero."""

    name: str
    checks: tuple[str, ...]

    def is_passed(self) -> Column:
        """Return a predicate that is true when every check column is zero."""
        return expr(" AND ".join(f"{check} = 0" for check in self.checks))

    def with_verdict(self, counts: DataFrame) -> DataFrame:
        """Add the ``passed`` column to the counts."""
        return counts.withColumn("passed", self.is_passed())

    def failures(self, counts: Row) -> dict[str, int]:
        """Return the violation count of each failed check."""
        return {check: counts[check] for check in self.checks if counts[check]}


CATALOGUE_KEY_GATE = QualityGate(
    "catalogue key", ("null_key_rows", "duplicate_key_rows")
)
CLEANING_GATE = QualityGate(
    "cleaning",
    (
        "duplicate_transaction_id_rows",
        "failed_payment_rows",
        "missing_price_rows",
        "quantity_lte_zero_rows",
        "missing_category_rows",
        "missing_product_name_rows",
    ),
)
MERGE_GATE = QualityGate("merge", ("rows_lost", "source_null_rows"))
ENRICHMENT_GATE = QualityGate("enrichment", ("unmatched_rows",))


def enforce(reports: Mapping[QualityGate, DataFrame]) -> None:
    """Raise :class:`QualityGateError` for the first failing gate, listing all its failed checks.

    Each report must have a single row.
    """

    def collect_counts(gate: QualityGate) -> Row:
        return reports[gate].select(*gate.checks).first()

    spark = next(iter(reports.values())).sparkSession
    for gate, row in zip(reports, map_concurrently(spark, collect_counts, reports)):
        if failures := gate.failures(row):
            raise QualityGateError(gate.name, failures)


def key_report(
    df: DataFrame, key: str = "product_id", within: Sequence[str] = ()
) -> DataFrame:
    """Check a lookup table for null and duplicate join keys. Duplicates would fan out a join."""
    key_counts = df.groupBy(*within, key).agg(F.count("*").alias("copies"))
    rows_per_key = col("copies")
    has_key = isnotnull(key)
    counts = key_counts.groupBy(*within).agg(
        zeroifnull(F.sum(rows_per_key)).alias("row_count"),
        sum_where(~has_key, rows_per_key).alias("null_key_rows"),
        sum_where(has_key, rows_per_key - 1).alias("duplicate_key_rows"),
        count_if(has_key & (rows_per_key > 1)).alias("repeated_keys"),
    )
    return CATALOGUE_KEY_GATE.with_verdict(counts)


def cleaning_report(cleaned: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Check transactions against the six cleaning rules. Dates and discounts are not checked."""
    return CLEANING_GATE.with_verdict(
        cleaned.groupBy(*within).agg(*_alias_columns(_cleaning_counts()))
    )


def merge_report(
    expected: DataFrame, merged: DataFrame, sources: Sequence[str]
) -> DataFrame:
    """Check that ``merged`` has the same row count as ``expected`` and no null ``source``.

    Both missing and extra rows fail the check.
    """
    combined = merged.select("source", lit(True).alias("merged")).unionByName(
        expected.select(lit(False).alias("merged")), allowMissingColumns=True
    )
    is_merged = col("merged")
    expected_rows = count_if(~is_merged)
    actual_rows = count_if(is_merged)
    counts = combined.agg(
        expected_rows.alias("expected_rows"),
        actual_rows.alias("actual_rows"),
        (expected_rows - actual_rows).alias("rows_lost"),
        *(count_if(col("source") == name).alias(f"{name}_rows") for name in sources),
        count_if(is_merged & isnull("source")).alias("source_null_rows"),
    )
    return MERGE_GATE.with_verdict(counts)


def is_unmatched() -> Column:
    """Return a predicate that is true when an enriched row has no catalogue category or price."""
    return isnull("std_category") | isnull("std_price")


def enrichment_report(
    enriched: DataFrame, within: Sequence[str] = (), *, list_products: bool = False
) -> DataFrame:
    """Check that every row has a catalogue category and price.

    ``list_products`` adds an array of the distinct unmatched product ids for manual inspection.
    Jobs leave it off and write :func:`unmatched_products`, which scales to any number of ids.
    """
    aggregates = _alias_columns(_enrichment_counts())
    if list_products:
        unmatched_ids = collect_set(when(is_unmatched(), col("product_id")))
        aggregates.append(sort_array(unmatched_ids).alias("unmatched_product_ids"))
    return ENRICHMENT_GATE.with_verdict(enriched.groupBy(*within).agg(*aggregates))


def unmatched_products(enriched: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count the rows for each non-null product id that the catalogue cannot enrich."""
    unmatched = enriched.where(is_unmatched() & isnotnull("product_id"))
    return unmatched.groupBy(*within, "product_id").agg(F.count("*").alias("row_count"))


def sales_gates(sources: Sequence[str]) -> dict[QualityGate, dict[str, Column]]:
    """Return the three gates that sales must pass, in order, with their aggregate expressions."""
    source = col("source")
    known_source_count = count_if(source.isin(*sources))
    merge_counts = {
        "expected_rows": F.count("*"),
        "actual_rows": known_source_count,
        "rows_lost": F.count("*") - known_source_count,
        **{f"{name}_rows": count_if(source == name) for name in sources},
        "source_null_rows": count_nulls(source),
    }
    return {
        CLEANING_GATE: _cleaning_counts(),
        MERGE_GATE: merge_counts,
        ENRICHMENT_GATE: _enrichment_counts(),
    }


def sales_report(
    sales: DataFrame, sources: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Compute the counts for all :func:`sales_gates` in a single scan."""
    counts = [
        count
        for gate_counts in sales_gates(sources).values()
        for count in _alias_columns(gate_counts)
    ]
    return sales.groupBy(*within).agg(*counts)


def _cleaning_counts() -> dict[str, Column]:
    return {
        "final_rows": F.count("*"),
        "duplicate_transaction_id_rows": count_duplicates("transaction_id"),
        "failed_payment_rows": count_if(is_failed()),
        "missing_price_rows": count_nulls("price"),
        "quantity_lte_zero_rows": count_if(col("quantity") <= 0),
        "missing_category_rows": count_nulls("category"),
        "missing_product_name_rows": count_nulls("product_name"),
    }


def _enrichment_counts() -> dict[str, Column]:
    return {
        "row_count": F.count("*"),
        "std_category_null_rows": count_nulls("std_category"),
        "std_price_null_rows": count_nulls("std_price"),
        "unmatched_rows": count_if(is_unmatched()),
    }


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
