"""Audit reports on how cleaning affects row counts, revenue and individual rows."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from tillwright import schema
from tillwright.functions.columns import count_nulls, count_duplicates, sum_where
from tillwright.functions.labels import (
    first_matching_label,
    is_failed,
    standardize_category,
)
from tillwright.functions.money import (
    subtract_subtotals,
    line_revenue,
    subtotal,
    subtotal_to_double,
)
from tillwright.functions.text import digest
from tillwright.operators import cleaning
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.combine import tagged_union, union_by_name
from tillwright.operators.gates import is_unmatched
from tillwright.operators.profiling import cells
from tillwright.scaling.lookup import fits_broadcast, lookup_join
from tillwright.scaling.sieve import split_by_bloom_filter
from tillwright.storage.scratch import materialize

# Maps (step, metric) to the aggregate expressions for its value before and after the step.
Measures = dict[tuple[str, str], tuple[Column, Column]]


def audit_cleaning_steps(raw_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute before and after metrics for each cleaning step.

    Deduplicated rows carry both their original and repaired values, so they are aggregated once
    instead of rerunning the pipeline for each step.
    """
    deduplicated = catalogue.attach(
        cleaning.deduplicate_transactions(raw_df), keyed_like=raw_df
    )
    original_values = struct(*cleaning.REPAIRED_COLUMNS)
    repaired = cleaning.repair_values(
        deduplicated.withColumn("_typed", original_values)
    )

    null_value = lit(None).cast("bigint")
    dedup_measures = {
        ("dedup", "rows"): count("*"),
        ("dedup", "duplicate_id_rows"): count_duplicates("transaction_id"),
        ("dedup", "failed_rows"): count_if(is_failed()),
    }
    before_dedup = {
        key: (measure, null_value) for key, measure in dedup_measures.items()
    }
    after_dedup = {
        key: (null_value, measure) for key, measure in dedup_measures.items()
    }
    partial_results = _compute_measures(raw_df, before_dedup).unionByName(
        _compute_measures(repaired, after_dedup | _measures_after_deduplication())
    )
    return partial_results.groupBy("step", "metric").agg(
        F.max("value_before").alias("value_before"),
        F.max("value_after").alias("value_after"),
    )


def step_rows(
    raw_df: DataFrame, sales: DataFrame, removed_after_dedup: DataFrame
) -> DataFrame:
    """Compute :func:`audit_cleaning_steps` row counts from stored results, with no new shuffle."""
    tables = {"raw": raw_df, "sales": sales, "others": removed_after_dedup}
    tagged = tagged_union({name: table.select() for name, table in tables.items()})
    raw_count, sales_count, removed_count = (
        count_if(col("source") == name) for name in tables
    )
    steps = ["dedup", "dates", "prices", "quantities", "categories", "names", "masking"]
    counts = [raw_count, *[sales_count + removed_count] * 3, *[sales_count] * 4]
    return _compute_measures(
        tagged,
        {
            (step, "rows"): before_after
            for step, before_after in zip(steps, pairwise(counts))
        },
    )


def quantity_report(df: DataFrame) -> DataFrame:
    """Return a one-row summary of how many rows the quantity filter removes, by reason."""
    is_valid = cleaning.has_valid_quantity()
    quantity = col("quantity")
    return df.agg(
        count("*").alias("rows_before"),
        count_if(is_valid).alias("rows_after"),
        count_if(~is_valid).alias("removed_rows"),
        count_if(quantity < 0).alias("negative_rows"),
        count_if(quantity == 0).alias("zero_rows"),
        count_nulls(quantity).alias("missing_rows"),
    )


def mask_report(
    masked_df: DataFrame, columns: Sequence[str] = schema.CONTACT_COLUMNS
) -> DataFrame:
    """Report hashed, null and blank counts, hash lengths and distinct hashes per masked column."""
    hash_counts = cells(masked_df, columns).groupBy("column_name", "value").count()
    column_names_df = masked_df.sparkSession.tvf.explode(lit(list(columns))).toDF(
        "column_name"
    )
    return (
        hash_counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_where(isnotnull("value"), "count").alias("hashed_rows"),
            sum_where(isnull("value"), "count").alias("null_rows"),
            sort_array(collect_set(length("value"))).alias("hash_lengths"),
            count("value").alias("distinct_hashes"),
            sum_where(col("value") == digest(lit("")), "count").alias("blank_rows"),
        )
    )


def revenue_bridge(raw_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Report the row count, revenue and revenue change after each step that affects revenue."""
    revenue_cols = ["quantity", "price", "discount"]
    deduplicated = catalogue.attach(
        cleaning.deduplicate_transactions(raw_df), keyed_like=raw_df
    )
    tagged = tagged_union(
        {
            "raw": raw_df.select(*revenue_cols),
            "won": deduplicated.select(*revenue_cols, "std_price"),
        }
    )
    with_original_revenue = tagged.withColumn(
        "typed_revenue", line_revenue(*revenue_cols)
    )
    priced = cleaning.fill_prices(with_original_revenue).withColumn(
        "revenue", line_revenue(*revenue_cols)
    )

    is_deduplicated = col("source") == "won"
    stages = {
        "raw": (~is_deduplicated, "typed_revenue"),
        "deduplicated": (is_deduplicated, "typed_revenue"),
        "prices_filled": (is_deduplicated, "revenue"),
        "valid_quantities": (
            is_deduplicated & cleaning.has_valid_quantity(),
            "revenue",
        ),
    }
    report_rows, prev_revenue = [], None
    for stage_no, (stage, (in_stage, amount_col)) in enumerate(stages.items(), start=1):
        revenue = subtotal(when(in_stage, col(amount_col)))
        change = (
            lit(None).cast("double")
            if prev_revenue is None
            else subtract_subtotals(revenue, prev_revenue)
        )
        report_rows.append(
            struct(
                lit(stage_no).alias("stage_no"),
                lit(stage).alias("stage"),
                count_if(in_stage).alias("row_count"),
                subtotal_to_double(revenue).alias("revenue"),
                change.alias("revenue_change"),
            )
        )
        prev_revenue = revenue
    return priced.agg(array(*report_rows).alias("lines")).select(inline("lines"))


def row_outcomes(raw_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Add catalogue columns and an ``outcome`` (``accepted`` or a rejection reason) to raw rows.

    Duplicates are retained here, so ranking them with a window would send all rows of a hot key to
    one task. Instead, the best rank of each duplicated id is aggregated and joined back. If that
    join needs a shuffle, rows with unique ids bypass it.
    """
    ranked = raw_df.withColumns(
        {"_id": struct("transaction_id"), "_rank": struct(*cleaning.dedup_sort_key())}
    )
    id_stats = ranked.groupBy("_id").agg(
        F.min("_rank").alias("_best"), count("*").alias("rows")
    )
    duplicate_ids = materialize(
        id_stats.where(col("rows") > 1).drop("rows"), "contests"
    )
    if fits_broadcast(duplicate_ids):
        with_best_rank = lookup_join(ranked, duplicate_ids, ["_id"])
    else:
        candidates, unique_rows = split_by_bloom_filter(ranked, duplicate_ids, ["_id"])
        with_best_rank = union_by_name(
            [
                lookup_join(candidates, duplicate_ids, ["_id"], keyed_like=ranked),
                unique_rows,
            ]
        )
    enriched = catalogue.attach(with_best_rank, keyed_like=raw_df)
    rejection_reasons = {
        "duplicate": col("_rank") > col("_best"),
        "invalid_quantity": ~cleaning.has_valid_quantity(),
        "failed_payment": is_failed(),
        "unknown_product": isnull("_listed"),
        "incomplete_product": is_unmatched() | isnull("_std_name"),
        "unmapped_category": isnull(standardize_category()),
    }
    outcome = first_matching_label(rejection_reasons, "accepted")
    return enriched.withColumn("outcome", outcome).drop("_id", "_rank", "_best")


def _measures_after_deduplication() -> Measures:
    original_values = col("_typed")
    quantity = col("quantity")
    is_valid = cleaning.has_valid_quantity()
    deduplicated_count = count("*")
    sales_count = count_if(is_valid)

    def count_nulls_in_sales(value: Column) -> Column:
        return count_if(is_valid & isnull(value))

    def count_distinct_in_sales(value: Column) -> Column:
        return count_distinct(when(is_valid, value)) + least(
            count_nulls_in_sales(value), lit(1)
        )

    def measure_before_after(
        measure: Callable[[Column], Column], column: str
    ) -> tuple[Column, Column]:
        return measure(original_values[column]), measure(col(column))

    def count_before_after_filter(condition: Column) -> tuple[Column, Column]:
        return count_if(condition), count_if(is_valid & condition)

    return {
        ("dates", "rows"): (deduplicated_count, deduplicated_count),
        ("dates", "null_dates"): measure_before_after(count_nulls, "transaction_date"),
        ("prices", "rows"): (deduplicated_count, deduplicated_count),
        ("prices", "missing_prices"): measure_before_after(count_nulls, "price"),
        ("quantities", "rows"): (deduplicated_count, sales_count),
        ("quantities", "negative_rows"): count_before_after_filter(quantity < 0),
        ("quantities", "zero_rows"): count_before_after_filter(quantity == 0),
        ("categories", "rows"): (sales_count, sales_count),
        ("categories", "distinct_values"): measure_before_after(
            count_distinct_in_sales, "category"
        ),
        ("categories", "null_values"): measure_before_after(
            count_nulls_in_sales, "category"
        ),
        ("names", "rows"): (sales_count, sales_count),
        ("names", "distinct_values"): measure_before_after(
            count_distinct_in_sales, "product_name"
        ),
        ("names", "null_values"): measure_before_after(
            count_nulls_in_sales, "product_name"
        ),
        ("masking", "rows"): (sales_count, sales_count),
    }


def _compute_measures(df: DataFrame, measures: Measures) -> DataFrame:
    report_rows = [
        struct(lit(step), lit(metric), *before_after)
        for (step, metric), before_after in measures.items()
    ]
    report = df.agg(array(*report_rows).alias("lines")).select(inline("lines"))
    return report.toDF("step", "metric", "value_before", "value_after")
