"""Consistency checks that quantify catalogue mismatches, ambiguous dates and data drift."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    zeroifnull,
)

from tillwright.functions.columns import with_pushdown_barrier
from tillwright.functions.dates import parse_day_first, month_label
from tillwright.functions.money import (
    subtract_subtotals,
    sum_subtotals,
    money_sum,
    round_half_even,
    subtotal,
    subtotal_to_double,
)
from tillwright.functions.text import normalize_text, normalize_text_or_null
from tillwright.operators import cleaning
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.profiling import LABEL_COLUMNS, cells
from tillwright.scaling.clipping import sigma_clip
from tillwright.scaling.fuzzy import fuzzy_match_names
from tillwright.scaling.lookup import lookup_join
from tillwright.scaling.sampling import stratified_sample
from tillwright.storage.scratch import materialize

UNCLEANED_KPI_KEYS = ("city", "payment_method", "purchase_location")
DRIFT_COLUMNS = (*LABEL_COLUMNS, "product_id")


def find_category_conflicts(sales: DataFrame) -> DataFrame:
    """Aggregate sale counts and revenue by recorded category and catalogue category."""
    return sales.groupBy("category", "std_category").agg(
        coalesce(col("category") == col("std_category"), lit(False)).alias("agrees"),
        count("*").alias("row_count"),
        money_sum("revenue").alias("revenue"),
    )


def find_inconsistent_labels(
    sales: DataFrame, columns: Sequence[str] = UNCLEANED_KPI_KEYS
) -> DataFrame:
    """Find KPI labels with multiple spellings and sum the revenue outside the most frequent one."""
    spellings = (
        cells(sales, columns, keep=["revenue"])
        .dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("sales"), subtotal("revenue").alias("total"))
    )
    frequency_order = struct(-col("sales"), "value")
    variant_revenue = subtract_subtotals(
        sum_subtotals("total"), min_by("total", frequency_order)
    )
    labels = spellings.groupBy(
        "column_name", normalize_text("value").alias("normalized_value")
    ).agg(
        count("*").alias("spellings"),
        min_by("value", frequency_order).alias("main_spelling"),
        subtotal_to_double(sum_subtotals("total")).alias("revenue"),
        variant_revenue.alias("stray_revenue"),
    )
    return labels.where(col("spellings") > 1)


def price_variance(raw: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compare recorded sale prices with the catalogue price for each product."""
    sales = catalogue.attach(
        cleaning.select_raw_sales(raw).dropna(subset="price"), keyed_like=raw
    )
    price = col("price")
    list_price = col("std_price")
    overcharge = col("quantity") * (price - list_price)
    return (
        sales.dropna(subset="std_price")
        .groupBy("product_id", "std_price")
        .agg(
            count("*").alias("priced_rows"),
            count_if(price < list_price).alias("rows_below"),
            count_if(price > list_price).alias("rows_above"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            round_half_even(F.sum(overcharge), 2).alias("variance_amount"),
        )
    )


def mean_prices_without_outliers(raw: DataFrame) -> DataFrame:
    """Compute each product's mean price, excluding outliers beyond three standard deviations."""
    renames = {"mean": "usual_price", "low": "min_price", "high": "max_price"}
    return sigma_clip(raw, "product_id", "price").withColumnsRenamed(renames)


def suggest_products(raw: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Fuzzy-match rows with a null or unknown product id by name, within edit distance 2."""
    name = normalize_text_or_null("product_name").alias("name")
    unmatched = lookup_join(
        raw, catalogue.products.select("product_id"), ["product_id"], "left_anti"
    )
    orphans = materialize(unmatched.select("source", "row_seq", name), "orphans")
    candidates = catalogue.products.select(name, col("product_id").alias("id")).dropna()
    matched = lookup_join(
        orphans, fuzzy_match_names(orphans.dropna(subset="name"), candidates), ["name"]
    )
    return matched.selectExpr(
        "source", "row_seq", "id AS matched_product_id", "distance AS edit_distance"
    )


def ambiguous_date_exposure(raw: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Aggregate the sales and revenue that would change month if dates were parsed day-first."""
    sales = cleaning.build_sales(
        raw.withColumn("_cell", col("transaction_date")), catalogue
    )
    reparsed = sales.withColumn("day_first", parse_day_first("_cell")).dropna(
        subset="day_first"
    )
    return (
        with_pushdown_barrier(reparsed, "transaction_date")
        .where("day_first != transaction_date")
        .groupBy(
            month_label().alias("transaction_month"),
            month_label("day_first").alias("day_first_month"),
        )
        .agg(count("*").alias("row_count"), money_sum("revenue").alias("revenue"))
    )


def batch_drift(
    baseline: DataFrame, records: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the total variation distance from the baseline for each feed batch and column.

    The distance is one minus the overlap of the two distributions, so only the values that occur in
    a batch have to be looked up. The overlap is summed as integers to avoid floating-point error.
    """
    cell = struct("column_name", "value").alias("cell")
    baseline_counts = (
        cells(baseline, columns).groupBy(cell).agg(count("*").alias("usual"))
    )
    batch_counts = materialize(
        cells(records, columns, keep=["batch_no"]).groupBy("batch_no", cell).count(),
        "frequencies",
    )
    batch_sizes = (
        batch_counts.where(col("cell.column_name") == columns[0])
        .groupBy("batch_no")
        .agg(F.sum("count").alias("row_count"))
    )
    joined = lookup_join(batch_counts, batch_sizes, ["batch_no"]).join(
        baseline_counts, "cell", "left"
    )

    baseline_rows = lit(baseline.count()).cast("decimal(18,0)")
    batch_rows = col("row_count").cast("decimal(18,0)")
    overlap = F.sum(
        least(col("count") * baseline_rows, zeroifnull("usual") * batch_rows)
    )
    max_overlap = baseline_rows * batch_rows
    return joined.groupBy("batch_no", "cell.column_name", "row_count").agg(
        try_divide(
            (max_overlap - overlap).cast("double"), max_overlap.cast("double")
        ).alias("distance"),
        count_if(isnull("usual")).alias("new_values"),
    )


def audit_sample(
    raw: DataFrame, fraction: Fraction = Fraction(1, 100), seed: int = 0
) -> DataFrame:
    """Sample a reproducible random ``fraction`` of sales, stratified by source and category."""
    strata = ["source", "category"]
    sales = cleaning.map_categories(cleaning.select_raw_sales(raw)).select(
        "transaction_id", *strata
    )
    return stratified_sample(sales, strata, ["transaction_id"], fraction, seed)
