"""Revenue reports for dashboards. Each takes the output of ``cleaning.build_sales``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tillwright.functions.columns import with_pushdown_barrier
from tillwright.functions.dates import month_index, month_index_label
from tillwright.functions.money import (
    subtract_subtotals,
    sum_subtotals,
    line_revenue,
    subtotal,
    subtotal_to_double,
)
from tillwright.operators.kpis import aggregate_totals
from tillwright.operators.profiling import cells
from tillwright.scaling.ordered import RunningSum, range_partition_rows
from tillwright.scaling.ranking import top_k_per_group

CUBE_DIMENSIONS = ("city", "category", "purchase_location")
HIGHLIGHT_DIMENSIONS = (*CUBE_DIMENSIONS, "product_name", "payment_method")


def revenue_cube(
    sales: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Aggregate revenue, quantity and transaction count for every subset of the dimensions.

    A null dimension always means "all": rows with a null value are excluded from grouping sets
    that use that dimension. Sales are pre-aggregated so the cube does not expand the raw rows.
    """
    base_totals = sales.groupBy(*dimensions).agg(
        subtotal("revenue").alias("total"),
        F.sum("quantity").alias("quantity"),
        count("transaction_id").alias("transactions"),
    )
    non_null_keys_predicate = " AND ".join(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in dimensions
    )
    cube = base_totals.cube(*dimensions).agg(
        subtotal_to_double(sum_subtotals("total")).alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.sum("transactions").alias("transactions"),
        expr(non_null_keys_predicate).alias("_shown"),
    )
    return cube.where("_shown").drop("_shown")


def top_products_per_city(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` product names by revenue for each city."""
    totals = aggregate_totals(
        sales.dropna(subset=["city", "product_name"]), "city", "product_name"
    )
    top_products = top_k_per_group(
        totals, ["city"], [desc("revenue"), "product_name"], k
    )
    return top_products.select(
        "city", "position", "product_name", "revenue", "quantity"
    )


def monthly_category_growth(sales: DataFrame) -> DataFrame:
    """Return gap-filled monthly revenue per category, with growth ratios and a running total."""
    monthly = (
        with_pushdown_barrier(sales, "category", "transaction_date")
        .dropna(subset=["category", "transaction_date"])
        .groupBy("category", month_index().alias("sold_in"))
        .agg(subtotal("revenue").alias("sold"))
    )
    # These window partitions hold one row per calendar month, regardless of sales volume.
    next_sales_month = lead("sold_in").over(
        Window.partitionBy("category").orderBy("sold_in")
    )
    gap_filled = (
        monthly.withColumn("until", coalesce(next_sales_month - 1, "sold_in"))
        .withColumn("month", explode(sequence("sold_in", "until")))
        .selectExpr("category", "month", "IF(month = sold_in, sold, NULL) AS total")
    )
    window = Window.partitionBy("category").orderBy("month")
    revenue = zeroifnull(subtotal_to_double("total"))
    exact, oversized = (
        F.sum(part).over(window) for part in ("total.exact", "total.oversized")
    )
    return gap_filled.select(
        "category",
        month_index_label("month").alias("transaction_month"),
        revenue.alias("revenue"),
        try_divide(revenue, lag(revenue, 1).over(window)).alias("month_ratio"),
        try_divide(revenue, lag(revenue, 12).over(window)).alias("year_ratio"),
        (exact.cast("double") + oversized).alias("running_revenue"),
    )


def product_ranking(sales: DataFrame) -> DataFrame:
    """Rank products by descending revenue, with cumulative revenue and its share of the total."""
    products = (
        sales.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(subtotal("revenue").alias("total"))
        .withColumn("shortfall", -subtotal_to_double("total"))
    )
    ordered = range_partition_rows(products, [], ["shortfall", "product_id"])
    total_revenue = ordered.rows.agg(
        subtotal_to_double(sum_subtotals("total"))
    ).scalar()
    ranked = ordered.scan(
        position=RunningSum(lit(1)),
        exact=RunningSum(col("total.exact")),
        oversized=RunningSum(col("total.oversized")),
    ).rows
    running_revenue = subtotal_to_double(struct("exact", "oversized"))
    return ranked.select(
        "product_id",
        subtotal_to_double("total").alias("revenue"),
        "position",
        running_revenue.alias("running_revenue"),
        try_divide(running_revenue, total_revenue).alias("running_share"),
    )


def discount_impact(sales: DataFrame) -> DataFrame:
    """Compute the cost of each discount level per category and flag null or out-of-range levels."""
    gross = subtotal(line_revenue("quantity", "price", lit(0.0)))
    net = subtotal("revenue")
    return sales.groupBy("category", "discount").agg(
        coalesce(col("discount").between(0, 1), lit(False)).alias("in_range"),
        count("*").alias("row_count"),
        subtotal_to_double(gross).alias("gross_revenue"),
        subtotal_to_double(net).alias("revenue"),
        when(isnotnull("discount"), subtract_subtotals(gross, net)).alias(
            "discount_cost"
        ),
    )


def highlights(
    sales: DataFrame, dimensions: Sequence[str] = HIGHLIGHT_DIMENSIONS
) -> DataFrame:
    """Summarise each dimension by its top value by revenue and the lead over the runner-up."""
    totals = (
        cells(sales, dimensions, keep=["revenue"])
        .dropna(subset="value")
        .groupBy(col("column_name").alias("dimension"), "value")
        .agg(subtotal("revenue").alias("total"))
        .withColumn("revenue", subtotal_to_double("total"))
    )
    top_two = top_k_per_group(totals, ["dimension"], [desc("revenue"), "value"], 2)

    def value_at_rank(rank: int, column: str):
        return F.max(when(col("position") == rank, col(column)))

    return top_two.groupBy("dimension").agg(
        value_at_rank(1, "value").alias("leader"),
        value_at_rank(1, "revenue").alias("revenue"),
        value_at_rank(2, "value").alias("runner_up"),
        subtract_subtotals(value_at_rank(1, "total"), value_at_rank(2, "total")).alias(
            "lead"
        ),
    )
