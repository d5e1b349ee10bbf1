"""The eight KPI tables.

Their input is the output of :func:`tillwright.operators.cleaning.build_sales`. Its transaction ids
are unique, so counting non-null ids gives an exact distinct count and every KPI is a single
aggregation with partial aggregation before the shuffle.

``within`` lists additional grouping columns, such as ``workbook_id``; each KPI is computed
separately per group.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    try_divide,
    try_sum,
    zeroifnull,
)

from tillwright.functions.money import (
    format_currency,
    split_money,
    round_half_even,
    sum_money_parts,
)
from tillwright.scaling.ranking import top_k_per_group
from tillwright.storage.scratch import materialize


@dataclass(frozen=True)
class BreakdownKpi:
    """A KPI with one row per value of ``key``, sorted by descending revenue by default.

    Sales with a null key are excluded. Ties are broken by key, so ``top`` is a strict row limit.
    """

    key: str
    measures: Sequence[str]
    top: int | None = None
    in_key_order: bool = False

    def of(self, sales: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Compute the KPI table from sales."""
        return self.present(aggregate_totals(sales, *within, self.key), within)

    def present(self, totals: DataFrame, within: Sequence[str]) -> DataFrame:
        """Build the KPI table from totals already aggregated by key."""
        df = totals.where(isnotnull(self.key)).select(*within, self.key, *self.measures)
        sort_keys = [self.key] if self.in_key_order else [desc("revenue"), self.key]
        if self.top and not within:
            return df.orderBy(*sort_keys).limit(self.top)
        if self.top:
            df = top_k_per_group(df, within, sort_keys, self.top).drop("position")
        return df.orderBy(*within, *sort_keys)


@dataclass(frozen=True)
class HeadlineKpi:
    """A single-row KPI: a labelled ``value`` over all sales, also formatted as currency."""

    metric: str
    columns: Callable[[], dict[str, Column]]
    key = None

    def of(self, sales: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Compute the KPI table from sales."""
        return self.present(aggregate_totals(sales, *within), within)

    def present(self, totals: DataFrame, within: Sequence[str]) -> DataFrame:
        """Build the KPI table from the grand totals. Missing totals default to zero."""
        grand_totals = totals.groupBy(*within).agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("revenue", "transactions")
            )
        )
        output_columns = [column.alias(name) for name, column in self.columns().items()]
        df = grand_totals.select(
            *within, lit(self.metric).alias("metric"), *output_columns
        )
        return df.withColumn("formatted_value", format_currency("value"))


TOTAL_REVENUE = HeadlineKpi("Total Revenue", lambda: {"value": col("revenue")})
REVENUE_BY_CATEGORY = BreakdownKpi("category", ["revenue", "quantity", "transactions"])
REVENUE_BY_CITY = BreakdownKpi("city", ["revenue", "quantity", "transactions"])
MONTHLY_TREND = BreakdownKpi(
    "transaction_month", ["revenue", "transactions"], in_key_order=True
)
TOP_PRODUCTS = BreakdownKpi(
    "product_name", ["revenue", "quantity", "avg_discount"], top=5
)
REVENUE_BY_PAYMENT_METHOD = BreakdownKpi("payment_method", ["revenue", "transactions"])
REVENUE_BY_CHANNEL = BreakdownKpi("purchase_location", ["revenue", "transactions"])
AVERAGE_ORDER_VALUE = HeadlineKpi(
    "Average Order Value",
    lambda: {
        "total_revenue": col("revenue"),
        "transaction_count": col("transactions"),
        "value": round_half_even(try_divide("revenue", "transactions"), 2),
    },
)

# KPI definitions keyed by published table name, in report sheet order.
KPI_TABLES: dict[str, BreakdownKpi | HeadlineKpi] = {
    "kpi_total_revenue": TOTAL_REVENUE,
    "kpi_revenue_by_category": REVENUE_BY_CATEGORY,
    "kpi_revenue_by_city": REVENUE_BY_CITY,
    "kpi_monthly_trend": MONTHLY_TREND,
    "kpi_top5_products": TOP_PRODUCTS,
    "kpi_by_payment_method": REVENUE_BY_PAYMENT_METHOD,
    "kpi_online_vs_offline": REVENUE_BY_CHANNEL,
    "kpi_avg_order_value": AVERAGE_ORDER_VALUE,
}


def aggregate_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate revenue, quantity, transaction count and unweighted average discount by key."""
    return _split_revenue(sales).groupBy(*keys).agg(*_measures())


def build_kpi_tables(
    sales: DataFrame, within: Sequence[str] = (), names: Iterable[str] = KPI_TABLES
) -> dict[str, DataFrame]:
    """Build the named KPI tables, eagerly materializing all totals in one pass over the sales."""
    kpis = {name: KPI_TABLES[name] for name in names}
    keys = [kpi.key for kpi in kpis.values() if kpi.key]
    grouping_sets = [[*within, key] for key in keys] + [list(within)]
    is_overall = " AND ".join(["true", *(f"grouping({key}) = 1" for key in keys)])
    grouped = _split_revenue(sales).groupingSets(grouping_sets, *within, *keys)
    totals = materialize(
        grouped.agg(*_measures(), expr(is_overall).alias("overall")), "totals"
    )
    return {
        name: kpi.present(totals if kpi.key else totals.where("overall"), within)
        for name, kpi in kpis.items()
    }


def revenue_column(table_name: str) -> str:
    """Return the name of the revenue column in a report table."""
    overrides = {"kpi_total_revenue": "value", "kpi_avg_order_value": "total_revenue"}
    return overrides.get(table_name, "revenue")


def _split_revenue(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        dict(zip(["revenue", "_oversized"], split_money("revenue")))
    )


def _measures() -> list[Column]:
    return [
        sum_money_parts("revenue", "_oversized").alias("revenue"),
        try_sum("quantity").alias("quantity"),
        count("transaction_id").alias("transactions"),
        round_half_even(avg("discount"), 4).alias("avg_discount"),
    ]
