"""The eight KPI tables and dashboard reports, computed from the extracts without quality gates."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.analytics import revenue
from tillwright.operators import cleaning, kpis, sketches
from tillwright.queries import common_sql as sql
from tillwright.queries.common import load_raw_and_catalogue, load_sales

_REVENUE = f"{sql.money_sum()} AS revenue"
_QUANTITY = "sum(quantity)::BIGINT AS quantity"
_TRANSACTIONS = "count(DISTINCT transaction_id) AS transactions"


def _grouped_sql(key: str, *measures: str) -> str:
    return f"""{sql.WITH_TABLES}
    SELECT {key}, {", ".join(measures)} FROM sales WHERE {key} IS NOT NULL GROUP BY {key}"""


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue across all sales."""
    return _compute_revenue_kpi(kpis.TOTAL_REVENUE, spark, data_dir)


TOTAL_REVENUE_SQL = f"""{sql.WITH_TABLES}
SELECT 'Total Revenue' AS metric, {sql.money_sum()} AS value,
       format('${{:,.2f}}', value) AS formatted_value
FROM sales"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units sold and transaction count per standard category."""
    return _compute_revenue_kpi(kpis.REVENUE_BY_CATEGORY, spark, data_dir)


REVENUE_BY_CATEGORY_SQL = _grouped_sql("category", _REVENUE, _QUANTITY, _TRANSACTIONS)


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units sold and transaction count per city."""
    return _compute_revenue_kpi(kpis.REVENUE_BY_CITY, spark, data_dir)


REVENUE_BY_CITY_SQL = _grouped_sql("city", _REVENUE, _QUANTITY, _TRANSACTIONS)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and transaction count per month."""
    return _compute_revenue_kpi(kpis.MONTHLY_TREND, spark, data_dir)


MONTHLY_TREND_SQL = _grouped_sql("transaction_month", _REVENUE, _TRANSACTIONS)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five product names by revenue."""
    return kpis.TOP_PRODUCTS.of(load_sales(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
{_grouped_sql("product_name", _REVENUE, _QUANTITY, "round(avg(discount), 4) AS avg_discount")}
ORDER BY revenue DESC, product_name LIMIT 5"""


def revenue_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and transaction count per payment method."""
    return _compute_revenue_kpi(kpis.REVENUE_BY_PAYMENT_METHOD, spark, data_dir)


REVENUE_BY_PAYMENT_METHOD_SQL = _grouped_sql("payment_method", _REVENUE, _TRANSACTIONS)


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and transaction count per sales channel."""
    return _compute_revenue_kpi(kpis.REVENUE_BY_CHANNEL, spark, data_dir)


REVENUE_BY_CHANNEL_SQL = _grouped_sql("purchase_location", _REVENUE, _TRANSACTIONS)


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value with total revenue and transaction count."""
    return _compute_revenue_kpi(kpis.AVERAGE_ORDER_VALUE, spark, data_dir)


AVERAGE_ORDER_VALUE_SQL = f"""{sql.WITH_TABLES}
SELECT 'Average Order Value' AS metric, {sql.money_sum()} AS total_revenue,
       count(DISTINCT transaction_id) AS transaction_count,
       round(total_revenue / nullif(transaction_count, 0), 2) AS value,
       format('${{:,.2f}}', value) AS formatted_value
FROM sales"""


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by city, category and channel, including all subtotals."""
    return revenue.revenue_cube(load_sales(spark, data_dir))


REVENUE_CUBE_SQL = f"""{sql.WITH_TABLES}
SELECT city, category, purchase_location, {_REVENUE}, {_QUANTITY}, {_TRANSACTIONS}
FROM sales GROUP BY CUBE (city, category, purchase_location)
HAVING (grouping(city) = 1 OR city IS NOT NULL) AND (grouping(category) = 1 OR category IS NOT NULL)
   AND (grouping(purchase_location) = 1 OR purchase_location IS NOT NULL) AND count(*) > 0"""


def top_products_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each city."""
    return revenue.top_products_per_city(load_sales(spark, data_dir))


TOP_PRODUCTS_PER_CITY_SQL = f"""{sql.WITH_TABLES},
totals AS (SELECT city, product_name, {_REVENUE}, {_QUANTITY} FROM sales
           WHERE city IS NOT NULL AND product_name IS NOT NULL GROUP BY city, product_name)
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY revenue DESC, product_name)::INT AS position,
       product_name, revenue, quantity
FROM totals QUALIFY position <= 5"""


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly revenue per category, with growth ratios and a running total."""
    return revenue.monthly_category_growth(load_sales(spark, data_dir))


MONTHLY_CATEGORY_GROWTH_SQL = f"""{sql.WITH_TABLES},
sold AS (SELECT category, date_trunc('month', day) AS month, {_REVENUE} FROM sales
         WHERE category IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT category,
                 unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
          FROM sold GROUP BY category),
filled AS (SELECT category, month, coalesce(revenue, 0) AS revenue
           FROM spans LEFT JOIN sold USING (category, month))
SELECT category, strftime(month, '%Y-%m') AS transaction_month, revenue,
       revenue / nullif(lag(revenue, 1) OVER months, 0) AS month_ratio,
       revenue / nullif(lag(revenue, 12) OVER months, 0) AS year_ratio,
       {sql.money_sum(over="OVER months")} AS running_revenue
FROM filled WINDOW months AS (PARTITION BY category ORDER BY month)"""


def product_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with running totals to show revenue concentration."""
    return revenue.product_ranking(load_sales(spark, data_dir))


PRODUCT_REVENUE_RANKING_SQL = f"""{sql.WITH_TABLES},
totals AS (SELECT product_id, {_REVENUE} FROM sales WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, revenue, row_number() OVER ranking AS position,
       {sql.money_sum(over="OVER ranking")} AS running_revenue,
       {sql.money_sum(over="OVER ranking")} / nullif({sql.money_sum(over="OVER ()")}, 0)
           AS running_share
FROM totals WINDOW ranking AS (ORDER BY revenue DESC, product_id)"""


def discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of each discount level per category."""
    return revenue.discount_impact(load_sales(spark, data_dir))


DISCOUNT_IMPACT_SQL = f"""{sql.WITH_TABLES},
levels AS (
    SELECT category, discount, coalesce(discount BETWEEN 0 AND 1, false) AS in_range,
           count(*) AS row_count, {sql.money_sum(sql.revenue(discount="0"))} AS gross_revenue,
           {_REVENUE}
    FROM sales GROUP BY category, discount)
SELECT *, CASE WHEN discount IS NOT NULL THEN round(gross_revenue - revenue, 2) END AS discount_cost
FROM levels"""


def revenue_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top city, category, channel, product and payment method with its revenue lead."""
    return revenue.highlights(load_sales(spark, data_dir))


REVENUE_HIGHLIGHTS_SQL = f"""{sql.WITH_TABLES},
totals AS (
    SELECT dimension, value, {_REVENUE}
    FROM sales UNPIVOT (value FOR dimension IN ({", ".join(revenue.HIGHLIGHT_DIMENSIONS)}))
    GROUP BY dimension, value)
SELECT dimension, value AS leader, revenue, lead(value) OVER places AS runner_up,
       round(revenue - lead(revenue) OVER places, 2) AS lead
FROM totals WINDOW places AS (PARTITION BY dimension ORDER BY revenue DESC, value)
QUALIFY row_number() OVER places = 1"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail quantiles of order value per category."""
    return sketches.order_value_quantiles(load_sales(spark, data_dir))


def _compute_revenue_kpi(
    kpi: kpis.BreakdownKpi | kpis.HeadlineKpi, spark: SparkSession, data_dir: str
) -> DataFrame:
    keys = [kpi.key] if kpi.key else []
    return kpi.of(
        cleaning.build_revenue_lines(*load_raw_and_catalogue(spark, data_dir), *keys)
    )
