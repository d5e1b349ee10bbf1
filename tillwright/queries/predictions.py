"""Queries that train models on the extracts and return their predictions."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.analytics.customers import customer_summary
from tillwright.functions.labels import standardize_category
from tillwright.models.categories import CategoryModel
from tillwright.models.forecast import forecast_city_revenue
from tillwright.models.payment_risk import predict_failure_risk
from tillwright.models.prices import predict_prices
from tillwright.models.segments import segment_customers
from tillwright.queries import common_sql as sql
from tillwright.queries.common import (
    load_raw,
    load_raw_and_catalogue,
    load_feed_records,
    load_sales,
)


def learn_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each feed record's category with a model trained on the extracts' product names."""
    predictions_df = CategoryModel.fit(load_raw(spark, data_dir)).predict(
        load_feed_records(spark, data_dir)
    )
    known_category = standardize_category().alias("known_category")
    return predictions_df.select("record_id", known_category, "predicted_category")


def learn_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price charged for each sale and return it with the catalogue price."""
    predictions_df = predict_prices(*load_raw_and_catalogue(spark, data_dir))
    return predictions_df.select(
        "transaction_id", "split", "std_price", "predicted_price"
    )


def payment_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a failed payment attempt for each sale."""
    return predict_failure_risk(*load_raw_and_catalogue(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers, keyed by hashed email, into four segments by purchase count and spend."""
    customers_df = customer_summary(load_sales(spark, data_dir))
    return segment_customers(customers_df.select("email_hash", "purchases", "revenue"))


def monthly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's revenue for the next three months from its linear trend."""
    return forecast_city_revenue(load_sales(spark, data_dir))


MONTHLY_REVENUE_FORECAST_SQL = f"""{sql.WITH_TABLES},
sold AS (
    SELECT city, datediff('month', DATE '2000-01-01', day) AS month, {sql.money_sum()} AS revenue
    FROM sales WHERE city IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT city, unnest((SELECT generate_series(min(month), max(month)) FROM sold)) AS month
         FROM (SELECT DISTINCT city FROM sold)),
fitted AS (
    SELECT city, avg(month) AS middle, avg(coalesce(revenue, 0)) AS level,
           CASE WHEN count(*) > 1 THEN regr_slope(coalesce(revenue, 0), month) ELSE 0 END AS slope,
           unnest(generate_series(max(month) + 1, max(month) + 3)) AS ahead
    FROM grid LEFT JOIN sold USING (city, month) GROUP BY city)
SELECT city, strftime(DATE '2000-01-01' + to_months(ahead), '%Y-%m') AS forecast_month,
       level + slope * (ahead - middle) AS forecast_revenue
FROM fitted"""
