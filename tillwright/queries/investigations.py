"""Diagnostic queries on payments, prices, dates, products and customers."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.analytics import consistency, customers, payments
from tillwright.operators.cleaning import parse_dates, select_raw_sales
from tillwright.queries import common_sql as sql
from tillwright.queries.common import (
    load_raw,
    load_raw_and_catalogue,
    load_feed_records,
    load_sales,
    new_output_dir,
)
from tillwright.storage.publication import Publication


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the conflicting columns of each duplicated transaction, before deduplication."""
    return payments.find_duplicate_conflicts(load_raw(spark, data_dir))


DUPLICATE_CONFLICTS_SQL = f"""{sql.WITH_TABLES}
SELECT transaction_id, count(*) AS row_count, count(DISTINCT source) = 2 AS in_both_sources,
       {sql.count_if(sql.SUCCESSFUL)} AS successful_rows,
       concat_ws(',', CASE WHEN count(DISTINCT discount) > 1 THEN 'discount' END,
                      CASE WHEN count(DISTINCT price) > 1 THEN 'price' END,
                      CASE WHEN count(DISTINCT product_id) > 1 THEN 'product_id' END,
                      CASE WHEN count(DISTINCT quantity) > 1 THEN 'quantity' END,
                      CASE WHEN count(DISTINCT day) > 1 THEN 'transaction_date' END)
           AS conflicting_columns
FROM raw WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1"""


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate purchases recorded under different transaction ids."""
    return payments.find_suspected_double_charges(load_raw(spark, data_dir))


SUSPECTED_DOUBLE_CHARGES_SQL = f"""{sql.WITH_TABLES}
SELECT transaction_id, min(transaction_id) OVER alike AS first_transaction_id,
       count(*) OVER alike AS group_size
FROM sales
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL
  AND email <> sha256('')
WINDOW alike AS (PARTITION BY email, product_id, quantity, day)
QUALIFY transaction_id > first_transaction_id"""


def payment_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's failure count and retry recovery rate per payment method."""
    return payments.retry_outcomes(load_feed_records(spark, data_dir))


PAYMENT_RETRY_OUTCOMES_SQL = f"""{sql.WITH_TABLES},
tried AS (
    SELECT first(payment_method ORDER BY batch_no, record_id) AS payment_method,
           count(*) AS records,
           bool_or({sql.FAILED}) AS failed, bool_or({sql.SUCCESSFUL}) AS succeeded
    FROM feed WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
SELECT payment_method, count(*) AS transactions, sum(records)::BIGINT AS attempts,
       {sql.count_if("failed")} AS failed_transactions,
       {sql.count_if("failed AND succeeded")} AS recovered_transactions,
       recovered_transactions / nullif(failed_transactions, 0) AS recovery_rate
FROM tried GROUP BY payment_method"""


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each combination of entered category and catalogue category."""
    return consistency.find_category_conflicts(load_sales(spark, data_dir))


CATEGORY_CONFLICTS_SQL = f"""{sql.WITH_TABLES}
SELECT category, std_category, coalesce(category = std_category, false) AS agrees,
       count(*) AS row_count, {sql.money_sum()} AS revenue
FROM sales GROUP BY category, std_category"""


def split_kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities, payment methods and channels whose KPI revenue is split by spelling variants."""
    return consistency.find_inconsistent_labels(load_sales(spark, data_dir))


SPLIT_KPI_LABELS_SQL = f"""{sql.WITH_TABLES},
spelt AS (
    SELECT column_name, value, count(*) AS n, {sql.money_sum()} AS amount
    FROM sales UNPIVOT (value FOR column_name IN (city, payment_method, purchase_location))
    GROUP BY 1, 2)
SELECT column_name, {sql.normalized("value")} AS normalized_value, count(*) AS spellings,
       first(value ORDER BY n DESC, value) AS main_spelling, {sql.money_sum("amount")} AS revenue,
       round(revenue - first(amount ORDER BY n DESC, value), 2) AS stray_revenue
FROM spelt GROUP BY 1, 2 HAVING count(*) > 1"""


def price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charged prices with the catalogue price for each product."""
    return consistency.price_variance(*load_raw_and_catalogue(spark, data_dir))


PRICE_VARIANCE_SQL = f"""{sql.WITH_TABLES}
SELECT product_id, std_price, count(*) AS priced_rows,
       {sql.count_if("price < std_price")} AS rows_below,
       {sql.count_if("price > std_price")} AS rows_above,
       min(price) AS min_price, max(price) AS max_price,
       round(sum(quantity * (price - std_price)), 2) AS variance_amount
FROM sales WHERE own_price IS NOT NULL AND std_price IS NOT NULL GROUP BY product_id, std_price"""


def robust_product_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's mean selling price, excluding outliers as likely data entry errors."""
    return consistency.mean_prices_without_outliers(load_raw(spark, data_dir))


ROBUST_PRODUCT_PRICES_SQL = f"""{sql.WITH_TABLES},
clipped AS (
    SELECT product_id, count(*) AS all_rows, 0 AS rounds, list(price) AS kept
    FROM raw WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY product_id
    UNION ALL
    SELECT product_id, all_rows, rounds + 1, [p FOR p IN kept IF abs(p - mean) <= reach]
    FROM (SELECT *, list_avg(kept) AS mean, 3 * list_stddev_samp(kept) AS reach FROM clipped)
    WHERE list_min(kept) < list_max(kept)
      AND greatest(mean - list_min(kept), list_max(kept) - mean) > reach)
SELECT product_id, len(kept) AS kept_rows, all_rows - len(kept) AS dropped_rows, rounds,
       list_avg(kept) AS usual_price, list_min(kept) AS min_price, list_max(kept) AS max_price
FROM clipped QUALIFY rounds = max(rounds) OVER (PARTITION BY product_id)"""


def ambiguous_date_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue that would change months if ambiguous dates were parsed day-first."""
    return consistency.ambiguous_date_exposure(*load_raw_and_catalogue(spark, data_dir))


AMBIGUOUS_DATE_EXPOSURE_SQL = f"""{sql.WITH_TABLES}
SELECT transaction_month, strftime(day, '%Y-%d') AS day_first_month, count(*) AS row_count,
       {sql.money_sum()} AS revenue
FROM sales
WHERE regexp_matches(date_cell, '^ *[0-9][0-9]?[/-]') AND day(day) <= 12 AND day(day) <> month(day)
GROUP BY 1, 2"""


def orphan_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalogue product, matched by name, for each row without a known product id."""
    return consistency.suggest_products(*load_raw_and_catalogue(spark, data_dir))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each feed batch relative to the extracts."""
    return consistency.batch_drift(
        load_raw(spark, data_dir), load_feed_records(spark, data_dir)
    )


BATCH_DRIFT_SQL = f"""{sql.WITH_TABLES},
shares AS (
    SELECT source = 'retail_feed' AS in_feed, batch_no, column_name, value, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY in_feed, batch_no, column_name) AS share
    FROM (SELECT * REPLACE (product_id::VARCHAR AS product_id) FROM raw_with_feed)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(consistency.DRIFT_COLUMNS)}))
    GROUP BY 1, 2, 3, 4),
sides AS (
    SELECT batch_no, column_name, value, n, share FROM shares WHERE in_feed
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT batch_no) FROM feed)), column_name, value, 0, -share
    FROM shares WHERE NOT in_feed),
gaps AS (SELECT batch_no, column_name, sum(n) AS n, abs(sum(share)) AS gap, min(share) > 0 AS is_new
         FROM sides GROUP BY batch_no, column_name, value)
SELECT batch_no, column_name, sum(n)::BIGINT AS row_count,
       CASE WHEN NOT bool_and(is_new) THEN sum(gap) / 2 END AS distance,
       {sql.count_if("is_new")} AS new_values
FROM gaps GROUP BY batch_no, column_name"""


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of sales, stratified by source and category."""
    return consistency.audit_sample(load_raw(spark, data_dir)).select(
        "transaction_id", "source", "category", "stratum_rows"
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise purchases per customer, keyed by hashed email."""
    return customers.customer_summary(load_sales(spark, data_dir))


CUSTOMER_SUMMARY_SQL = f"""{sql.WITH_TABLES}
SELECT email AS email_hash, count(*) AS purchases, {sql.money_sum()} AS revenue,
       count(DISTINCT product_id) AS products, min(day) AS first_date, max(day) AS last_date
FROM sales WHERE email <> sha256('') GROUP BY email"""


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per city and month, then estimate distinct customers at every rollup level."""
    sketches_df = customers.build_reach_sketches(
        parse_dates(select_raw_sales(load_raw(spark, data_dir)))
    )
    tables = Publication(spark, new_output_dir(spark)).publish(
        {"reach_sketches": sketches_df}
    )
    return customers.estimate_customer_reach(tables.read("reach_sketches"))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked masked emails and phone numbers into identity clusters."""
    return customers.build_identity_clusters(load_raw(spark, data_dir))
