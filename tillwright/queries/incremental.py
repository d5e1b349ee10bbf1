"""Queries that incrementally update stored tables from the feed and catalogue updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwright import schema
from tillwright.operators import catalogue_updates
from tillwright.plans import catalogue as catalogue_jobs
from tillwright.plans.incremental import merge_feed, update_city_kpi
from tillwright.plans.monthly import refresh_from_feed
from tillwright.queries import common_sql as sql
from tillwright.queries.common import (
    load_catalogue,
    load_feed_records,
    load_table,
    new_output_dir,
)
from tillwright.sources.tables import InputFolder


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table, upsert each feed batch into it and return the result."""
    table = merge_feed(InputFolder(spark, data_dir), new_output_dir(spark))
    return table.read().select(
        "transaction_id",
        "source",
        "product_id",
        "price",
        "quantity",
        "transaction_date",
        "payment_status",
        "revenue",
    )


SALES_WITH_FEED_SQL = f"""{sql.WITH_TABLES}
SELECT transaction_id, source, product_id, price, quantity, transaction_date, payment_status,
       revenue
FROM sales_with_feed"""


def incremental_city_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the city KPI after each feed batch."""
    return update_city_kpi(InputFolder(spark, data_dir), new_output_dir(spark)).read()


CITY_KPI_PER_BATCH_SQL = f"""{sql.WITH_TABLES},
known AS (SELECT * FROM raw_with_feed
          JOIN (SELECT DISTINCT batch_no AS as_of FROM feed) ON batch_no <= as_of)
SELECT as_of AS batch_no, city, {sql.money_sum()} AS revenue, sum(quantity)::BIGINT AS quantity,
       count(DISTINCT transaction_id) AS transactions
FROM ({sql.sales_of("known", within="as_of,")}) WHERE city IS NOT NULL GROUP BY as_of, city"""


def month_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sales partitioned by month, apply the feed and report which months were rewritten."""
    return refresh_from_feed(InputFolder(spark, data_dir), new_output_dir(spark))


MONTH_REFRESH_SQL = f"""{sql.WITH_TABLES},
states AS (
    SELECT transaction_month, source, row_seq, revenue, false AS after FROM sales
    UNION ALL SELECT transaction_month, source, row_seq, revenue, true FROM sales_with_feed),
marked AS (SELECT *, count(*) OVER (PARTITION BY source, row_seq) = 1 AS moved FROM states)
SELECT transaction_month, {sql.count_if("NOT after")} AS rows_before,
       {sql.count_if("after")} AS rows_after,
       {sql.money_sum("CASE WHEN after THEN revenue END")} AS revenue_after,
       bool_or(moved) AS rewritten
FROM marked GROUP BY transaction_month"""


def product_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the catalogue updates and return the latest version of each product."""
    tables = catalogue_jobs.update_products(
        InputFolder(spark, data_dir), new_output_dir(spark)
    )
    return tables.read(catalogue_jobs.PRODUCTS).drop("update_id", "changed_at")


CURRENT_PRODUCTS_SQL = f"""{sql.WITH_CURRENT_PRODUCTS}
SELECT c.*, CASE WHEN p.product_id IS NULL THEN 'inserted'
                 WHEN c.product_name IS DISTINCT FROM p.product_name
                   OR c.category IS DISTINCT FROM p.category
                   OR c.price IS DISTINCT FROM p.price THEN 'updated'
                 ELSE 'unchanged' END AS change_type
FROM current_products c LEFT JOIN products p ON c.product_id = p.product_id"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each product's price history (SCD Type 2)."""
    tables = catalogue_jobs.store_price_history(
        InputFolder(spark, data_dir), new_output_dir(spark)
    )
    return tables.read(catalogue_jobs.PRICE_HISTORY)


PRODUCT_PRICE_HISTORY_SQL = f"""{sql.WITH_TABLES},
entries AS (
    FROM (FROM products UNION ALL BY NAME FROM updates)
    QUALIFY 1 = row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC)),
starts AS (
    FROM entries WINDOW timeline AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1 OR price IS DISTINCT FROM lag(price) OVER timeline)
SELECT product_id, (row_number() OVER timeline)::INT AS version_no, price, changed_at AS valid_from,
       lead(changed_at) OVER timeline AS valid_to
FROM starts WINDOW timeline AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)"""


def fill_prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing feed prices with the catalogue price as of each record's timestamp."""
    feed_df = load_feed_records(spark, data_dir).select(
        "record_id", "recorded_at", "received_at", "product_id", "price"
    )
    updates_df = load_table(spark, data_dir, schema.CATALOGUE_UPDATES)
    filled_df = catalogue_updates.fill_prices_as_of(
        feed_df, load_catalogue(spark, data_dir), updates_df
    )
    return filled_df.select("record_id", "product_id", "std_price", "price")


FILL_PRICES_AS_OF_SQL = f"""{sql.WITH_TABLES},
effective AS (
    FROM updates
    QUALIFY 1 = row_number() OVER (PARTITION BY product_id, changed_at ORDER BY update_id DESC))
SELECT record_id, f.product_id,
       CASE WHEN u.update_id IS NULL THEN p.price ELSE u.price END AS std_price,
       coalesce(f.price, std_price) AS price
FROM feed f ASOF LEFT JOIN effective u
    ON f.product_id = u.product_id AND coalesce(recorded_at, received_at) >= changed_at
LEFT JOIN products p ON f.product_id = p.product_id"""


def orphan_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed records quarantined by enrichment, flagging those released after updates."""
    tables = catalogue_jobs.repair_orphans(
        InputFolder(spark, data_dir), new_output_dir(spark)
    )
    output_columns = ["record_id", "product_id", "std_category", "std_price"]
    released_df = tables.read(catalogue_jobs.ENRICHED).where("was_held")
    quarantined_df = tables.read(catalogue_jobs.QUARANTINE)
    return released_df.select(*output_columns, lit(True).alias("released")).union(
        quarantined_df.select(*output_columns, lit(False))
    )


ORPHAN_REPAIR_SQL = f"""{sql.WITH_CURRENT_PRODUCTS}
SELECT record_id, f.product_id, c.category AS std_category, c.price AS std_price,
       NOT {sql.IS_UNMATCHED} AS released
FROM feed f LEFT JOIN products p ON f.product_id = p.product_id
LEFT JOIN current_products c ON f.product_id = c.product_id
WHERE p.category IS NULL OR p.price IS NULL"""
