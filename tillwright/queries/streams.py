"""Queries that replay stored input through each streaming job, stopping it after every batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwright import schema
from tillwright.queries import common_sql as sql
from tillwright.queries.common import load_catalogue, load_table, new_output_dir
from tillwright.storage.publication import Publication, Release
from tillwright.streaming import (
    best_records,
    category_kpi,
    clean_ingest,
    payment_alerts,
    quality_windows,
    workbook_intake,
)
from tillwright.streaming.replay import replay

# Declared schema and arrival timestamp column for each streamed table.
_STREAMED_TABLES = {
    schema.FEED: (schema.FEED_COLUMNS, "received_at"),
    schema.WORKBOOKS: (schema.WORKBOOK_COLUMNS, "uploaded_at"),
}
_WITHIN_LATENESS_LIMIT = "received_at <= recorded_at + INTERVAL 24 HOURS"


def stream_clean_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed record, cleaned and masked, with its validation outcome."""
    job = partial(clean_ingest.clean_ingest, catalogue=load_catalogue(spark, data_dir))
    tables = _replay_stream(spark, data_dir, schema.FEED, job)
    records_df = tables.read(clean_ingest.CLEAN).unionByName(
        tables.read(clean_ingest.QUARANTINE)
    )
    return records_df.select(
        "record_id",
        "transaction_id",
        *schema.CONTACT_COLUMNS,
        "product_name",
        "category",
        "price",
        "quantity",
        "transaction_date",
        "outcome",
    )


CLEANED_RECORDS_SQL = f"""{sql.WITH_TABLES}
SELECT record_id, transaction_id, email, phone, product_name, category, price, quantity,
       transaction_date, CASE
    WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
    WHEN {sql.FAILED} THEN 'failed_payment'
    WHEN price IS NULL THEN 'missing_price'
    WHEN category IS NULL THEN 'missing_category'
    WHEN product_name IS NULL THEN 'missing_product_name' ELSE 'accepted' END AS outcome
FROM ({sql.cleaned("feed")})"""


def stream_priority_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority feed record and the attempt count for each transaction."""
    tables = _replay_stream(spark, data_dir, schema.FEED, best_records.best_records)
    return best_records.BEST_RECORDS.read(tables)


BEST_RECORDS_SQL = f"""{sql.WITH_TABLES},
counted AS (SELECT *, count(*) OVER (PARTITION BY transaction_id) AS attempts FROM feed)
SELECT transaction_id, record_id, batch_no, payment_status, product_id, quantity, attempts
FROM ({sql.deduplicated("counted")})"""


def stream_monthly_category_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed revenue by month and category, corrected whenever a record is superseded."""
    job = partial(
        category_kpi.monthly_category_kpi, catalogue=load_catalogue(spark, data_dir)
    )
    return category_kpi.read_monthly_category_kpi(
        _replay_stream(spark, data_dir, schema.FEED, job)
    )


MONTHLY_CATEGORY_KPI_SQL = f"""{sql.WITH_TABLES}
SELECT transaction_month, category, {sql.money_sum()} AS revenue, sum(quantity)::BIGINT AS quantity,
       count(DISTINCT transaction_id) AS transactions
FROM feed_sales WHERE category IS NOT NULL GROUP BY transaction_month, category"""


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed quality issues per event-time hour, excluding records past the lateness limit."""
    tables = _replay_stream(
        spark, data_dir, schema.FEED, quality_windows.quality_windows
    )
    return tables.read(quality_windows.HOURLY)


HOURLY_QUALITY_SQL = f"""{sql.WITH_TABLES}
SELECT date_trunc('hour', recorded_at) AS window_start, count(*) AS row_count,
       count(*) - count(price) AS null_prices,
       {sql.count_if("quantity <= 0")} AS quantity_lte_zero_rows,
       {sql.count_if(sql.FAILED)} AS failed_payment_rows,
       count(*) - count(label) AS unmapped_categories, count(*) - count(day) AS unparseable_dates
FROM feed WHERE {_WITHIN_LATENESS_LIMIT} GROUP BY 1"""


def stream_failed_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed payment to a successful retry within one hour, or flag it as an alert."""
    tables = _replay_stream(
        spark, data_dir, schema.FEED, payment_alerts.failed_payment_alerts
    )
    return payment_alerts.close_alerts(spark, tables.root.path).read(
        payment_alerts.OUTCOMES
    )


FAILED_PAYMENT_ALERTS_SQL = f"""{sql.WITH_TABLES},
timely AS (FROM feed WHERE transaction_id IS NOT NULL AND {_WITHIN_LATENESS_LIMIT})
SELECT f.record_id, f.transaction_id, s.record_id AS retry_record_id,
       floor(epoch(s.recorded_at - f.recorded_at))::BIGINT AS wait_seconds,
       s.record_id IS NULL AS alert
FROM (FROM timely WHERE {sql.FAILED}) f LEFT JOIN (FROM timely WHERE {sql.SUCCESSFUL}) s
    ON s.transaction_id = f.transaction_id
   AND s.recorded_at BETWEEN f.recorded_at AND f.recorded_at + INTERVAL 1 HOUR
QUALIFY 1 = row_number() OVER (PARTITION BY f.record_id ORDER BY s.recorded_at, s.record_id)"""


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion log with the status of each uploaded workbook."""
    tables = _replay_stream(
        spark, data_dir, schema.WORKBOOKS, workbook_intake.workbook_intake
    )
    log_df = tables.read(workbook_intake.LOG)
    return log_df.select("workbook_id", "status", "duplicate_of", "loaded_rows")


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job: Callable[..., DataStreamWriter],
) -> Release:
    source_df = load_table(spark, data_dir, table_name)
    output_dir = new_output_dir(spark)
    replay(
        source_df, *_STREAMED_TABLES[table_name], partial(job, output_dir=output_dir)
    )
    return Publication(spark, output_dir).current()
