"""End-to-end batch jobs on the extracts, plus two failure scenarios for the report job."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillwright import schema
from tillwright.errors import QualityGateError
from tillwright.functions.money import money_sum
from tillwright.operators.combine import union_by_name
from tillwright.operators.kpis import KPI_TABLES, revenue_column
from tillwright.plans import stages
from tillwright.plans.report import CLEAN_DATA, ReportRun, reconcile, run_report
from tillwright.queries import common_sql as sql
from tillwright.queries import kpis
from tillwright.queries.common import load_sales, new_output_dir
from tillwright.sources.tables import InputFolder
from tillwright.storage.publication import Publication

logger = logging.getLogger(__name__)


def full_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report and return its clean table. If a gate fails, log it and return no rows."""
    try:
        return run_report(InputFolder(spark, data_dir), new_output_dir(spark)).read(
            CLEAN_DATA
        )
    except QualityGateError as exc:
        logger.error("nothing was published: %s", exc)
    return load_sales(spark, data_dir).limit(0)


PUBLISHED_CLEAN_DATA_SQL = f"""{sql.WITH_TABLES}
SELECT {sql.BUSINESS_COLUMNS}, order_note, source, std_category, std_price, revenue, transaction_month
FROM sales WHERE NOT EXISTS (FROM sales WHERE {sql.FAILS_CLEANING_GATE} OR {sql.IS_UNMATCHED})"""


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the seven cleaning steps and return the stored result."""
    tables = stages.store_clean_transactions(
        InputFolder(spark, data_dir), new_output_dir(spark)
    )
    return tables.read("clean_transactions")


CLEAN_TRANSACTIONS_SQL = (
    f"{sql.WITH_TABLES} SELECT {sql.BUSINESS_COLUMNS}, order_note, source FROM sales"
)


def merge_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sales by source, union them and enrich them with the catalogue category and price."""
    tables = stages.merge_and_enrich(
        InputFolder(spark, data_dir), new_output_dir(spark)
    )
    return tables.read("enriched").select(
        "source",
        "transaction_id",
        "product_id",
        "quantity",
        "std_category",
        "std_price",
    )


MERGE_AND_ENRICH_SQL = f"""{sql.WITH_TABLES}
SELECT source, transaction_id, product_id, quantity, std_category, std_price FROM sales"""


def kpi_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a previous report's nine tables, read them back and reconcile their revenue."""
    output_dir = _seed_previous_report(spark, data_dir)
    return reconcile(
        run_report(InputFolder(spark, data_dir), output_dir, enforce_gates=False)
    )


_REPORT_TABLES_SQL = {
    CLEAN_DATA: f"{sql.WITH_TABLES} FROM sales",
    "kpi_total_revenue": kpis.TOTAL_REVENUE_SQL,
    "kpi_revenue_by_category": kpis.REVENUE_BY_CATEGORY_SQL,
    "kpi_revenue_by_city": kpis.REVENUE_BY_CITY_SQL,
    "kpi_monthly_trend": kpis.MONTHLY_TREND_SQL,
    "kpi_top5_products": kpis.TOP_PRODUCTS_SQL,
    "kpi_by_payment_method": kpis.REVENUE_BY_PAYMENT_METHOD_SQL,
    "kpi_online_vs_offline": kpis.REVENUE_BY_CHANNEL_SQL,
    "kpi_avg_order_value": kpis.AVERAGE_ORDER_VALUE_SQL,
}
_REPORT_SUMS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               {sql.money_sum(revenue_column(name))} AS revenue FROM ({query})"""
    for name, query in _REPORT_TABLES_SQL.items()
)
REPORT_RECONCILIATION_SQL = f"""
SELECT *, round(max(revenue) FILTER (WHERE table_name = 'clean_data') OVER () - revenue, 2)
    AS unaccounted
FROM ({_REPORT_SUMS_SQL})"""


def etl_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report, interrupt the next run halfway, rerun it and summarise the result."""
    inputs = InputFolder(spark, data_dir)
    output_dir = _seed_previous_report(spark, data_dir)
    interrupted_run = ReportRun(inputs, output_dir)
    interrupted_run.write_clean_data(enforce_gates=False)
    interrupted_run.write_kpis(list(KPI_TABLES)[: len(KPI_TABLES) // 2])

    sales_df = run_report(inputs, output_dir, enforce_gates=False).read(CLEAN_DATA)
    return sales_df.groupBy("source", "transaction_month").agg(
        count("*").alias("row_count"), money_sum("revenue").alias("revenue")
    )


REVENUE_BY_SOURCE_AND_MONTH_SQL = f"""{sql.WITH_TABLES}
SELECT source, transaction_month, count(*) AS row_count, {sql.money_sum()} AS revenue
FROM sales GROUP BY source, transaction_month"""


def failed_gate_keeps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report without, then with, the feed; return gate results and published row counts."""
    inputs = InputFolder(spark, data_dir)
    output_dir = new_output_dir(spark)
    run_summaries = []
    for run_no, with_feed in enumerate([False, True], start=1):
        try:
            run_report(inputs, output_dir, with_feed=with_feed)
            failures = {}
        except QualityGateError as exc:
            failures = exc.failures
        report = Publication(spark, output_dir).current()
        published_count = report.read(CLEAN_DATA).count() if CLEAN_DATA in report else 0
        run_summaries.append(
            spark.range(1, numPartitions=1).select(
                lit(run_no).alias("run_no"),
                lit(not failures).alias("passed"),
                lit(",".join(failures)).alias("failed_checks"),
                lit(published_count).cast("bigint").alias("published_rows"),
            )
        )
    return union_by_name(run_summaries)


_GATED_RUNS_SQL = " UNION ALL ".join(
    f"""
    SELECT {run_no} AS run_no, count(*) AS clean_rows, coalesce(nullif(concat_ws(',',
        CASE WHEN bool_or({sql.FAILED}) THEN 'failed_payment_rows' END,
        CASE WHEN bool_or(category IS NULL) THEN 'missing_category_rows' END,
        CASE WHEN bool_or(price IS NULL) THEN 'missing_price_rows' END,
        CASE WHEN bool_or(product_name IS NULL) THEN 'missing_product_name_rows' END), ''),
        CASE WHEN bool_or({sql.IS_UNMATCHED}) THEN 'unmatched_rows' END, '') AS failed_checks
    FROM {sales_table}"""
    for run_no, sales_table in enumerate(["sales", "sales_with_feed"], start=1)
)
GATED_RUNS_SQL = f"""{sql.WITH_TABLES}
SELECT run_no, failed_checks = '' AS passed, failed_checks,
       coalesce(arg_max(clean_rows, run_no) FILTER (WHERE failed_checks = '')
                    OVER (ORDER BY run_no), 0) AS published_rows
FROM ({_GATED_RUNS_SQL})"""


def _seed_previous_report(spark: SparkSession, data_dir: str) -> str:
    """Publish a report from only the first extract and return its output directory."""
    output_dir = new_output_dir(spark)
    run_report(
        InputFolder(spark, data_dir, schema.EXTRACTS[:1]),
        output_dir,
        enforce_gates=False,
    )
    return output_dir
