"""Queries that span multiple runs: run logs, report diffs, restatements and dashboard loads."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, equal_null, struct

from tillwright import schema
from tillwright.errors import QualityGateError
from tillwright.plans import dashboard
from tillwright.plans.catalogue import PRODUCTS, update_products
from tillwright.plans.report import CLEAN_DATA, run_report, shared_deduplication
from tillwright.plans.revisions import compare_reports, restate_with_updates
from tillwright.plans.run_log import read_run_log
from tillwright.queries import common_sql as sql
from tillwright.queries.common import new_output_dir
from tillwright.sources.tables import InputFolder

_RESTATED_COLUMNS = ("product_name", "price", "std_category", "std_price")
_SALES_NOW_SQL = sql.sales_of("raw", products="current_products")


def etl_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report before and after the catalogue updates and return the quality gate log."""
    inputs = InputFolder(spark, data_dir)
    output_dir = new_output_dir(spark)
    (updated_dir,) = (
        update_products(inputs, new_output_dir(spark)).folders(PRODUCTS).values()
    )
    with shared_deduplication(inputs) as shared_dedup:
        for run_inputs in (
            inputs,
            InputFolder(spark, data_dir, elsewhere={schema.CATALOGUE: updated_dir}),
        ):
            with suppress(QualityGateError):
                run_report(run_inputs, output_dir, census=shared_dedup)
    return read_run_log(spark, output_dir)


RUN_LOG_SQL = f"""{sql.WITH_CURRENT_PRODUCTS},
runs AS (SELECT 1 AS run_no, * FROM sales UNION ALL SELECT 2, * FROM ({_SALES_NOW_SQL})),
counts AS (
    SELECT run_no, count(source) AS "cleaning final_rows",
        0::BIGINT AS "cleaning duplicate_transaction_id_rows",
        {sql.count_if(sql.FAILED)} AS "cleaning failed_payment_rows",
        count(source) - count(price) AS "cleaning missing_price_rows",
        {sql.count_if("quantity <= 0")} AS "cleaning quantity_lte_zero_rows",
        count(source) - count(category) AS "cleaning missing_category_rows",
        count(source) - count(product_name) AS "cleaning missing_product_name_rows",
        count(source) AS "merge expected_rows", count(source) AS "merge actual_rows",
        0::BIGINT AS "merge rows_lost", 0::BIGINT AS "merge source_null_rows",
        {sql.count_if("source = 'retail_data1'")} AS "merge retail_data1_rows",
        {sql.count_if("source = 'retail_data2'")} AS "merge retail_data2_rows",
        count(source) AS "enrichment row_count",
        count(source) - count(std_category) AS "enrichment std_category_null_rows",
        count(source) - count(std_price) AS "enrichment std_price_null_rows",
        count(source) FILTER (WHERE {sql.IS_UNMATCHED}) AS "enrichment unmatched_rows"
    FROM (VALUES (1), (2)) numbers (run_no) LEFT JOIN runs USING (run_no) GROUP BY run_no),
entries AS (
    SELECT run_no, split_part(name, ' ', 1) AS gate, split_part(name, ' ', 2) AS metric,
           NULL::BIGINT AS product_id, value
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE run_no) INTO NAME name VALUE value)
    UNION ALL SELECT run_no, 'enrichment', 'unmatched_product_id', product_id, count(*) FROM runs
    WHERE {sql.IS_UNMATCHED} AND product_id IS NOT NULL GROUP BY run_no, product_id)
SELECT * EXCLUDE (harmless), bool_and(harmless) OVER (PARTITION BY run_no, gate) AS gate_passed,
       bool_and(harmless) OVER (PARTITION BY run_no) AS published
FROM (SELECT *, value = 0 OR gate = 'merge' OR metric IN ('final_rows', 'row_count') AS harmless
      FROM entries)"""


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report without and then with the feed, and return the rows that differ."""
    inputs = InputFolder(spark, data_dir)
    before_dir = new_output_dir(spark)
    after_dir = new_output_dir(spark)
    with shared_deduplication(inputs, with_feed=True) as shared_dedup:
        base_release = run_report(
            inputs, before_dir, enforce_gates=False, census=shared_dedup
        )
        run_report(
            inputs,
            after_dir,
            with_feed=True,
            enforce_gates=False,
            census=shared_dedup,
            building_on=base_release,
        )
    return compare_reports(spark, before_dir, after_dir)


def catalogue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report, restate it with the catalogue updates, and return the change per sale."""
    inputs = InputFolder(spark, data_dir)
    output_dir = new_output_dir(spark)
    base_release = run_report(inputs, output_dir, enforce_gates=False, restatable=True)
    restated_sales = restate_with_updates(inputs, output_dir).read(CLEAN_DATA)
    original_sales = base_release.read(CLEAN_DATA).select(
        col("transaction_id").alias("id_before"),
        col("revenue").alias("revenue_before"),
        struct(*_RESTATED_COLUMNS).alias("before"),
    )
    return restated_sales.join(
        original_sales, equal_null("transaction_id", "id_before")
    ).select(
        "transaction_id",
        "product_id",
        "product_name",
        "category",
        "price",
        "std_category",
        "std_price",
        "revenue_before",
        "revenue",
        (struct(*_RESTATED_COLUMNS) != col("before")).alias("restated"),
    )


RESTATED_SALES_SQL = f"""{sql.WITH_CURRENT_PRODUCTS}
SELECT n.transaction_id, n.product_id, n.product_name, n.category, n.price, n.std_category,
       n.std_price, o.revenue AS revenue_before, n.revenue,
       {" OR ".join(f"n.{column} IS DISTINCT FROM o.{column}" for column in _RESTATED_COLUMNS)}
           AS restated
FROM ({_SALES_NOW_SQL}) n JOIN sales o ON n.transaction_id IS NOT DISTINCT FROM o.transaction_id"""


def dashboard_model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dashboard model without and then with the feed; total facts per dimension member."""
    inputs = InputFolder(spark, data_dir)
    output_dir = new_output_dir(spark)
    base_release = dashboard.load_dashboard_model(inputs, output_dir)
    updated_release = dashboard.load_dashboard_model(inputs, output_dir, with_feed=True)
    natural_key = array("dimension", "member")
    previous_keys = (
        dashboard.read_members(base_release)
        .select(natural_key, "member_key")
        .toDF("was", "key_before")
    )
    members = dashboard.member_totals(updated_release).join(
        previous_keys, natural_key == col("was"), "left"
    )
    return members.select(
        "dimension",
        "member",
        "member_key",
        "key_before",
        "first_load",
        "row_count",
        "revenue",
    )
