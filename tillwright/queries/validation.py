"""Data quality reports and audits. Failed checks are reported rather than raised."""

from pyspark.sql import DataFrame, SparkSession

from tillwright import schema
from tillwright.operators import audit, catalogue, cleaning, gates
from tillwright.operators.combine import (
    feed_as_raw_rows,
    split_by_source,
    tagged_union,
    union_by_name,
)
from tillwright.plans.inputs import read_raw_and_catalogue, read_raw_rows
from tillwright.plans.stages import quarantine_rejects, store_step_audit
from tillwright.queries import common_sql as sql
from tillwright.queries.common import load_raw, load_raw_and_catalogue, new_output_dir
from tillwright.sources.tables import InputFolder
from tillwright.storage.scratch import materialize

_DATASETS = {"extracts": "sales", "feed": "feed_sales"}


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the catalogue and its updates for null or duplicate join keys."""
    tables = InputFolder(spark, data_dir).tables(
        schema.CATALOGUE, schema.CATALOGUE_UPDATES
    )
    return tagged_union(
        {name: gates.key_report(df) for name, df in tables.items()}, "table_name"
    )


DIMENSION_KEY_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           count(*) - count(product_id) AS null_key_rows,
           count(product_id) - count(DISTINCT product_id) AS duplicate_key_rows,
           count(DISTINCT product_id) FILTER (WHERE copies > 1) AS repeated_keys,
           count(*) = count(DISTINCT product_id) AS passed
    FROM (SELECT product_id, count(*) OVER (PARTITION BY product_id) AS copies FROM {table})"""
    for table in (schema.CATALOGUE, schema.CATALOGUE_UPDATES)
)


def cleaning_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cleaning quality checks separately for the extracts and the feed."""
    datasets = _build_sales_by_source(spark, data_dir)
    reports = {
        name: gates.cleaning_report(sales_df) for name, sales_df in datasets.items()
    }
    return tagged_union(reports, "dataset")


CLEANING_GATE_SQL = sql.WITH_TABLES + " UNION ALL ".join(f"""
    SELECT '{dataset}' AS dataset, count(*) AS final_rows,
           count(*) - count(DISTINCT [transaction_id]) AS duplicate_transaction_id_rows,
           {sql.count_if(sql.FAILED)} AS failed_payment_rows,
           count(*) - count(price) AS missing_price_rows,
           {sql.count_if("quantity <= 0")} AS quantity_lte_zero_rows,
           count(*) - count(category) AS missing_category_rows,
           count(*) - count(product_name) AS missing_product_name_rows,
           {sql.count_if(sql.FAILS_CLEANING_GATE)} = 0 AS passed
    FROM {sales}""" for dataset, sales in _DATASETS.items())


def merge_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the merge checks with and without the feed, a source the merge does not recognise."""
    inputs = InputFolder(spark, data_dir)
    reports = {}
    for dataset, with_feed in {"extracts": False, "with_feed": True}.items():
        source_tags_df = cleaning.select_raw_sales(
            read_raw_rows(inputs, with_feed)
        ).select("source")
        sales_df = materialize(source_tags_df, "tags")
        merged_df = tagged_union(split_by_source(sales_df, inputs.extract_names))
        reports[dataset] = gates.merge_report(sales_df, merged_df, inputs.extract_names)
    return tagged_union(reports, "dataset")


MERGE_GATE_SQL = sql.WITH_TABLES + " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, count(*) AS expected_rows,
           {sql.count_if("source IN ('retail_data1', 'retail_data2')")} AS actual_rows,
           expected_rows - actual_rows AS rows_lost,
           {sql.count_if("source = 'retail_data1'")} AS retail_data1_rows,
           {sql.count_if("source = 'retail_data2'")} AS retail_data2_rows,
           count(*) - count(source) AS source_null_rows, rows_lost = 0 AS passed
    FROM {sales}"""
    for dataset, sales in {"extracts": "sales", "with_feed": "sales_with_feed"}.items()
)


def enrichment_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the enrichment checks and unmatched products for the extracts and the feed."""
    reports = {
        name: gates.enrichment_report(sales_df, list_products=True)
        for name, sales_df in _build_sales_by_source(spark, data_dir).items()
    }
    return tagged_union(reports, "dataset")


ENRICHMENT_GATE_SQL = sql.WITH_TABLES + " UNION ALL ".join(f"""
    SELECT '{dataset}' AS dataset, count(*) AS row_count,
           count(*) - count(std_category) AS std_category_null_rows,
           count(*) - count(std_price) AS std_price_null_rows,
           {sql.count_if(sql.IS_UNMATCHED)} AS unmatched_rows,
           coalesce(list_sort(list_distinct(list(product_id) FILTER (WHERE {sql.IS_UNMATCHED}))), [])
               AS unmatched_product_ids,
           unmatched_rows = 0 AS passed
    FROM {sales}""" for dataset, sales in _DATASETS.items())


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that cannot be enriched from the catalogue, with the reason."""
    orphans_df = catalogue.find_orphan_rows(*load_raw_and_catalogue(spark, data_dir))
    return orphans_df.select(
        "source", "row_seq", "transaction_id", "product_id", "reason"
    )


ORPHAN_ROWS_SQL = f"""{sql.WITH_TABLES}
SELECT source, row_seq, transaction_id, r.product_id,
       CASE WHEN r.product_id IS NULL THEN 'null_product'
            WHEN p.product_id IS NULL THEN 'unknown_product' ELSE 'incomplete_product' END AS reason
FROM raw r LEFT JOIN products p ON r.product_id = p.product_id
WHERE p.category IS NULL OR p.price IS NULL"""


def step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the before and after metrics for each cleaning step."""
    return store_step_audit(InputFolder(spark, data_dir), new_output_dir(spark)).read(
        "step_audit"
    )


# Maps each step to its input table, output table and metrics other than the row count.
_AUDITED_STEPS = {
    "dedup": (
        "raw",
        "winners",
        {
            "duplicate_id_rows": "count(*) - count(DISTINCT [transaction_id])",
            "failed_rows": sql.count_if(sql.FAILED),
        },
    ),
    "dates": ("winners", "dated", {"null_dates": "count(*) - count(transaction_date)"}),
    "prices": ("dated", "priced", {"missing_prices": "count(*) - count(price)"}),
    "quantities": (
        "priced",
        "kept",
        {
            "negative_rows": sql.count_if("quantity < 0"),
            "zero_rows": sql.count_if("quantity = 0"),
        },
    ),
    "categories": (
        "kept",
        "labelled",
        {
            "distinct_values": "count(DISTINCT [category])",
            "null_values": "count(*) - count(category)",
        },
    ),
    "names": (
        "labelled",
        "sales",
        {
            "distinct_values": "count(DISTINCT [product_name])",
            "null_values": "count(*) - count(product_name)",
        },
    ),
    "masking": ("sales", "sales", {}),
}
STEP_AUDIT_SQL = f"""{sql.WITH_TABLES},
dated AS (SELECT * REPLACE (day AS transaction_date) FROM winners),
priced AS (SELECT r.* REPLACE (coalesce(r.price, p.price) AS price)
           FROM dated r LEFT JOIN products p ON r.product_id = p.product_id),
kept AS (FROM priced WHERE quantity > 0),
labelled AS (SELECT * REPLACE (label AS category) FROM kept)
""" + " UNION ALL ".join(
    f"""
    SELECT '{step}' AS step, '{metric}' AS metric, (SELECT {measure} FROM {before}) AS value_before,
           (SELECT {measure} FROM {after}) AS value_after"""
    for step, (before, after, metrics) in _AUDITED_STEPS.items()
    for metric, measure in {"rows": "count(*)", **metrics}.items()
)


def mask_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether masking produced full-length hashes and kept distinct contacts distinct."""
    return audit.mask_report(
        cleaning.mask_contacts(cleaning.select_raw_sales(load_raw(spark, data_dir)))
    )


MASK_CHECK_SQL = sql.WITH_TABLES + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count({name}) AS hashed_rows,
           count(*) - count({name}) AS null_rows,
           CASE WHEN count({name}) > 0 THEN [64] ELSE [] END AS hash_lengths,
           count(DISTINCT {sql.normalized(name)}) AS distinct_hashes,
           {sql.count_if(f"length({sql.normalized(name)}) = 0")} AS blank_rows
    FROM winners WHERE quantity > 0""" for name in schema.CONTACT_COLUMNS)


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish accepted and quarantined rows, and return the outcome of every input row."""
    tables = quarantine_rejects(InputFolder(spark, data_dir), new_output_dir(spark))
    output_cols = ["source", "row_id", "transaction_id", "outcome"]
    return union_by_name(
        tables.read(name).select(output_cols) for name in ("accepted", "quarantine")
    )


ROW_OUTCOMES_SQL = f"""{sql.WITH_TABLES},
won AS (SELECT source, row_seq, true AS won FROM ({sql.deduplicated("raw_with_feed")}))
SELECT source, row_seq AS row_id, transaction_id, CASE
    WHEN won.won IS NULL THEN 'duplicate'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity'
    WHEN {sql.FAILED} THEN 'failed_payment'
    WHEN p.product_id IS NULL THEN 'unknown_product'
    WHEN p.product_name IS NULL OR p.category IS NULL OR p.price IS NULL THEN 'incomplete_product'
    WHEN label IS NULL THEN 'unmapped_category' ELSE 'accepted' END AS outcome
FROM raw_with_feed r LEFT JOIN won USING (source, row_seq)
LEFT JOIN products p ON r.product_id = p.product_id"""


def cleaning_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue impact of deduplication, price imputation and the quantity filter."""
    return audit.revenue_bridge(*load_raw_and_catalogue(spark, data_dir))


CLEANING_REVENUE_BRIDGE_SQL = f"""{sql.WITH_TABLES},
stages (stage_no, stage, row_count, revenue) AS (FROM (
    SELECT 1, 'raw', count(*), {sql.money_sum(sql.revenue())} FROM raw
    UNION ALL SELECT 2, 'deduplicated', count(*), {sql.money_sum(sql.revenue())} FROM winners
    UNION ALL SELECT 3, 'prices_filled', count(*), {sql.money_sum()} FROM ({sql.cleaned("winners")})
    UNION ALL SELECT 4, 'valid_quantities', count(*), {sql.money_sum()} FROM sales))
SELECT *, round(revenue - lag(revenue) OVER (ORDER BY stage_no), 2) AS revenue_change FROM stages"""


def _build_sales_by_source(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    inputs = InputFolder(spark, data_dir)
    raw_df, products_df = read_raw_and_catalogue(inputs)
    datasets = {"extracts": raw_df, "feed": feed_as_raw_rows(inputs.table(schema.FEED))}
    return {
        name: cleaning.build_sales(df, products_df) for name, df in datasets.items()
    }
