"""Queries for raw table profiling and data previews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from tillwright import schema
from tillwright.operators import profiling, sketches
from tillwright.operators.cleaning import map_categories, select_raw_sales
from tillwright.operators.combine import tagged_union
from tillwright.plans.stages import profile_raw_tables
from tillwright.queries import common_sql as sql
from tillwright.queries.common import load_raw, load_sales, new_output_dir
from tillwright.sources.tables import InputFolder

_RAW_TABLES = (*schema.EXTRACTS, schema.CATALOGUE)
_PREVIEW_COLUMNS = ", ".join(
    name for name in schema.BUSINESS_COLUMNS if name not in schema.PERSONAL_COLUMNS
)
_PROFILED_ROWS = {
    "retail_data1": ("raw WHERE source = 'retail_data1'", schema.BUSINESS_COLUMNS),
    "retail_data2": (
        "raw WHERE source = 'retail_data2'",
        {**schema.BUSINESS_COLUMNS, "order_note": "string"},
    ),
    "product_details": ("products", schema.CATALOGUE_COLUMNS),
}


def raw_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all raw profiling reports and return the column profile."""
    reports = profile_raw_tables(InputFolder(spark, data_dir), new_output_dir(spark))
    return reports.read("column_profile")


COLUMN_PROFILE_SQL = sql.WITH_TABLES + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, '{dtype}' AS dtype,
           count(*) AS row_count, {len(columns)} AS column_count,
           count(*) - count({name}) AS null_count,
           round_even(null_count / nullif(row_count, 0) * 100 * 100, 0) / 100 AS null_pct,
           count(DISTINCT [{name}]) AS unique_count
    FROM {from_clause}"""
    for table, (from_clause, columns) in _PROFILED_ROWS.items()
    for name, dtype in columns.items()
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan-only part of the raw table profile: shapes, data types and null counts."""
    return profiling.null_profile(InputFolder(spark, data_dir).tables(*_RAW_TABLES))


NULL_PROFILE_SQL = f"SELECT * EXCLUDE (unique_count) FROM ({COLUMN_PROFILE_SQL})"


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and transaction ids per raw table, excluding first occurrences."""
    return profiling.duplicate_counts(InputFolder(spark, data_dir).tables(*_RAW_TABLES))


DUPLICATE_COUNTS_SQL = f"""{sql.WITH_TABLES},
sources AS (SELECT unnest(['retail_data1', 'retail_data2']) AS table_name),
versions AS (SELECT DISTINCT * EXCLUDE (row_seq) FROM raw),
ids AS (SELECT DISTINCT source, transaction_id FROM raw)
SELECT table_name, row_count,
       row_count - (SELECT count(*) FROM versions WHERE source = table_name) AS duplicate_rows,
       row_count - (SELECT count(*) FROM ids WHERE source = table_name) AS duplicate_key_rows
FROM (SELECT *, (SELECT count(*) FROM raw WHERE source = table_name) AS row_count FROM sources)
UNION ALL
SELECT 'product_details', count(*), count(*) - count(DISTINCT products), NULL FROM products"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw category, city, payment method and payment status."""
    return profiling.value_counts(load_raw(spark, data_dir))


VALUE_COUNTS_SQL = f"""{sql.WITH_TABLES}
SELECT column_name, value, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value NULLS LAST)
           AS position
FROM raw UNPIVOT INCLUDE NULLS
    (value FOR column_name IN (category, city, payment_method, payment_status))
GROUP BY column_name, value"""


def clean_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned sales per standard category; unmapped categories appear as null."""
    sales_df = map_categories(select_raw_sales(load_raw(spark, data_dir)))
    return profiling.value_counts(sales_df, ["category"], fixed_labels=True)


CLEAN_CATEGORY_COUNTS_SQL = f"""{sql.WITH_TABLES}
SELECT 'category' AS column_name, category AS value, count(*) AS row_count,
       row_number() OVER (ORDER BY count(*) DESC, category NULLS LAST) AS position
FROM sales GROUP BY category"""


def date_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unparseable raw date values per `date_kind`."""
    return profiling.date_kind_counts(load_raw(spark, data_dir))


DATE_KIND_COUNTS_SQL = f"""{sql.WITH_TABLES}
SELECT date_kind, count(*) AS row_count, count(*) - count(day) AS unparseable_rows,
       min(day) AS first_date, max(day) AS last_date
FROM raw GROUP BY date_kind"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw spelling variants of each normalised category and product name."""
    return profiling.spelling_variants(load_raw(spark, data_dir))


SPELLING_VARIANTS_SQL = f"""{sql.WITH_TABLES},
spelt AS (SELECT column_name, value, count(*) AS n
          FROM raw UNPIVOT (value FOR column_name IN (category, product_name)) GROUP BY 1, 2)
SELECT column_name, {sql.normalized("value")} AS normalized_value, count(*) AS spellings,
       sum(n)::BIGINT AS row_count, first(value ORDER BY n DESC, value) AS commonest_spelling
FROM spelt GROUP BY 1, 2"""


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 16 data quality metrics on prices, duplicate ids, quantities, spellings and dates."""
    return profiling.quality_findings(load_raw(spark, data_dir), schema.EXTRACTS)


_PER_SOURCE_FINDINGS = {
    "null_prices": "count(*) - count(price)",
    "duplicate_transaction_rows": "count(*) - count(DISTINCT [transaction_id])",
    "negative_quantity_rows": sql.count_if("quantity < 0"),
    "zero_quantity_rows": sql.count_if("quantity = 0"),
}
_COMBINED_FINDINGS = {
    "combined_null_prices": _PER_SOURCE_FINDINGS["null_prices"],
    "combined_duplicate_transaction_rows": _PER_SOURCE_FINDINGS[
        "duplicate_transaction_rows"
    ],
    "combined_quantity_lte_zero_rows": sql.count_if("quantity <= 0"),
    "category_raw_unique_values": "count(DISTINCT [category])",
    "category_normalized_unique_values": f"count(DISTINCT {sql.normalized('category')})",
    "product_name_raw_unique_values": "count(DISTINCT [product_name])",
    "product_name_normalized_unique_values": f"count(DISTINCT {sql.normalized('product_name')})",
    "unparseable_transaction_dates": "count(*) - count(day)",
}
RAW_QUALITY_REPORT_SQL = sql.WITH_TABLES + " UNION ALL ".join(
    [
        f"SELECT '{metric}' AS metric, {count_expr} AS value FROM raw"
        for metric, count_expr in _COMBINED_FINDINGS.items()
    ]
    + [
        f"SELECT '{source}_{metric}', {count_expr} FROM raw WHERE source = '{source}'"
        for source in schema.EXTRACTS
        for metric, count_expr in _PER_SOURCE_FINDINGS.items()
    ]
)


def safe_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each extract, excluding PII columns."""
    extracts = InputFolder(spark, data_dir).extracts()
    return tagged_union(
        {name: profiling.preview_without_pii(df) for name, df in extracts.items()}
    )


SAFE_PREVIEW_SQL = f"""{sql.WITH_TABLES}
SELECT source, row_seq, {_PREVIEW_COLUMNS}, order_note FROM raw
QUALIFY row_number() OVER (PARTITION BY source ORDER BY row_seq) <= 5"""


def enriched_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five enriched sales by source and transaction id, excluding PII columns."""
    sort_keys = ["source", asc_nulls_last("transaction_id")]
    return profiling.preview_without_pii(load_sales(spark, data_dir), sort_keys)


ENRICHED_PREVIEW_SQL = f"""{sql.WITH_TABLES}
SELECT {_PREVIEW_COLUMNS}, order_note, source, std_category, std_price, revenue, transaction_month
FROM sales ORDER BY source, transaction_id NULLS LAST LIMIT 5"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    return sketches.approx_distinct_profile(
        InputFolder(spark, data_dir).tables(*_RAW_TABLES)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products and masked contacts that appear in at least 1% of raw rows."""
    return sketches.frequent_values(load_raw(spark, data_dir))
