"""Queries that apply individual cleaning steps to the raw extract rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, when

from tillwright import schema
from tillwright.functions.columns import quoted
from tillwright.functions.dates import month_label, parse_date
from tillwright.functions.free_form_dates import parse_free_form_date
from tillwright.operators import cleaning
from tillwright.operators.combine import ARRIVAL_COLUMNS
from tillwright.plans.stages import filter_quantities
from tillwright.queries import common_sql as sql
from tillwright.queries.common import (
    load_raw,
    load_raw_and_catalogue,
    load_sales,
    new_output_dir,
)

_ROW_KEY = ("source", "row_seq")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the extracts by column name and tag each row with its source."""
    return _select_in_schema_order(load_raw(spark, data_dir))


UNION_SOURCES_SQL = f"""{sql.WITH_TABLES}
SELECT source, row_seq, {sql.BUSINESS_COLUMNS}, date_kind, order_note FROM raw"""


def priority_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw transactions, preferring a successful payment, then the earliest row."""
    return _select_in_schema_order(
        cleaning.deduplicate_transactions(load_raw(spark, data_dir))
    )


PRIORITY_DEDUP_SQL = f"""{sql.WITH_TABLES}
SELECT source, row_seq, {sql.BUSINESS_COLUMNS}, date_kind, order_note FROM winners"""


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse date cells, serial numbers and date strings into a date, an ISO string and a month."""
    return cleaning.parse_dates(load_raw(spark, data_dir)).select(
        *_ROW_KEY,
        "transaction_date",
        col("transaction_date").cast("string").alias("date_text"),
        month_label().alias("transaction_month"),
    )


PARSE_MIXED_DATES_SQL = f"""{sql.WITH_TABLES}
SELECT source, row_seq, day AS transaction_date, strftime(day, '%Y-%m-%d') AS date_text,
       coalesce(strftime(day, '%Y-%m'), 'NaT') AS transaction_month
FROM raw"""


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's date, inferring the format of text cells instead of using a fixed list."""
    is_text = col("date_kind") == "str"
    parsed_date = when(is_text, parse_free_form_date("transaction_date")).otherwise(
        parse_date()
    )
    return load_raw(spark, data_dir).select(
        *_ROW_KEY,
        col("transaction_date").alias("raw_date"),
        parsed_date.alias("transaction_date"),
    )


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing prices from the catalogue and flag the rows that were filled."""
    raw, catalogue = load_raw_and_catalogue(spark, data_dir)
    was_filled = isnull("price") & isnotnull("std_price")
    enriched = catalogue.attach_to_unpriced(raw)
    filled = cleaning.fill_prices(enriched.withColumn("was_filled", was_filled))
    return filled.select(*_ROW_KEY, "product_id", "price", "was_filled")


FILL_MISSING_PRICES_SQL = f"""{sql.WITH_TABLES}
SELECT source, row_seq, product_id, coalesce(r.price, p.price) AS price,
       r.price IS NULL AND p.price IS NOT NULL AS was_filled
FROM raw r LEFT JOIN products p USING (product_id)"""


def valid_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a positive quantity."""
    valid = filter_quantities(load_raw(spark, data_dir), new_output_dir(spark))
    return valid.select(*_ROW_KEY, "transaction_id", "product_id", "quantity")


VALID_QUANTITIES_SQL = f"""{sql.WITH_TABLES}
SELECT source, row_seq, transaction_id, product_id, quantity FROM raw WHERE quantity > 0"""


def standard_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw category and its standard label."""
    raw = load_raw(spark, data_dir).withColumn("raw_category", col("category"))
    return cleaning.map_categories(raw).select(*_ROW_KEY, "raw_category", "category")


STANDARD_CATEGORIES_SQL = f"""{sql.WITH_TABLES}
SELECT source, row_seq, category AS raw_category, label AS category FROM raw"""


def canonical_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace product names with their catalogue names and flag the rows that changed."""
    raw, catalogue = load_raw_and_catalogue(spark, data_dir)
    enriched = catalogue.attach(raw).withColumn("typed_name", col("product_name"))
    changed = ~equal_null("product_name", "typed_name")
    normalized = cleaning.use_catalogue_names(enriched)
    return normalized.select(
        *_ROW_KEY, "product_id", "product_name", changed.alias("changed")
    )


CANONICAL_PRODUCT_NAMES_SQL = f"""{sql.WITH_TABLES}
SELECT source, row_seq, product_id, p.product_name,
       p.product_name IS DISTINCT FROM r.product_name AS changed
FROM raw r LEFT JOIN products p USING (product_id)"""


def mask_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer columns with email and phone replaced by deterministic hashes."""
    masked = cleaning.mask_contacts(load_raw(spark, data_dir))
    return masked.select(*_ROW_KEY, *schema.PERSONAL_COLUMNS)


MASK_PII_SQL = f"""{sql.WITH_TABLES}
SELECT source, row_seq, customer_name, {sql.masked("email")} AS email,
       {sql.masked("phone")} AS phone
FROM raw"""


def revenue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's discounted revenue and reporting month."""
    input_columns = ["quantity", "price", "discount"]
    return load_sales(spark, data_dir).select(
        "transaction_id", *input_columns, *cleaning.REVENUE_COLUMNS
    )


REVENUE_LINES_SQL = f"""{sql.WITH_TABLES}
SELECT transaction_id, quantity, price, discount, revenue, transaction_month FROM sales"""


def _select_in_schema_order(raw: DataFrame) -> DataFrame:
    schema_columns = [*_ROW_KEY, *schema.BUSINESS_COLUMNS, "date_kind"]
    extra_columns = raw.drop(*schema_columns, *ARRIVAL_COLUMNS).columns
    return raw.select(*schema_columns, *map(quoted, extra_columns))
