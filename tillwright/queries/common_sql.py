"""Business rules as DuckDB SQL fragments, used to build the ``..._SQL`` constants."""

from tillwright import schema

BUSINESS_COLUMNS = ", ".join(schema.BUSINESS_COLUMNS)
SUCCESSFUL = "coalesce(lower(payment_status) = 'successful', false)"
FAILED = "coalesce(lower(payment_status) = 'failed', false)"
FAILS_CLEANING_GATE = (
    f"({FAILED} OR price IS NULL OR category IS NULL OR product_name IS NULL)"
)
IS_UNMATCHED = "(std_category IS NULL OR std_price IS NULL)"

_WHITESPACE_PATTERN = r"[\p{Z}\x09-\x0d\x1c-\x1f\x85]+"
_DATE_PATTERN = (
    r"\d{4}-\d\d?-\d\d?([ T]\d\d?:\d\d?:\d\d?)?|\d\d?[/-]\d\d?[/-]\d{4}"
    r"|\d\d? [A-Za-z]{3} \d{4}|[A-Za-z]{3} \d\d?, \d{4}"
)
_DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%m-%d-%Y",
    "%d-%m-%Y",
    "%d %b %Y",
    "%b %d, %Y",
]


def normalized(column: str) -> str:
    """Return SQL that trims Unicode whitespace from a column and lowercases it."""
    return f"lower(regexp_replace({column}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g'))"


def masked(column: str) -> str:
    """Return SQL for the SHA-256 hash of a normalized contact column."""
    return f"sha256({normalized(column)})"


def revenue(price: str = "price", discount: str = "discount") -> str:
    """Return SQL for a line item's discounted revenue."""
    return f"round_even(quantity * {price} * (1 - {discount}) * 100, 0) / 100"


def money_sum(amount: str = "revenue", over: str = "") -> str:
    """Return SQL for an exact sum of monetary amounts, as an aggregate or over a window."""
    return f"(coalesce(sum(round(({amount}) * 100)::BIGINT) {over}, 0) / 100)"


def count_if(condition: str) -> str:
    """Return SQL that counts the rows matching a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def nan_to_null(column: str) -> str:
    """Return SQL that replaces NaN with null, keeping the column name."""
    # Parquet statistics exclude NaN, so DuckDB may wrongly infer that isnan is always false.
    return f"CASE WHEN {column}::VARCHAR NOT LIKE '%nan' THEN {column} END AS {column}"


def with_parsed_columns(relation: str) -> str:
    """Return SQL that nulls NaN and adds the parsed date ``day`` and mapped category ``label``."""
    return f"""
        SELECT * EXCLUDE (parsed)
                 REPLACE ({nan_to_null("price")}, {nan_to_null("discount")}),
               CASE WHEN parsed BETWEEN '1677-09-22' AND '2262-04-11' THEN parsed END AS day,
               CASE WHEN {normalized("category")} IN ('elec', 'electronics') THEN 'Electronics'
                    WHEN {normalized("category")} IN ('cloth', 'clothing') THEN 'Clothing'
                    WHEN {normalized("category")} IN ('furn', 'furniture') THEN 'Furniture'
                    WHEN {normalized("category")} IN ('home', 'home appliances')
                    THEN 'Home Appliances' END AS label
        FROM (
            SELECT *, CASE
                WHEN date_kind IN ('int', 'float')
                THEN try(DATE '1899-12-30' + floor(transaction_date::DOUBLE)::INTEGER)
                WHEN regexp_full_match(trim(transaction_date, ' '), '{_DATE_PATTERN}')
                THEN try_strptime(trim(transaction_date, ' '), {_DATE_FORMATS})::DATE END AS parsed
            FROM {relation})"""


def deduplicated(relation: str, within: str = "") -> str:
    """Return SQL that keeps the highest-priority row for each transaction."""
    return f"""
        SELECT * FROM {relation}
        QUALIFY 1 = row_number() OVER (PARTITION BY {within} transaction_id
                                       ORDER BY {SUCCESSFUL} DESC, source, batch_no, row_seq)"""


def cleaned(relation: str, products: str = "products") -> str:
    """Return SQL that cleans values and adds catalogue attributes, revenue and month."""
    return f"""
        SELECT r.* REPLACE (day AS transaction_date, coalesce(r.price, p.price) AS price,
                            label AS category, p.product_name AS product_name,
                            {masked("email")} AS email, {masked("phone")} AS phone),
               r.price AS own_price, r.transaction_date AS date_cell,
               p.category AS std_category, p.price AS std_price,
               {revenue("coalesce(r.price, p.price)")} AS revenue,
               coalesce(strftime(day, '%Y-%m'), 'NaT') AS transaction_month
        FROM {relation} r LEFT JOIN {products} p ON r.product_id = p.product_id"""


def sales_of(relation: str, within: str = "", products: str = "products") -> str:
    """Return SQL for the deduplicated, cleaned rows with a valid quantity."""
    return (
        f"{cleaned(f'({deduplicated(relation, within)})', products)} WHERE quantity > 0"
    )


_EXTRACTS = """(
    SELECT 'retail_data1' AS source, 0 AS batch_no, * FROM retail_data1
    UNION ALL BY NAME SELECT 'retail_data2' AS source, 0 AS batch_no, * FROM retail_data2)"""
_FEED = "(SELECT DISTINCT 'retail_feed' AS source, record_id AS row_seq, * FROM retail_feed)"

# Shared WITH clause. Follow it with a SELECT, or with a comma and additional CTEs.
WITH_TABLES = f"""
WITH RECURSIVE
products AS (SELECT * REPLACE ({nan_to_null("price")}) FROM product_details),
updates AS (SELECT DISTINCT * REPLACE ({nan_to_null("price")}) FROM product_updates
            WHERE product_id IS NOT NULL),
raw AS ({with_parsed_columns(_EXTRACTS)}),
feed AS ({with_parsed_columns(_FEED)}),
raw_with_feed AS (FROM raw UNION ALL BY NAME FROM feed),
winners AS ({deduplicated("raw")}),
sales AS ({sales_of("raw")}),
feed_sales AS ({sales_of("feed")}),
sales_with_feed AS ({sales_of("raw_with_feed")})
"""

WITH_CURRENT_PRODUCTS = f"""{WITH_TABLES},
current_products AS (
    SELECT product_id, product_name, category, price
    FROM (FROM products UNION ALL BY NAME FROM updates)
    QUALIFY 1 = row_number() OVER (PARTITION BY product_id
                                   ORDER BY changed_at DESC NULLS LAST, update_id DESC))"""
