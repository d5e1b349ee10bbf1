"""The seven cleaning steps and the pipeline that transforms raw rows into sales.

Every step maps a DataFrame to a DataFrame and passes unknown columns through. The full pipeline
needs one shuffle on ``transaction_id`` and one catalogue join; Spark prunes the steps whose columns
a query does not use. Jobs that write full rows deduplicate with ``in_place`` instead.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull

from tillwright import schema
from tillwright.functions.columns import quoted
from tillwright.functions.dates import month_label, parse_date
from tillwright.functions.labels import is_successful, standardize_category
from tillwright.functions.money import line_revenue
from tillwright.functions.text import mask_contact
from tillwright.operators.catalogue import (
    CATALOGUE_HELPER_COLUMNS,
    STANDARD_COLUMNS,
    Catalogue,
)
from tillwright.operators.combine import ARRIVAL_COLUMNS, HELPER_COLUMNS
from tillwright.scaling.census import KeyProfile
from tillwright.scaling.lookup import KeySample, fits_broadcast
from tillwright.scaling.ranking import first_per_group, first_per_group_low_shuffle
from tillwright.storage.scratch import materialize

REPAIRED_COLUMNS = ("transaction_date", "price", "category", "product_name")
REVENUE_COLUMNS = ("revenue", "transaction_month")


@dataclass(frozen=True)
class DeduplicatedRows:
    """Raw rows that are already unique per transaction, so the pipeline can skip deduplication.

    The catalogue join uses ``keyed_like`` to detect skewed product keys.
    """

    rows: DataFrame
    keyed_like: DataFrame | KeySample


def dedup_sort_key() -> list[Column]:
    """Return the ascending deduplication sort key: successful payments, then arrival order."""
    return [~is_successful(), *map(col, ARRIVAL_COLUMNS)]


def deduplicate_transactions(
    raw: DataFrame,
    within: Sequence[str] = (),
    *,
    in_place: bool = False,
    census: KeyProfile | None = None,
) -> DataFrame:
    """Keep one row per ``transaction_id``, treating all null ids as the same key.

    Successful payments are preferred, not required: a failed row with no successful duplicate is
    kept for the quality gate to detect. ``in_place`` limits the shuffle mostly to rows with
    duplicate ids, at the cost of two extra scans, or one if a key profile (``census``) is given.
    """
    keys = [*within, "transaction_id"]
    if in_place:
        return first_per_group_low_shuffle(raw, keys, dedup_sort_key(), census)
    return first_per_group(raw, keys, dedup_sort_key())


def parse_dates(rows: DataFrame) -> DataFrame:
    """Parse ``transaction_date`` as a date; unparseable values become null."""
    return rows.withColumn("transaction_date", parse_date())


def fill_prices(rows: DataFrame) -> DataFrame:
    """Fill null prices with the joined catalogue price. Existing prices are never overwritten."""
    return rows.withColumn("price", coalesce("price", "std_price"))


def has_valid_quantity() -> Column:
    """Return a predicate that is true for a positive quantity and false (never null) otherwise."""
    return isnotnull("quantity") & (col("quantity") > 0)


def filter_valid_quantities(rows: DataFrame) -> DataFrame:
    """Drop rows whose quantity is zero, negative or null."""
    return rows.where(has_valid_quantity())


def map_categories(rows: DataFrame) -> DataFrame:
    """Replace the raw category with its standard label, or with null if it has none."""
    return rows.withColumn("category", standardize_category())


def use_catalogue_names(rows: DataFrame) -> DataFrame:
    """Replace the raw product name with the joined catalogue name, even if that is null."""
    return rows.withColumn("product_name", col("_std_name"))


def mask_contacts(
    rows: DataFrame, columns: Sequence[str] = schema.CONTACT_COLUMNS
) -> DataFrame:
    """Replace contact details with hashes. Numeric phone numbers are hashed as digit strings."""
    hashes = {}
    for name in columns:
        contact = col(name)
        if rows.schema[name].dataType.typeName() in ("double", "float"):
            contact = contact.cast("decimal(38,0)")
        hashes[name] = mask_contact(contact.cast("string"))
    return rows.withColumns(hashes)


def repair_values(rows: DataFrame) -> DataFrame:
    """Clean the dates, prices, categories and names of rows already joined to the catalogue."""
    for step in (parse_dates, fill_prices, map_categories, use_catalogue_names):
        rows = step(rows)
    return rows


def add_revenue(rows: DataFrame) -> DataFrame:
    """Add ``revenue`` and ``transaction_month`` to cleaned rows. The discount is not validated."""
    revenue = line_revenue("quantity", "price", "discount")
    return rows.withColumns({"revenue": revenue, "transaction_month": month_label()})


def deduplicate_and_clean_unmasked(
    raw: DataFrame | DeduplicatedRows,
    catalogue: Catalogue,
    within: Sequence[str] = (),
    *,
    in_place: bool = False,
) -> DataFrame:
    """Deduplicate and clean like :func:`deduplicate_and_clean`, but leave contacts unmasked.

    Callers must apply :func:`mask_contacts` before any write. The hashes double the row size, so
    jobs that shuffle the result mask it after the shuffle.
    """
    if isinstance(raw, DeduplicatedRows):
        deduplicated = raw
    else:
        unique_df = deduplicate_transactions(
            raw, [*catalogue.within, *within], in_place=in_place
        )
        deduplicated = DeduplicatedRows(unique_df, keyed_like=raw)
    cleaned = repair_values(
        catalogue.attach(deduplicated.rows, deduplicated.keyed_like)
    )
    return add_revenue(cleaned).drop(*CATALOGUE_HELPER_COLUMNS, "date_kind")


def deduplicate_and_clean(
    raw: DataFrame | DeduplicatedRows,
    catalogue: Catalogue,
    within: Sequence[str] = (),
    *,
    in_place: bool = False,
) -> DataFrame:
    """Return one cleaned, enriched and masked row per transaction, regardless of quantity.

    Helper columns are retained so that the result can be compared with rows that arrive later.
    """
    return mask_contacts(
        deduplicate_and_clean_unmasked(raw, catalogue, within, in_place=in_place)
    )


def select_published_columns(rows: DataFrame) -> DataFrame:
    """Drop helper columns and order the rest: business, extra input, then derived columns."""
    available = rows.drop(*HELPER_COLUMNS, *CATALOGUE_HELPER_COLUMNS).columns
    business = list(schema.BUSINESS_COLUMNS)
    derived = ["source", *STANDARD_COLUMNS, *REVENUE_COLUMNS]
    extra = [name for name in available if name not in business + derived]
    return rows.selectExpr(
        *(quoted(name) for name in business + extra + derived if name in available)
    )


def select_valid_sales(transactions: DataFrame) -> DataFrame:
    """Select the published columns of deduplicated transactions that have a valid quantity.

    Filtering follows deduplication, so an invalid quantity drops the whole transaction.
    """
    return select_published_columns(filter_valid_quantities(transactions))


def build_sales(
    raw: DataFrame | DeduplicatedRows, catalogue: Catalogue, *, in_place: bool = False
) -> DataFrame:
    """Build one row per sale, cleaned and enriched from the catalogue, with revenue and month."""
    return select_valid_sales(deduplicate_and_clean(raw, catalogue, in_place=in_place))


def build_revenue_lines(
    raw: DataFrame, catalogue: Catalogue, *columns: str
) -> DataFrame:
    """Build a narrow sales table with revenue, its inputs and the requested cleaned ``columns``.

    ``columns`` must not depend on the catalogue. Only sales with a null price go through a shuffle
    join.
    """
    cleaned = map_categories(parse_dates(select_raw_sales(raw)))
    sales = cleaned.withColumn("transaction_month", month_label()).select(
        "transaction_id", "product_id", "quantity", "price", "discount", *columns
    )
    if not fits_broadcast(catalogue.prices()):
        sales = materialize(sales, "sales")
    priced = fill_prices(catalogue.attach_to_unpriced(sales))
    return priced.withColumn("revenue", line_revenue("quantity", "price", "discount"))


def clean_transactions(raw: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Apply the seven cleaning steps and return one row per sale, without the derived columns."""
    return build_sales(raw, catalogue).drop(*STANDARD_COLUMNS, *REVENUE_COLUMNS)


def select_raw_sales(raw: DataFrame) -> DataFrame:
    """Deduplicate transactions and drop invalid quantities, leaving the raw values unchanged."""
    return filter_valid_quantities(deduplicate_transactions(raw))
