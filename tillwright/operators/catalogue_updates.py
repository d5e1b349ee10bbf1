"""Catalogue upserts and price history. Each update is a full replacement of a product's row."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    equal_null,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tillwright import schema
from tillwright.functions.labels import first_matching_label
from tillwright.operators.catalogue import CATALOGUE_HELPER_COLUMNS, Catalogue
from tillwright.operators.cleaning import fill_prices
from tillwright.operators.combine import union_by_name
from tillwright.scaling.as_of import as_of_join
from tillwright.scaling.ordered import Next, Previous, RunningSum, range_partition_rows
from tillwright.scaling.ranking import first_per_group

_ATTRIBUTES = [name for name in schema.CATALOGUE_COLUMNS if name != "product_id"]


def apply_updates(catalogue: Catalogue, updates: DataFrame) -> DataFrame:
    """Upsert each product's latest version and add ``change_type``: inserted, updated or unchanged.

    The latest update overwrites all attributes, including with nulls, regardless of arrival order.
    Its ``update_id`` and ``changed_at`` are kept, so the result can replace these updates in a
    later run.
    """
    newest_first = [desc("changed_at"), desc("update_id")]
    latest_updates = first_per_group(
        updates.dropna(subset="product_id"), ["product_id"], newest_first
    )
    existing = catalogue.products.select(
        "product_id", struct(*_ATTRIBUTES).alias("old")
    )
    incoming = latest_updates.select(
        "product_id", struct(*_ATTRIBUTES).alias("new"), "update_id", "changed_at"
    )
    change_type = first_matching_label(
        {"inserted": isnull("old"), "updated": col("old") != col("new")}, "unchanged"
    )
    merged = existing.join(incoming, "product_id", "full").withColumn(
        "now", coalesce("new", "old")
    )
    return merged.select(
        "product_id",
        "now.*",
        change_type.alias("change_type"),
        "update_id",
        "changed_at",
    )


def deduplicate_price_changes(updates: DataFrame) -> DataFrame:
    """Keep one price per product and ``valid_from``, breaking ties by highest ``update_id``."""
    return (
        updates.dropna(subset="product_id")
        .groupBy("product_id", col("changed_at").alias("valid_from"))
        .agg(max_by("price", "update_id").alias("price"))
    )


def build_price_history(catalogue: Catalogue, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    The initial catalogue price has a null ``valid_from``. Updates that leave the price unchanged do
    not start a new period. Prices are compared with null-safe equality.
    """
    price_records = union_by_name(
        [
            catalogue.products.select("product_id", "price"),
            deduplicate_price_changes(updates),
        ]
    )
    price = struct("price")
    periods = (
        range_partition_rows(price_records, ["product_id"], ["valid_from"])
        .scan(price_before=Previous(price))
        .where(~equal_null(price, "price_before"))
        .scan(version_no=RunningSum(lit(1)), valid_to=Next("valid_from"))
    )
    version_no = col("version_no").cast("int")
    return periods.rows.select(
        "product_id", version_no, "price", "valid_from", "valid_to"
    )


def fill_prices_as_of(
    records: DataFrame, catalogue: Catalogue, updates: DataFrame
) -> DataFrame:
    """Fill missing prices in feed records with the ``std_price`` in effect at their event time.

    Event time is ``recorded_at``, falling back to ``received_at``. Records that predate a product's
    first update use the catalogue price.
    """
    timestamped = records.withColumn(
        "valid_from", coalesce("recorded_at", "received_at")
    )
    matched = as_of_join(
        timestamped, deduplicate_price_changes(updates), "product_id", "valid_from"
    )
    std_price = when(isnull("match"), col("std_price")).otherwise(col("match.price"))
    priced = catalogue.attach(matched, keyed_like=records).withColumn(
        "std_price", std_price
    )
    return fill_prices(priced).drop(
        "valid_from", "match", "std_category", *CATALOGUE_HELPER_COLUMNS
    )
