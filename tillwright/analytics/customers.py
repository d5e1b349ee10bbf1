"""Customer analytics that identify customers only by hashed contact details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    lower,
    substring,
    unhex,
)

from tillwright import schema
from tillwright.functions.columns import with_pushdown_barrier
from tillwright.functions.dates import month_label
from tillwright.functions.money import sum_subtotals, subtotal, subtotal_to_double
from tillwright.functions.text import digest, normalize_text_or_null
from tillwright.operators.sketches import distinct_sketch, estimate_distinct_count
from tillwright.scaling.components import connected_components
from tillwright.scaling.lookup import lookup_join
from tillwright.storage.scratch import materialize

_HASH_BYTES = 32


def customer_summary(sales: DataFrame) -> DataFrame:
    """Aggregate purchases, revenue, distinct products and first and last dates per email hash.

    Sales with a null or blank email are excluded.
    """
    sales_with_email = with_pushdown_barrier(sales, "email").where(
        col("email") != digest(lit(""))
    )
    per_product = sales_with_email.groupBy(
        col("email").alias("email_hash"), "product_id"
    ).agg(
        count("*").alias("purchases"),
        subtotal("revenue").alias("total"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return per_product.groupBy("email_hash").agg(
        F.sum("purchases").alias("purchases"),
        subtotal_to_double(sum_subtotals("total")).alias("revenue"),
        count("product_id").alias("products"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def build_reach_sketches(sales: DataFrame) -> DataFrame:
    """Count sales and build a distinct-count sketch of customers per city and month.

    ``sales`` must have parsed dates and raw, unmasked emails. The sketches hold no contact details.
    """
    customers = sales.select(
        "city",
        month_label().alias("transaction_month"),
        normalize_text_or_null("email").alias("email"),
    )
    return (
        with_pushdown_barrier(customers, "email")
        .dropna(subset=["city", "email"])
        .groupBy("city", "transaction_month")
        .agg(count("*").alias("row_count"), distinct_sketch("email").alias("customers"))
    )


def estimate_customer_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a cube of city and month; null means "all"."""
    return sketches.cube("city", "transaction_month").agg(
        F.sum("row_count").alias("row_count"),
        estimate_distinct_count("customers").alias("approx_customers"),
    )


def build_identity_clusters(raw: DataFrame) -> DataFrame:
    """Cluster hashed emails and phones into connected components, linking those that share a row.

    ``cluster_id`` is the smallest hash in the cluster and ``cluster_size`` its number of contacts.
    """
    contacts = raw.select(
        *(normalize_text_or_null(name).alias(name) for name in schema.CONTACT_COLUMNS)
    )
    pairs = contacts.distinct().select(
        _contact_node_id("email").alias("a"), _contact_node_id("phone").alias("b")
    )
    edges = materialize(pairs, "links")
    components = connected_components(edges)
    # A contact that is never paired with another forms a singleton cluster.
    unpaired_nodes = edges.where("a IS NULL OR b IS NULL").select(
        coalesce("a", "b").alias("node")
    )
    isolated_nodes = unpaired_nodes.dropna().join(components, "node", "left_anti")
    members = components.unionByName(
        isolated_nodes.withColumn("leader", col("node"))
    ).select(
        substring("node", _HASH_BYTES + 1, length("node"))
        .cast("string")
        .alias("contact_type"),
        lower(F.hex(substring("node", 1, _HASH_BYTES))).alias("contact_hash"),
        "leader",
    )
    clusters = members.groupBy("leader").agg(
        F.min("contact_hash").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return lookup_join(
        members, clusters, ["leader"], "inner", keyed_like=components
    ).drop("leader")


def _contact_node_id(contact_type: str) -> Column:
    """Append the contact type to its hash so an email and phone with equal text stay distinct."""
    return concat(unhex(digest(contact_type)), lit(contact_type.encode()))
