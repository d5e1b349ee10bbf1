"""The dashboard star schema: one fact row per sale and six dimensions with stable surrogate keys.

Each load overwrites the fact table; dimension members are added but never removed. Every dimension
has a null member, and the date dimension covers every day from the first sale to the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
)

from tillwright.errors import QualityGateError
from tillwright.functions.dates import month_label
from tillwright.functions.money import money_sum
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.cleaning import build_sales
from tillwright.operators.combine import tagged_union, union_by_name
from tillwright.operators.profiling import cells
from tillwright.plans.inputs import read_raw_and_catalogue
from tillwright.scaling.lookup import lookup_join
from tillwright.sources.tables import InputFolder
from tillwright.storage.publication import Publication, Release
from tillwright.storage.scratch import materialize, scratch_scope

FACTS = "fact_sales"
# Maps each dimension, stored as ``dim_<name>``, to its natural key column in the sales data.
DIMENSIONS = {
    "product": "product_id",
    "category": "category",
    "date": "transaction_date",
    "city": "city",
    "payment_method": "payment_method",
    "purchase_location": "purchase_location",
}
_MEASURES = ("price", "quantity", "discount", "revenue")
_MEMBER_COLUMNS = ("member", "member_key", "first_load")


@scratch_scope()
def load_dashboard_model(
    inputs: InputFolder, output_dir: str, with_feed: bool = False
) -> Release:
    """Publish the current sales as facts and dimensions. Reruns leave keys and facts unchanged."""
    raw, catalogue = read_raw_and_catalogue(inputs, with_feed)
    natural_keys = [
        col(column).cast("string").alias(name) for name, column in DIMENSIONS.items()
    ]
    sales = build_sales(raw, catalogue).select(
        "transaction_id", *natural_keys, *_MEASURES
    )
    facts = sales = materialize(sales, "sales")

    draft = Publication(inputs.spark, output_dir).draft()
    members = materialize(_merge_members(sales, draft), "members")
    draft.write_all(
        {
            f"dim_{name}": _build_dimension(members, name, catalogue)
            for name in DIMENSIONS
        }
    )
    for name in DIMENSIONS:
        key_lookup = draft.read(f"dim_{name}").select(
            array("member").alias("_member"), col("member_key").alias(f"{name}_key")
        )
        keyed_facts, keyed_sales = (
            df.withColumn("_member", array(name)) for df in (facts, sales)
        )
        facts = lookup_join(
            keyed_facts, key_lookup, ["_member"], keyed_like=keyed_sales
        )
    key_columns = [f"{name}_key" for name in DIMENSIONS]
    draft.write(FACTS, facts.select("transaction_id", *key_columns, *_MEASURES))

    unique_keys = (
        read_members(draft)
        .groupBy("dimension", "member_key")
        .count()
        .where("count = 1")
    )
    if (
        invalid_key_count := _aggregate_facts_by_member(draft)
        .join(unique_keys, ["dimension", "member_key"], "left_anti")
        .count()
    ):
        draft.discard()
        raise QualityGateError(
            "dashboard key", {"keys_without_exactly_one_member": invalid_key_count}
        )
    return draft.commit()


def read_members(model: Release) -> DataFrame:
    """Return all dimension members, each with its surrogate key and the load that added it."""
    tables = {
        name: model.read(f"dim_{name}").select(*_MEMBER_COLUMNS) for name in DIMENSIONS
    }
    return tagged_union(tables, "dimension")


def member_totals(model: Release) -> DataFrame:
    """Return :func:`read_members` with each member's fact row count and revenue."""
    totals = read_members(model).join(
        _aggregate_facts_by_member(model), ["dimension", "member_key"], "left"
    )
    return totals.fillna(0, ["row_count", "revenue"])


def _merge_members(sales: DataFrame, model: Release) -> DataFrame:
    """Merge stored and new members, assigning new surrogate keys above the current maximum."""
    sale_date = col("date").cast("date")
    date_range = sales.agg(
        sequence(F.min(sale_date), F.max(sale_date)).cast("array<string>").alias("days")
    )
    member_sources = [
        cells(sales, list(DIMENSIONS)).toDF("dimension", "member"),
        date_range.select(
            lit("date").alias("dimension"), explode("days").alias("member")
        ),
        sales.sparkSession.tvf.explode(lit(list(DIMENSIONS))).selectExpr(
            "col AS dimension", "bigint(NULL) AS member_key", "int(NULL) AS first_load"
        ),
    ]
    next_key = 0
    if FACTS in model:
        member_sources.append(read_members(model))
        next_key = member_sources[-1].agg(F.max("member_key")).first()[0] + 1
    grouped_members = union_by_name(member_sources).groupBy("dimension", "member")
    members = grouped_members.agg(
        F.max("member_key").alias("key"), F.max("first_load").alias("load")
    )
    return members.withColumn(
        "new_key", monotonically_increasing_id() + next_key
    ).select(
        "dimension",
        "member",
        coalesce("key", "new_key").alias("member_key"),
        coalesce("load", lit(model.number)).alias("first_load"),
    )


def _build_dimension(members: DataFrame, name: str, catalogue: Catalogue) -> DataFrame:
    dimension = members.where(col("dimension") == name).select(*_MEMBER_COLUMNS)
    if name == "date":
        return dimension.withColumn("month", month_label("member"))
    if name == "product":
        products = catalogue.products.selectExpr(
            "string(product_id) AS member", "product_name", "category", "price"
        )
        return dimension.join(products, "member", "left")
    return dimension


def _aggregate_facts_by_member(model: Release) -> DataFrame:
    foreign_keys = [col(f"{name}_key").alias(name) for name in DIMENSIONS]
    unpivoted = model.read(FACTS).unpivot(
        "revenue", foreign_keys, "dimension", "member_key"
    )
    return unpivoted.groupBy("dimension", "member_key").agg(
        count("*").alias("row_count"), money_sum("revenue").alias("revenue")
    )
