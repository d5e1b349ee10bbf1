"""Predict the actual selling price as a markup on the catalogue price.

Markups vary by year and sales channel. The model uses the median per group, which is robust to
mistyped prices. Groups with too few sales fall back to a coarser grouping.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    explode,
    lit,
    log,
    percentile,
    rint,
    struct,
    when,
    year,
    zeroifnull,
)

from tillwright.functions.dates import parse_date
from tillwright.functions.text import normalize_text
from tillwright.models.holdout import split_label
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.cleaning import select_raw_sales
from tillwright.scaling.lookup import lookup_join
from tillwright.storage.scratch import materialize

FACTORS = ("year", "channel")
# Ordered from the finest grouping to the coarsest.
GROUPINGS = (("year", "channel"), ("year",), ("channel",), ())
MIN_GROUP_SALES = 20
# Log markups are binned in steps of 0.1%. The full range of doubles yields under three million
# bins, which bounds the input to each median.
STEPS_PER_UNIT = 1000


@dataclass(frozen=True)
class PriceModel:
    """Median log markup for each group with at least ``MIN_GROUP_SALES`` sales."""

    markups: DataFrame

    @classmethod
    def fit(cls, sales: DataFrame) -> "PriceModel":
        """Train on sales with the ``FACTORS`` columns and positive ``price`` and ``std_price``."""
        markup_bin = rint((log("price") - log("std_price")) * STEPS_PER_UNIT)
        histogram = sales.groupBy(*FACTORS, markup_bin.alias("steps")).count()
        group_stats = (
            histogram.withColumn(
                "_group", explode(array(*map(_grouping_key, GROUPINGS)))
            )
            .groupBy("_group")
            .agg(
                (percentile("steps", 0.5, col("count")) / STEPS_PER_UNIT).alias(
                    "markup"
                ),
                F.sum("count").alias("sales"),
            )
        )
        eligible_groups = group_stats.where(col("sales") >= MIN_GROUP_SALES).drop(
            "sales"
        )
        return cls(materialize(eligible_groups, "markups"))

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_price``, falling back to the catalogue price if no group matches."""
        scored = sales.withColumn("_markup", lit(None).cast("double"))
        for grouping in GROUPINGS:
            joined = lookup_join(
                scored.withColumn("_group", _grouping_key(grouping)),
                self.markups,
                ["_group"],
            )
            scored = joined.withColumn("_markup", coalesce("_markup", "markup")).drop(
                "markup"
            )
        predicted_price = col("std_price") * exp(zeroifnull("_markup"))
        return scored.withColumn("predicted_price", predicted_price).drop(
            "_group", "_markup"
        )


def predict_prices(raw_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return ``split`` and ``predicted_price`` for each sale with an id and a catalogue price.

    Sales without a positive ``price`` are assigned to the ``missing`` split.
    """
    enriched = catalogue.attach(select_raw_sales(raw_df), keyed_like=raw_df)
    examples = enriched.where("transaction_id IS NOT NULL AND std_price > 0").select(
        "transaction_id",
        when(col("price") > 0, split_label()).otherwise("missing").alias("split"),
        "price",
        "std_price",
        year(parse_date()).alias("year"),
        normalize_text("purchase_location").alias("channel"),
    )
    sales = materialize(examples, "sales")
    return PriceModel.fit(sales.where("split = 'train'")).predict(sales).drop(*FACTORS)


def _grouping_key(grouping: tuple[str, ...]) -> Column:
    factor_columns = [
        when(lit(name in grouping), col(name)).alias(name) for name in FACTORS
    ]
    return struct(lit(GROUPINGS.index(grouping)).alias("grouping"), *factor_columns)
