"""Join transactions to the product catalogue."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tillwright.functions.labels import first_matching_label
from tillwright.operators import gates
from tillwright.scaling.lookup import KeySample, fits_broadcast, lookup_join

STANDARD_COLUMNS = ("std_category", "std_price")
CATALOGUE_HELPER_COLUMNS = ("_std_name", "_listed")


@dataclass(frozen=True)
class Catalogue:
    """Product lookup table with unique, non-null ids. Use :meth:`checked` to validate them.

    If ``within`` is set, the table holds a separate catalogue for each value of those columns.
    """

    products: DataFrame
    within: Sequence[str] = ()

    @classmethod
    def checked(cls, products: DataFrame) -> "Catalogue":
        """Build a catalogue, raising :class:`QualityGateError` on null or duplicate product ids."""
        gates.enforce({gates.CATALOGUE_KEY_GATE: gates.key_report(products)})
        return cls(products)

    def attach(
        self, df: DataFrame, keyed_like: DataFrame | KeySample | None = None
    ) -> DataFrame:
        """Left join the catalogue's product attributes onto ``df``, preserving the row count.

        Adds ``std_category``, ``std_price``, ``_std_name`` and ``_listed``, which are all null for
        unknown products. Price filling, renaming and enrichment share this single join.
        """
        join_keys = [*self.within, "product_id"]
        attributes = self.products.selectExpr(
            *join_keys,
            "category AS std_category",
            "price AS std_price",
            "product_name AS _std_name",
            "true AS _listed",
        )
        df = df.drop(*STANDARD_COLUMNS, *CATALOGUE_HELPER_COLUMNS)
        return lookup_join(df, attributes, join_keys, keyed_like=keyed_like)

    def prices(self) -> DataFrame:
        """Select only the join keys and ``std_price``, so far larger catalogues fit a broadcast."""
        return self.products.selectExpr(
            *self.within, "product_id", "price AS std_price"
        )

    def attach_to_unpriced(self, df: DataFrame) -> DataFrame:
        """Add ``std_price`` to rows with a null price. Other rows get null and are not shuffled.

        If the prices are too large to broadcast, ``df`` is read twice, so it should be a plain scan.
        """
        join_keys = [*self.within, "product_id"]
        prices = self.prices()
        is_unpriced = isnull("price")
        if fits_broadcast(prices):
            joined = lookup_join(df, prices, join_keys)
            return joined.withColumn("std_price", when(is_unpriced, col("std_price")))
        unpriced = lookup_join(df.where(is_unpriced), prices, join_keys)
        return unpriced.unionByName(df.where(~is_unpriced), allowMissingColumns=True)


def find_orphan_rows(df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the rows that the catalogue cannot enrich, each with a ``reason``."""
    reason = first_matching_label(
        {"null_product": isnull("product_id"), "unknown_product": isnull("_listed")},
        otherwise="incomplete_product",
    )
    orphans = catalogue.attach(df).where(gates.is_unmatched())
    return orphans.withColumn("reason", reason).drop(*CATALOGUE_HELPER_COLUMNS)
