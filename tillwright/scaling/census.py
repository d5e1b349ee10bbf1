"""Single-scan key profiling for low-shuffle deduplication and the subsequent lookup join."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tillwright.scaling.lookup import KeySample, fits_broadcast, sampled_key_hash
from tillwright.scaling.sieve import split_by_bloom_filter
from tillwright.storage.scratch import materialize


@dataclass(frozen=True)
class KeyProfile:
    """Duplicate and skew information for a DataFrame's keys, also valid for any subset of its rows.

    ``repeated`` includes every id that occurs more than once. ``keyed_like`` is the DataFrame or
    sample that a lookup join uses to detect hot keys.
    """

    repeated: DataFrame
    keyed_like: DataFrame | KeySample

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into possible duplicates and unique rows. A given id is always on the same side."""
        return split_by_bloom_filter(
            df, self.repeated, self.repeated.columns, self._repeated_count
        )

    @cached_property
    def _repeated_count(self) -> int:
        return self.repeated.count()


def profile_keys(
    df: DataFrame, id_cols: Sequence[str], lookup_keys: Sequence[str] = ()
) -> KeyProfile:
    """Eagerly find duplicate ids and sample any ``lookup_keys`` in the same scan.

    The scan is not worth its cost for a small table, so all its ids count as possible duplicates.
    """
    if fits_broadcast(df):
        return KeyProfile(df.select(*id_cols), df)
    grouped = df.groupBy(*id_cols)
    is_duplicate = (count("*") > 1).alias("_repeated")
    if not lookup_keys:
        duplicate_ids_df = grouped.agg(is_duplicate).where("_repeated").select(*id_cols)
        return KeyProfile(materialize(duplicate_ids_df, "repeated"), df)
    id_stats_df = grouped.agg(
        is_duplicate, F.max(sampled_key_hash(lookup_keys, id_cols)).alias("key_hash")
    )
    profile_df = materialize(
        id_stats_df.where("_repeated OR key_hash IS NOT NULL"), "census"
    )
    sample = KeySample(profile_df.select("key_hash").dropna())
    return KeyProfile(profile_df.where("_repeated").select(*id_cols), sample)
