"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    equal_null,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillwright.scaling.sieve import split_by_bloom_filter
from tillwright.session import task_count

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 1_000


@dataclass(frozen=True)
class KeySample:
    """The ``key_hash`` values of sampled rows, such as those from :func:`sampled_key_hash`."""

    hashes: DataFrame

    @cached_property
    def hot_hashes(self) -> list[int]:
        """The hashes of the hot keys."""
        counts_df = self.hashes.groupBy("key_hash").count()
        hot_keys_df = counts_df.where(col("count") >= MIN_HOT_ROWS * SAMPLE_FRACTION)
        return [
            row.key_hash
            for row in hot_keys_df.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
        ]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    keyed_like: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key (``left``, ``inner``, semi or anti).

    A lookup table within the session's broadcast threshold is broadcast to avoid a shuffle. A
    larger one uses a shuffle join in which hot keys, including null, are detected by sampling and
    salted: their rows are spread across all partitions and the lookup row is replicated to each.

    ``keyed_like`` is an existing sample, or a DataFrame with a similar key distribution that is
    cheaper to sample, such as the pre-shuffle input of ``rows``. It only affects performance.
    """
    join_keys = list(join_keys)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), join_keys, how)
    hot_hashes = _find_hot_key_hashes(
        rows if keyed_like is None else keyed_like, join_keys
    )
    if not hot_hashes:
        return rows.join(lookup_df, join_keys, how)

    num_salts = task_count(rows.sparkSession)
    is_hot = _key_hash(join_keys).isin(hot_hashes)
    # Salt by partition id because, unlike a random number, it is stable across task retries.
    row_salt = when(is_hot, spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted_df = rows.withColumn("_salt", row_salt)
    salted_lookup_df = lookup_df.withColumn("_salt", exploded_salts)
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")


def with_key_in(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return rows whose key is in ``others`` (null-safe semi join). Only ``others`` may be skewed."""
    return _semi_or_anti_join(rows, others, key, "left_semi")


def without_key_in(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Return the complement of :func:`with_key_in` (anti join). ``rows`` may be scanned twice."""
    return _semi_or_anti_join(rows, others, key, "left_anti")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def sampled_key_hash(join_keys: Sequence[str], id_cols: Sequence[str]) -> Column:
    """Return the key hash for rows sampled by id into a :class:`KeySample`, and null otherwise."""
    is_sampled = xxhash64(*id_cols) % round(1 / SAMPLE_FRACTION) == 0
    return when(is_sampled, _key_hash(join_keys))


def _semi_or_anti_join(
    rows: DataFrame, others: DataFrame, key: str, how: str
) -> DataFrame:
    keys_df = others.select(col(key).alias("_other_key"))
    join_condition = equal_null(key, "_other_key")
    if fits_broadcast(keys_df):
        return rows.join(broadcast(keys_df), join_condition, how)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, others, [key])
    # Deduplicate the right side so that each hot key is reduced to one row before the shuffle.
    joined_df = candidates_df.join(keys_df.distinct(), join_condition, how)
    return joined_df if how == "left_semi" else joined_df.union(unmatched_df)


def _key_hash(join_keys: Sequence[str]) -> Column:
    # Cast to string so that both sides hash identically even if their key types differ in width.
    return xxhash64(*(col(key).cast("string") for key in join_keys))


def _find_hot_key_hashes(
    rows: DataFrame | KeySample, join_keys: Sequence[str]
) -> list[int]:
    if isinstance(rows, KeySample):
        return rows.hot_hashes
    sample_df = rows.select(*join_keys).sample(SAMPLE_FRACTION, seed=0)
    return KeySample(
        sample_df.select(_key_hash(join_keys).alias("key_hash"))
    ).hot_hashes
