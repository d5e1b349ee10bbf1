"""Bloom filter pre-filtering to reduce the number of rows in a shuffle.

The filter identifies rows that cannot have a match in another table. It is stored as a DataFrame of
64-bit words, built with one aggregation and applied with a broadcast join. Its size is capped:
exceeding its capacity raises the false positive rate but never causes false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

KEYS_PER_WORD = 4
MAX_WORDS = 2**20
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    rows: DataFrame,
    others: DataFrame,
    join_keys: Sequence[str],
    other_count: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``others`` and definite non-matches.

    Key comparison is null-safe and ``rows`` is not shuffled. The first result may contain false
    positives, so an exact match must follow. Both inputs are evaluated more than once and must be
    deterministic. For the same ``others`` and matching key types, a given key always goes to the
    same result, whichever DataFrame it comes from. Pass ``other_count`` to skip counting ``others``.
    """
    if rows.select(*join_keys).dtypes != others.select(*join_keys).dtypes:
        # Equal values of different types hash differently, so every row is a possible match.
        return rows, rows.limit(0)
    if other_count is None:
        other_count = others.count()
    key_hash = xxhash64(*join_keys)
    word_count = min(other_count // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % word_count
    mask = _bloom_bit_mask(key_hash)
    bloom_df = broadcast(
        others.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return rows.join(bloom_df, may_match, "left_semi"), rows.join(
        bloom_df, may_match, "left_anti"
    )


def _bloom_bit_mask(key_hash: Column) -> Column:
    """Build a key's 64-bit mask, using six bits of the hash for each bit position."""
    mask, one = lit(0), lit(1).cast("bigint")
    for i in range(_BITS_PER_KEY):
        bit_position = shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_position))
    return mask
