"""Exact set membership over a known universe of keys, using a Bloom filter cascade.

The first level stores the members. The second stores the first level's false positives from the
universe, the third stores the members that are false positives of the second, and so on until a
level has none (Larisch et al., "CRLite", 2017). A key is a member if it passes an odd number of
levels. The size is linear in the number of members and logarithmic in the size of the universe.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from tillwright.llm.batches import broadcast
from tillwright.llm.words import mix_hashes
from tillwright.storage.scratch import materialize, scratch_scope

# A false positive rate of 0.5 would minimise size, but each extra level costs a few Spark jobs.
_MIN_HASHES = 5


def compute_fingerprints(keys: pa.Array) -> np.ndarray:
    """Compute two independent 64-bit hashes for each string."""
    digests = map(
        xxhash.xxh3_128_digest, keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. ``salt`` makes its false positives independent of the other levels."""

    words: np.ndarray
    hashes: int
    salt: int

    def passing(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of the fingerprints that may be in the filter."""
        indices = np.arange(len(fingerprints))
        for hash_index in range(self.hashes):
            word_index, bit_mask = _bit_positions(
                fingerprints[indices], self.salt, hash_index, len(self.words)
            )
            indices = indices[self.words[word_index] & bit_mask != 0]
        return indices


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade, exact only for the members and universe it was built from."""

    levels: Sequence[BloomFilter]

    def contains(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the fingerprints whose keys are members."""
        is_member = np.zeros(len(fingerprints), bool)
        indices = np.arange(len(fingerprints))
        for level in self.levels:
            indices = indices[level.passing(fingerprints[indices])]
            is_member[indices] ^= True
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade from two DataFrames with a non-null string ``key`` column.

    The universe may contain duplicates. It is filtered map-side, so only the few keys that pass
    the filter are shuffled.
    """
    num_keys = members.count()
    if not num_keys:
        return BloomCascade([])
    num_hashes = max(_MIN_HASHES, (universe.count() // num_keys).bit_length() + 1)
    levels = [_build_filter(members, num_keys, num_hashes, salt=0)]
    with scratch_scope():
        candidates = _apply_bloom_filter(levels[0], universe).distinct()
        level_keys, false_positives = members, materialize(
            candidates.join(members, "key", "left_anti"), "keys"
        )
        while num_keys := false_positives.count():
            levels.append(
                _build_filter(false_positives, num_keys, _MIN_HASHES, salt=len(levels))
            )
            level_keys, false_positives = false_positives, materialize(
                _apply_bloom_filter(levels[-1], level_keys), "keys"
            )
    return BloomCascade(levels)


def _build_filter(
    keys: DataFrame, num_keys: int, num_hashes: int, salt: int
) -> BloomFilter:
    """Build a filter for ``num_keys`` keys with a false positive rate of ``2 ** -num_hashes``."""
    num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = compute_fingerprints(batch["key"])
            for hash_index in range(num_hashes):
                word_index, bit_mask = _bit_positions(
                    fingerprints, salt, hash_index, num_words
                )
                yield pa.record_batch(
                    [word_index, bit_mask.view(np.int64)], ["word", "bits"]
                )

    bit_masks = keys.mapInArrow(set_bits, "word bigint, bits bigint")
    merged = bit_masks.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(num_words, np.uint64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return BloomFilter(words, num_hashes, salt)


def _apply_bloom_filter(bloom_filter: BloomFilter, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` may be in the filter."""
    broadcast_filter = broadcast(keys.sparkSession, bloom_filter)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                broadcast_filter.value.passing(compute_fingerprints(batch["key"]))
            )

    return keys.mapInArrow(filter_batches, "key string")


def _bit_positions(
    fingerprints: np.ndarray, salt: int, hash_index: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's word index and bit mask for one of a level's hash functions."""
    mixed = mix_hashes(
        mix_hashes(fingerprints[:, 0] + np.uint64(salt << 16 | hash_index))
        ^ fingerprints[:, 1]
    )
    word_index = (mixed >> np.uint64(8)) % np.uint64(num_words)
    return word_index.astype(np.int64), np.uint64(1) << (mixed >> np.uint64(58))
