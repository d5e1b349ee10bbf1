"""Shared helpers for corpus operators: row keys, bounded sampling and scratch workspaces."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillwright.functions.columns import ColumnOrName
from tillwright.scaling.ranking import first_per_group
from tillwright.session import settings
from tillwright.storage.scratch import (
    create_scratch_folder,
    scratch_scope,
    write_and_read,
)

_WORKSPACE_SETTINGS = {
    # Shuffle files are not needed once a table is written, so they can be deleted immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A worker holds several copies of a batch, and large batches of documents are no faster.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def to_utf8(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def row_key() -> Column:
    """Build a document key that is stable across scans, even for a null or duplicate ``doc_id``."""
    # Stored keys have nullable fields. Match that schema to avoid a cast and reshuffle in joins.
    text_hash = when(isnotnull("text"), xxhash64("text"))
    return struct("doc_id", text_hash.alias("text_hash")).alias("key")


def with_row_ids(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``key``, a unique ``row`` id and ``columns``. Ids are stable only if materialized."""
    return docs.select(row_key(), monotonically_increasing_id().alias("row"), *columns)


def row_sort_key() -> Column:
    """Build a unique sort key for :func:`with_row_ids` output: by ``doc_id``, nulls last."""
    return struct(isnull("key.doc_id").alias("has_no_id"), "key", "row")


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Select ``key`` and nest the row in a ``document`` struct to avoid column name collisions."""
    return docs.select(row_key(), struct("*").alias("document"))


def fetch_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join the matching ``document`` onto ``keys``, which must have one row per ``key``.

    Rows with the same id and text are deduplicated arbitrarily; each task shuffles only one.
    """
    return first_per_group(wrap_with_key(docs), ["key"], ["key"]).join(keys, "key")


def hash_uniform(seed: int, *key_columns: ColumnOrName) -> Column:
    """Hash the key columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_columns), 11) / 2**53


def bounded_sample(
    rows: DataFrame, key_columns: Sequence[ColumnOrName], limit: int, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of at most ``limit`` rows, in random order.

    Selects the rows with the lowest hashes. A prefilter keeps the total input to the sort only
    slightly above ``limit``.
    """
    random_value = hash_uniform(seed, *key_columns)
    fraction = (limit + 4 * math.sqrt(limit) + 4) / max(rows.count(), 1)
    return rows.where(random_value < fraction).orderBy(random_value).limit(limit)


@contextmanager
def workspace(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope whose scratch tables and shuffle files are cleaned up as early as possible.

    Yields a function that materializes and returns the single result that outlives the scope.
    """
    folder = create_scratch_folder(spark, purpose)
    with scratch_scope(), settings(spark, _WORKSPACE_SETTINGS):
        yield lambda result: write_and_read(result, folder)
