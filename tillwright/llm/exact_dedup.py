"""Exact deduplication against a persistent digest index, using only built-in Spark functions.

The index is a Parquet table bucketed and sorted by digest. Each new batch is reduced to its distinct
digests and shuffled into the same buckets; a sort-merge anti-join finds the new digests, which are
appended. Neither the index nor the document text is shuffled to find duplicates.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    lower,
    regexp_replace,
    sha2,
    unhex,
)

from tillwright.functions.columns import ColumnOrName
from tillwright.llm.rows import (
    fetch_documents,
    with_row_ids,
    null_to_empty,
    row_sort_key,
    workspace,
)
from tillwright.scaling.lookup import lookup_join
from tillwright.session import settings, task_count
from tillwright.storage.files import Location
from tillwright.storage.scratch import materialize

# The outputOrdering setting lets Spark skip re-sorting an index that has one file per bucket.
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.enabled": "true",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of ASCII whitespace with a single space. Null becomes an empty string."""
    # Skip single spaces to avoid one replacement per word.
    return regexp_replace(null_to_empty(text), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


class DigestIndex:
    """A persistent index from each text's SHA-256 digest to the id of its canonical document.

    ``buckets`` only applies to a new index and defaults to the session's shuffle partition count.
    Allow one bucket per few million texts at full size. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._folder = Location(spark, path)
        layout_file = self._folder / "_layout.json"
        if not layout_file.exists():
            layout_file.create_text(
                json.dumps({"buckets": buckets or task_count(spark)})
            )
        self.buckets = int(json.loads(layout_file.read_text())["buckets"])

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Eagerly add a batch to the index and return a deduplication result for each row.

        Texts are compared after :func:`collapse_whitespace`. The output columns are ``doc_id``,
        ``keep_id``, ``group_size`` (the number of rows in this batch with that text), ``kept`` and
        ``text_sha256``. The canonical document is the one with the smallest ``doc_id`` (nulls last)
        in the first batch containing the text. Rows with the same id and text are kept only once.
        Other columns are not read, and an empty batch is a no-op.

        The operation is idempotent, so a failed job can safely be rerun with the same batch.
        """
        return self._decide(docs).select(
            "key.doc_id",
            "keep_id",
            "group_size",
            "kept",
            lower(F.hex("digest")).alias("text_sha256"),
        )

    def drop_copies(self, docs: DataFrame) -> DataFrame:
        """Add a batch as :meth:`deduplicate` does, and return its kept rows unchanged."""
        kept_keys = self._decide(docs).where("kept").select("key")
        return fetch_documents(docs, kept_keys).select("document.*")

    def compact_into(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write a compacted copy with one file per bucket. Use when many appends slow the index."""
        target = DigestIndex(self._spark, path, buckets or self.buckets)
        with self.as_table() as source_table, target.as_table() as target_table:
            target._append_unseen(self._spark.table(source_table), target_table)
        return target

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Register the index in the catalog so Spark can use its bucketing; yield the table name."""
        table_name = f"digest_index_{uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT) USING parquet"
            f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION :path",
            args={"path": self._folder.qualified()},
        )
        try:
            with settings(self._spark, _BUCKETED_SCAN_SETTINGS):
                yield table_name
        finally:
            # The table is external, so this removes the catalog entry and keeps the data files.
            self._spark.sql(f"DROP TABLE {table_name}")

    def _decide(self, docs: DataFrame) -> DataFrame:
        digest = unhex(sha2(collapse_whitespace("text"), 256)).alias("digest")
        with workspace(
            self._spark, "copies"
        ) as persist_result, self.as_table() as table_name:
            rows = materialize(with_row_ids(docs, digest), "digests")
            groups = rows.groupBy("digest").agg(
                F.min(row_sort_key()).alias("first"), count("*").alias("group_size")
            )
            groups = materialize(groups, "groups")
            entries = groups.select("digest", col("first.key.doc_id").alias("keep_id"))
            self._append_unseen(entries, table_name)

            indexed_groups = groups.join(
                self._spark.table(table_name).hint("merge"), "digest"
            )
            is_first = col("row") == col("first.row")
            is_kept = (is_first & equal_null("key.doc_id", "keep_id")).alias("kept")
            joined = lookup_join(
                rows, materialize(indexed_groups, "groups"), ["digest"], "inner"
            )
            return persist_result(
                joined.select("key", "keep_id", "group_size", is_kept, "digest")
            )

    def _append_unseen(self, entries: DataFrame, table_name: str) -> None:
        new_entries = filter_new_entries(entries, self._spark.table(table_name))
        new_entries.repartition(self.buckets, "digest").write.insertInto(table_name)


def filter_new_entries(entries: DataFrame, index: DataFrame) -> DataFrame:
    """Return the entries whose digest is not in the index."""
    return entries.join(index.hint("merge"), "digest", "left_anti")
