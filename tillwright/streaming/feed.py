"""Streaming source, deduplication and event-time helpers for the till feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from tillwright import schema
from tillwright.functions.columns import nan_to_null
from tillwright.scaling.lookup import without_key_in
from tillwright.scaling.ranking import first_per_group
from tillwright.session import micro_batch_bytes
from tillwright.storage.publication import Draft
from tillwright.storage.scratch import materialize
from tillwright.storage.upserts import UpsertTable

SEEN_RECORDS = UpsertTable("seen_records", key="record_id", max_range_bytes=2**28)
# Records received more than this long after their event time are too late for monitoring.
MAX_DELAY = timedelta(hours=24)


def watch_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream Parquet files from a folder using the feed schema. Files may arrive in any order.

    A backlog is spread over several micro-batches; no file is skipped.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", micro_batch_bytes(spark))
    return nan_to_null(
        reader.schema(schema.to_ddl(schema.FEED_COLUMNS)).parquet(folder)
    )


def deduplicate_records(batch_df: DataFrame, draft: Draft) -> DataFrame:
    """Deduplicate by ``record_id`` within and across micro-batches, tracking ids in the draft.

    There is no watermark, so late records are always kept and duplicates always dropped. The ids
    are committed with the job's other tables, and only the key ranges in the batch are read.
    """
    new_df = first_per_group(batch_df, ["record_id"], ["record_id"])
    if SEEN_RECORDS.name in draft:
        new_df = without_key_in(
            new_df, SEEN_RECORDS.read_keys(draft, batch_df), "record_id"
        )
    new_df = materialize(new_df, "records")
    SEEN_RECORDS.upsert(draft, new_df.select("record_id"))
    return new_df


def is_on_time() -> Column:
    """Check that a record has an event time and was received at most ``MAX_DELAY`` after it."""
    deadline = col("recorded_at") + interval(MAX_DELAY)
    return isnotnull("recorded_at") & (col("received_at") <= deadline)


def interval(duration: timedelta) -> Column:
    """Convert a duration to a Spark SQL interval literal."""
    return expr(f"INTERVAL '{duration.total_seconds()}' SECOND")


def epoch_seconds(column: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column to epoch seconds, regardless of the session time zone."""
    return expr(f"CAST({column} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6))")
