"""Alerts for failed payments with no successful retry within an hour.

A success may arrive a day after its event time, so a failure's outcome is final only once the feed
has advanced that far past the retry window. Until then the failure stays in the ``open`` table. All
successes are retained, so a late-arriving failure can still be matched. A stream-stream join would
pair every failure of a transaction with every success; an as-of join finds only the next success.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwright.functions.labels import is_failed, is_successful
from tillwright.scaling.as_of import as_of_join
from tillwright.scaling.lookup import lookup_join
from tillwright.storage.publication import Draft, Publication, Release
from tillwright.storage.scratch import scratch_scope
from tillwright.streaming.feed import (
    MAX_DELAY,
    epoch_seconds,
    is_on_time,
    deduplicate_records,
)
from tillwright.streaming.sink import publishing_writer

OUTCOMES = "outcomes"
OPEN = "open"
SUCCESSES = "successes"
RETRY_WINDOW = timedelta(hours=1)
# Extra delay before alerting, in case a success is in a file that arrives out of order.
GRACE_PERIOD = timedelta(hours=6)
# Feed progress is the lowest median arrival time across this many consecutive micro-batches.
CONFIRMING_BATCHES = 3


def failed_payment_alerts(
    feed: DataFrame, output_dir: str, grace_period: timedelta = GRACE_PERIOD
) -> DataStreamWriter:
    """Append each failed record to ``outcomes`` once, as soon as its outcome is final.

    Outliers with far-future timestamps do not advance feed progress or resolve failures early.
    """
    attempts_df = feed.where(
        isnotnull("transaction_id") & is_on_time() & (is_failed() | is_successful())
    ).select(
        "record_id",
        "transaction_id",
        is_failed().alias("failed"),
        epoch_seconds("recorded_at").alias("recorded"),
        epoch_seconds("received_at").cast("bigint").alias("received"),
    )
    timeout_seconds = int((RETRY_WINDOW + MAX_DELAY + grace_period).total_seconds())

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_df = deduplicate_records(batch_df, draft)
        draft.append(SUCCESSES, new_df.where("NOT failed"))
        draft.append(OPEN, new_df.where("failed"))
        median = new_df.agg(percentile_approx("received", 0.5)).first()[0]
        medians = [
            *draft.notes.get("recent_times", []),
            *([] if median is None else [median]),
        ]
        medians = draft.notes["recent_times"] = medians[-CONFIRMING_BATCHES:]
        is_confirmed = len(medians) == CONFIRMING_BATCHES
        _resolve_due_failures(
            draft,
            (
                col("recorded") < min(medians) - timeout_seconds
                if is_confirmed
                else lit(False)
            ),
        )

    return publishing_writer(attempts_df, output_dir, process_batch)


@scratch_scope()
def close_alerts(spark: SparkSession, output_dir: str) -> Release:
    """Resolve all pending failures. Call after the feed has ended and the job has stopped."""
    draft = Publication(spark, output_dir, fixed_paths=False).draft()
    if OPEN in draft:
        _resolve_due_failures(draft, lit(True))
    return draft.commit()


def _resolve_due_failures(draft: Draft, is_due: Column) -> None:
    pending_df = draft.read(OPEN)
    due_df = pending_df.where(is_due)
    min_ts, max_ts = due_df.agg(
        zeroifnull(F.min("recorded")), zeroifnull(F.max("recorded"))
    ).first()
    # Successes are stored roughly in time order, so this filter skips most of their files.
    in_window = col("recorded").between(
        min_ts, max_ts + int(RETRY_WINDOW.total_seconds())
    )
    draft.append(
        OUTCOMES, _match_retry_outcomes(due_df, draft.read(SUCCESSES).where(in_window))
    )
    draft.write(OPEN, pending_df.where(~is_due))


def _match_retry_outcomes(due_df: DataFrame, successes_df: DataFrame) -> DataFrame:
    join_keys = ["transaction_id", "recorded"]
    failures_df = due_df.select("record_id", *join_keys)
    failed_ids_df = failures_df.select("transaction_id").distinct()
    candidates_df = lookup_join(
        successes_df, failed_ids_df, ["transaction_id"], "left_semi"
    )
    retries_df = candidates_df.groupBy(join_keys).agg(
        F.min("record_id").alias("record_id")
    )
    matched_df = as_of_join(
        failures_df, retries_df, "transaction_id", "recorded", "forward"
    )
    wait_seconds = col("match.recorded") - col("recorded")
    is_recovered = coalesce(
        wait_seconds <= int(RETRY_WINDOW.total_seconds()), lit(False)
    )
    return matched_df.select(
        "record_id",
        "transaction_id",
        when(is_recovered, col("match.record_id")).alias("retry_record_id"),
        when(is_recovered, wait_seconds.cast("bigint")).alias("wait_seconds"),
        (~is_recovered).alias("alert"),
    )
