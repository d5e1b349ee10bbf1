"""Hourly data quality metrics for the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window
from pyspark.sql.streaming import DataStreamWriter

from tillwright.functions.columns import count_nulls
from tillwright.functions.dates import parse_date
from tillwright.functions.labels import is_failed, standardize_category
from tillwright.operators.cleaning import mask_contacts
from tillwright.storage.publication import Draft
from tillwright.streaming.feed import is_on_time, deduplicate_records
from tillwright.streaming.sink import publishing_writer

HOURLY = "hourly_quality"
EXCLUDED = "set_aside"


def quality_windows(feed: DataFrame, output_dir: str) -> DataStreamWriter:
    """Update ``hourly_quality``, and append late or untimestamped records to ``set_aside``.

    Lateness is evaluated per record. With an event-time watermark, one till's clock running ahead
    could cause valid records to be dropped, and the counts would depend on batch boundaries.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        new_df = deduplicate_records(batch_df, draft)
        hourly_df = hourly_counts(new_df.where(is_on_time()))
        if HOURLY in draft:
            sums = [F.sum(name).alias(name) for name in hourly_df.columns[1:]]
            hourly_df = (
                hourly_df.unionByName(draft.read(HOURLY))
                .groupBy("window_start")
                .agg(*sums)
            )
        draft.write(HOURLY, hourly_df)
        draft.append(EXCLUDED, new_df.where(~is_on_time()))

    return publishing_writer(mask_contacts(feed), output_dir, process_batch)


def hourly_counts(df: DataFrame) -> DataFrame:
    """Count records and data quality issues per one-hour tumbling window of ``recorded_at``."""
    by_hour = df.groupBy(window("recorded_at", "1 hour")["start"].alias("window_start"))
    return by_hour.agg(
        count("*").alias("row_count"),
        count_nulls("price").alias("null_prices"),
        count_if(col("quantity") <= 0).alias("quantity_lte_zero_rows"),
        count_if(is_failed()).alias("failed_payment_rows"),
        count_nulls(standardize_category()).alias("unmapped_categories"),
        count_nulls(parse_date()).alias("unparseable_dates"),
    )
