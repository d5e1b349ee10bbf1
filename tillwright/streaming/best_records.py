"""A continuously updated table of the best feed record per transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.streaming import DataStreamWriter

from tillwright.functions.labels import is_successful
from tillwright.storage.publication import Draft
from tillwright.storage.upserts import UpsertTable
from tillwright.streaming.feed import deduplicate_records
from tillwright.streaming.sink import publishing_writer

BEST_RECORDS = UpsertTable("best_records", key="transaction_id")
_OUTPUT_COLUMNS = ("record_id", "batch_no", "payment_status", "product_id", "quantity")


def best_records(feed: DataFrame, output_dir: str) -> DataStreamWriter:
    """Upsert each transaction's top-ranked record and its number of ``attempts``.

    A success replaces a failure no matter how late it arrives. The stream itself is stateless:
    each micro-batch is merged with the stored best records for only the transactions it contains.
    """
    return publishing_writer(
        feed.select("transaction_id", *_OUTPUT_COLUMNS),
        output_dir,
        _upsert_best_records,
    )


def _upsert_best_records(batch_df: DataFrame, draft: Draft) -> None:
    candidates_df = new_df = deduplicate_records(batch_df, draft).withColumn(
        "attempts", lit(1)
    )
    if BEST_RECORDS.name in draft:
        candidates_df = new_df.unionByName(BEST_RECORDS.read_keys(draft, new_df))
    sort_key = struct(~is_successful(), "batch_no", "record_id")
    best_df = candidates_df.groupBy("transaction_id").agg(
        min_by(struct(*_OUTPUT_COLUMNS), sort_key).alias("winner"),
        F.sum("attempts").alias("attempts"),
    )
    BEST_RECORDS.upsert(draft, best_df.select("transaction_id", "winner.*", "attempts"))
