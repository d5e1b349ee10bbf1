"""Backfilling a streaming job from a stored table."""

from collections.abc import Callable, Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, lpad, width_bucket
from pyspark.sql.streaming import DataStreamWriter

from tillwright import schema
from tillwright.session import task_count
from tillwright.storage.scratch import create_scratch_folder, scratch_scope
from tillwright.streaming.feed import epoch_seconds

MIN_DELIVERIES = 2
ROWS_PER_TASK = 1_000_000


@scratch_scope()
def replay(
    source_df: DataFrame,
    columns: Mapping[str, str],
    arrival_column: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int | None = None,
) -> None:
    """Replay a table through a new streaming job in ``arrival_column`` order.

    The time range is split into ``num_batches`` equal intervals, by default enough to keep each
    micro-batch small. Each batch lands in a watched folder as Parquet with the given ``columns``.
    The job then resumes from its checkpoint, processes the files and stops, as in a scheduled run.
    """
    spark = source_df.sparkSession
    arrival_ts = epoch_seconds(arrival_column)
    df = source_df.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in columns.items())
    )
    row_count, min_ts, max_ts = df.agg(
        count("*"), F.min(arrival_ts), F.max(arrival_ts)
    ).first()
    num_tasks = ceil(row_count / ROWS_PER_TASK)
    staging_dir = create_scratch_folder(spark, "deliveries")
    input_dir = create_scratch_folder(spark, "inbox")
    if row_count:
        num_batches = num_batches or max(
            MIN_DELIVERIES, ceil(num_tasks / task_count(spark))
        )
        bucket = width_bucket(arrival_ts, lit(min_ts), lit(max_ts + 1), num_batches)
        batched_df = df.withColumn("delivery", lpad(bucket.cast("string"), 9, "0"))
        batched_df.write.parquet(staging_dir.path, partitionBy="delivery")
    else:
        # Write one empty batch so that the job still creates its tables.
        df.write.parquet((staging_dir / "delivery=1").path)

    input_dir.create_folder()
    reader = spark.readStream.schema(schema.to_ddl(columns)).option(
        "recursiveFileLookup", True
    )
    writer = build_writer(reader.parquet(input_dir.path)).trigger(availableNow=True)
    for name in staging_dir.names():
        if name.startswith("delivery="):
            (staging_dir / name).move_to(input_dir / name)
            writer.start().awaitTermination()
