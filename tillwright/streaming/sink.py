"""A streaming sink that applies each micro-batch to a publication exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillwright.storage.publication import Draft, Publication
from tillwright.storage.scratch import create_scratch_folder, scratch_scope


def publishing_writer(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, Draft], None],
) -> DataStreamWriter:
    """Return a writer that runs ``process_batch`` on a draft for each micro-batch and commits it.

    The batch id is committed with the tables, so a committed batch that Spark replays after a
    restart is skipped. An interrupted batch leaves no visible changes. The checkpoint is stored
    in the output folder, because neither is usable without the other.

    The caller sets a trigger and starts the writer.
    """
    spark = stream_df.sparkSession
    publication = Publication(spark, output_dir, fixed_paths=False)

    @scratch_scope()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = publication.draft()
        if batch_id > draft.notes.get("micro_batch", -1):
            # Materialize the batch to get size statistics and column pruning.
            folder = create_scratch_folder(spark, "micro-batch")
            batch_df.write.parquet(folder.path)
            process_batch(
                spark.read.schema(batch_df.schema).parquet(folder.path), draft
            )
            draft.merge_small_parts()
            draft.commit(micro_batch=batch_id)

    checkpoint = publication.root / "checkpoint"
    return stream_df.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", checkpoint.path
    )
