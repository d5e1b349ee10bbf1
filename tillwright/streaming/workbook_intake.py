"""Streaming ingestion of uploaded workbooks, deduplicated by content hash."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull, lit, min_by, nullif, struct
from pyspark.sql.streaming import DataStreamWriter

from tillwright.functions.labels import first_matching_label
from tillwright.functions.text import digest
from tillwright.operators.workbook_checks import file_error_conditions, layout_report
from tillwright.scaling.lookup import lookup_join, with_key_in, without_key_in
from tillwright.sources.workbooks import (
    read_unlisted_workbooks,
    parse_sheet_rows,
    extract_transaction_rows,
)
from tillwright.storage.publication import Draft, Publication
from tillwright.storage.scratch import materialize, scratch_scope
from tillwright.streaming.sink import publishing_writer

LOG = "intake_log"
RAW = "transactions"


def workbook_intake(
    uploads: DataFrame, output_dir: str, folder: str | None = None
) -> DataStreamWriter:
    """Append the rows of each new workbook to ``transactions``, and every upload to ``intake_log``.

    ``uploads`` is a stream of workbooks, e.g. from ``watch_workbook_folder``. The logged status
    is ``duplicate``, ``unreadable``, ``missing_sheet`` or ``loaded``. Pass the watched ``folder``
    to also ingest files that Spark's listing skips, both immediately and with every micro-batch.
    """
    if folder is None:
        return publishing_writer(uploads, output_dir, _ingest_workbooks)

    def ingest_with_unlisted(batch_df: DataFrame, draft: Draft) -> None:
        _ingest_workbooks(
            batch_df.unionByName(_find_unlogged_uploads(folder, draft)), draft
        )

    with scratch_scope():
        draft = Publication(uploads.sparkSession, output_dir, fixed_paths=False).draft()
        if not (pending_df := _find_unlogged_uploads(folder, draft)).isEmpty():
            _ingest_workbooks(pending_df, draft)
            draft.commit()
    return publishing_writer(uploads, output_dir, ingest_with_unlisted)


def _find_unlogged_uploads(folder: str, draft: Draft) -> DataFrame:
    unlisted_df = read_unlisted_workbooks(draft.root.spark, folder)
    if LOG in draft:
        unlisted_df = without_key_in(unlisted_df, draft.read(LOG), "workbook_id")
    return materialize(unlisted_df, "uploads")


def _ingest_workbooks(batch_df: DataFrame, draft: Draft) -> None:
    uploads_df = batch_df.withColumn("content_hash", digest("file_bytes"))
    flagged_df = materialize(
        _flag_duplicate_uploads(uploads_df.drop("file_bytes"), draft), "uploads"
    )
    unique_df = flagged_df.where(isnull("duplicate_of"))
    sheet_rows_df = materialize(
        parse_sheet_rows(with_key_in(uploads_df, unique_df, "workbook_id")), "sheets"
    )
    status_df = layout_report(sheet_rows_df).select(
        "workbook_id",
        first_matching_label(file_error_conditions(), "loaded").alias("status"),
    )

    valid_df = lookup_join(
        sheet_rows_df,
        status_df.where("status = 'loaded'"),
        ["workbook_id"],
        "left_semi",
    )
    loaded_df = draft.append(RAW, extract_transaction_rows(valid_df))
    counts_df = loaded_df.groupBy("workbook_id").agg(count("*").alias("loaded_rows"))
    log_df = flagged_df.join(status_df, "workbook_id", "left").join(
        counts_df, "workbook_id", "left"
    )
    draft.append(LOG, log_df.fillna({"status": "duplicate", "loaded_rows": 0}))


def _flag_duplicate_uploads(uploads_df: DataFrame, draft: Draft) -> DataFrame:
    """Add ``duplicate_of``: the first upload with the same content, or null for the original."""
    candidates_df = uploads_df.withColumn("is_new", lit(True))
    if LOG in draft:
        logged_df = (
            draft.read(LOG).where(isnull("duplicate_of")).select(*uploads_df.columns)
        )
        existing_df = with_key_in(logged_df, uploads_df, "content_hash").withColumn(
            "is_new", lit(False)
        )
        candidates_df = candidates_df.unionByName(existing_df)
    original_id = min_by("workbook_id", struct("is_new", "uploaded_at", "workbook_id"))
    originals_df = candidates_df.groupBy("content_hash").agg(
        original_id.alias("duplicate_of")
    )
    joined_df = lookup_join(uploads_df, originals_df, ["content_hash"])
    return joined_df.withColumn("duplicate_of", nullif("duplicate_of", "workbook_id"))
