"""Packing tokenized documents into training sequences by best-fit decreasing.

Spark counts the pieces of each length and ranks them within that length. A packing plan built from
the histogram maps each rank to a sequence and an offset. The corpus is therefore packed globally,
without the space lost to sharding, while the pieces stay evenly distributed across tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillwright.errors import InputError
from tillwright.llm.best_fit import PlacementRun, plan_best_fit
from tillwright.llm.rows import to_utf8, workspace
from tillwright.llm.tokens import ID_BYTES, split_bytes
from tillwright.session import task_count

CAPACITY = 1024
END_OF_DOCUMENT_ID = 2
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLICES_PER_TASK = 4


def tokenize_and_split(
    docs: DataFrame,
    encoder: Broadcast,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split documents that exceed ``capacity``.

    The output columns are ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian 32-bit). Every piece after a document's first
    fills a whole sequence. Null or empty text yields only ``end_id``. All rows are processed,
    including duplicates and rows with a null id. Other columns are not read.
    """
    end_token, separator = (
        pa.scalar(value, pa.large_binary()) for value in (_token_to_bytes(end_id), b"")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_ids in encoder.value.encode(batch["text"]):
                terminated_ids = pc.binary_join_element_wise(
                    token_ids, end_token, separator
                )
                yield _build_piece_batch(
                    doc_ids[: len(token_ids)], terminated_ids, capacity
                )
                doc_ids = doc_ids[len(token_ids) :]

    texts = docs.select(col("doc_id").cast("bigint"), to_utf8("text")).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` (0-based) and ``offset`` by ``length``, leaving no gaps.

    Existing columns with the output names are replaced; others pass through. Rows of equal length
    are placed in a pseudo-random order derived from their input order, which spreads duplicates
    apart. Empty input gives empty output. Raises :class:`InputError` if a length is null or not
    between 1 and ``capacity``; :func:`tokenize_and_split` never produces such lengths.
    """
    spark = pieces.sparkSession
    sort_key = xxhash64(monotonically_increasing_id()).alias("order")
    with workspace(spark, "pieces") as save_result:
        items = save_result(
            pieces.select("length", sort_key, struct("*").alias("piece"))
        )
    counts = _length_histogram(items, capacity)
    runs = [run._asdict() for run in plan_best_fit(counts, capacity)]
    plan = pa.Table.from_pylist(
        runs, pa.schema(dict.fromkeys(PlacementRun._fields, pa.int64()))
    )

    index_in_run = col("rank") - col("first_rank")
    placements = (
        _rank_within_length(items)
        .join(broadcast(spark.createDataFrame(plan)), "length")
        .where((index_in_run >= 0) & (index_in_run < col("items")))
        .withColumn("place", index_in_run)
    )
    piece = (
        col("piece")
        .withField("sequence_id", expr("first_bin + place DIV per_bin"))
        .withField("offset", expr("first_offset + place % per_bin * length"))
    )
    return placements.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _token_to_bytes(token: int) -> bytes:
    return token.to_bytes(ID_BYTES, "little")


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: pa.Array, capacity: int
) -> pa.RecordBatch:
    token_counts = pc.binary_length(token_ids).to_numpy() // ID_BYTES
    piece_counts = -(-token_counts // capacity)
    doc_index = np.arange(len(token_counts)).repeat(piece_counts)
    piece_index = (
        np.arange(len(doc_index)) - (np.cumsum(piece_counts) - piece_counts)[doc_index]
    )
    end = (
        token_counts[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(end - capacity, 0)
    pieces = split_bytes(
        token_ids.buffers()[2], np.append(0, np.cumsum(end - start)) * ID_BYTES
    )
    return pa.record_batch(
        [
            doc_ids.take(doc_index),
            piece_index.astype(np.int32),
            start,
            end - start,
            pieces.cast(pa.binary()),
        ],
        ["doc_id", "piece", "start", "length", "ids"],
    )


def _length_histogram(items: DataFrame, capacity: int) -> dict[int, int]:
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(items.groupBy(valid_length).count().collect())
    if None in counts:
        raise InputError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    return counts


def _rank_within_length(items: DataFrame) -> DataFrame:
    """Assign a 0-based rank within each length, salting to spread common lengths across tasks."""
    n_slices = _SLICES_PER_TASK * task_count(items.sparkSession)
    salted = items.withColumn("slice", pmod("order", lit(n_slices)))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    counts = salted.groupBy("length", "slice").count()
    offsets = counts.select(
        "length", "slice", (running_count - col("count")).alias("earlier")
    )
    rank_in_slice = row_number().over(
        Window.partitionBy("length", "slice").orderBy("order")
    )
    ranked = salted.withColumn("in_slice", rank_in_slice).join(
        offsets, ["length", "slice"]
    )
    return ranked.withColumn("rank", col("earlier") + col("in_slice") - 1)
