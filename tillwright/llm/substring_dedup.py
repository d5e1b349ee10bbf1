"""Removing long repeated passages with a compacted De Bruijn graph of words.

1. **Edges.** Each k-mer (a run of k words) is an edge from its first k-1 words to its last k-1.
   Only *minimizers* are stored: the k-mer with the lowest hash in each window (Roberts et al.,
   2004). Equal windows have equal minimizers, so about a tenth of the edges find every repeat.
2. **Paths.** Two repeated edges are linked if every occurrence of the first is followed by the
   second, and every occurrence of the second is preceded by the first. Joins compact these
   nonbranching chains into paths, each stored as a first edge and a length. A passage that was
   copied in full is a single path.
3. **Coordinates.** Joining first edges back to their occurrences locates each path in its sources.
4. **Verification.** The words at those coordinates are read and hashed: the whole path if it is at
   least one window long, and each window that extends past either end. A span is removed only if
   its digest occurs more than once, so collisions in the graph's short hashes remove nothing.

A repeated window contains a repeated minimizer, so it lies inside that edge's path or extends past
an end, and the same holds at its other occurrence. The result is therefore exact. Frequent k-mers
and passages are partially aggregated before any shuffle, and are salted in the joins.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    inline_outer,
    isnotnull,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tillwright.llm.batches import per_batch_udf, per_document_udf
from tillwright.llm.rows import wrap_with_key, with_row_ids, to_utf8, workspace
from tillwright.llm.words import rolling_hashes, word_bounds, word_hashes
from tillwright.scaling.lookup import lookup_join
from tillwright.storage.scratch import materialize

_SPANS_TYPE = "array<struct<start: int, length: int>>"
_MINIMIZERS_SCHEMA = "kmer array<bigint>, start array<int>"
_PROBES_SCHEMA = (
    "start array<int>, length array<int>, high array<bigint>, low array<bigint>"
)
_DIGEST_COLUMNS = ["high", "low"]
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every run of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document. Repeats are detected on the
    original input. Words are split on ASCII whitespace and compared without normalization. ``k``
    affects only performance. It ranges from just over half the window (the default) to the full
    window, which stores every edge of the graph.
    """

    window: int = 35
    k: int | None = None

    def __post_init__(self) -> None:
        if self.k is None:
            object.__setattr__(self, "k", self.window // 2 + 1)
        if not self.window < 2 * self.k <= 2 * self.window:
            raise ValueError(
                "k must be more than half the window and at most the window"
            )

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Remove repeated spans from ``text`` and add ``n_words``, ``n_removed`` and ``removed``.

        ``removed`` lists each span's ``start`` (0-based) and ``length`` in words. A span's trailing
        whitespace is removed with it; all other whitespace is preserved. Null text becomes empty.
        Duplicate rows count as repeats of each other, and ``doc_id`` may be null or non-unique.
        Existing columns with the output names are replaced; others pass through. Empty input gives
        empty output.
        """
        texts = wrap_with_key(docs).select(
            "key", to_utf8("document.text").alias("text")
        )
        minimizers_udf = per_batch_udf(
            partial(_compute_minimizers, self.window, self.k), _MINIMIZERS_SCHEMA
        )
        with workspace(docs.sparkSession, "repeats") as save_result:
            with_minimizers = with_row_ids(
                docs, minimizers_udf(to_utf8("text")).alias("found")
            )
            minimizers = materialize(
                with_minimizers.select("key", "row", "found.*"), "minimizers"
            )
            occurrences = _extract_kmer_occurrences(minimizers)
            edges = materialize(_find_repeated_edges(occurrences), "edges")
            paths = materialize(self._compact(edges), "paths")
            path_spans = materialize(
                _collect_spans_by_document(
                    lookup_join(occurrences, paths, ["kmer"], "inner")
                ),
                "placed",
            )
            candidate_docs = lookup_join(
                texts, path_spans, ["key"], "inner", keyed_like=minimizers
            )
            repeats = save_result(
                _collect_spans_by_document(self._verify(candidate_docs))
            )

        remove_spans_udf = per_document_udf(
            _remove_repeated_spans,
            f"text string, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}",
        )
        result = remove_spans_udf(to_utf8("document.text"), coalesce("spans", array()))
        document = col("document")
        for name in ("text", "n_words", "n_removed", "removed"):
            document = document.withField(name, result[name])
        joined = lookup_join(wrap_with_key(docs), repeats, ["key"])
        return joined.select(document.alias("document")).select("document.*")

    def _compact(self, edges: DataFrame) -> DataFrame:
        """Return the maximal nonbranching paths, as the first edge's ``kmer`` and a ``length``.

        Every occurrence of a path includes all its edges, so their first occurrences are in one
        document, in order. A single join can therefore pair the endpoints of a path of any length.
        """
        outgoing = edges.where("has_one_successor").select(
            "row",
            col("start").alias("before"),
            (col("start") + col("step")).alias("after"),
        )
        incoming = edges.where("has_one_predecessor").select(
            "row", col("start").alias("after")
        )
        links = materialize(outgoing.join(incoming, ["row", "after"]), "joints")
        path_id = (
            row_number().over(Window.partitionBy("row").orderBy("start")).alias("path")
        )

        def find_unlinked_edges(side: str) -> DataFrame:
            linked_edges = links.select("row", col(side).alias("start"))
            return edges.join(linked_edges, ["row", "start"], "left_anti")

        path_starts = find_unlinked_edges("after").select(
            "row", path_id, "kmer", "start"
        )
        path_ends = find_unlinked_edges("before").select(
            "row", path_id, (col("start") + self.k).alias("end")
        )
        paths = path_starts.join(path_ends, ["row", "path"])
        return paths.select("kmer", (col("end") - col("start")).alias("length"))

    def _verify(self, candidate_docs: DataFrame) -> DataFrame:
        """Return the spans on and around the paths whose content digest occurs more than once."""
        probes_udf = per_document_udf(
            partial(_build_probes, self.window, self.k), _PROBES_SCHEMA
        )
        doc_probes = candidate_docs.select(
            "key", probes_udf("text", "spans").alias("found")
        ).select("key", "found.*")
        probes = doc_probes.select(
            "key", inline_outer(arrays_zip("start", "length", *_DIGEST_COLUMNS))
        )
        probes = materialize(probes, "probes")
        repeated_digests = (
            probes.groupBy(_DIGEST_COLUMNS)
            .count()
            .where(col("count") > 1)
            .select(_DIGEST_COLUMNS)
        )
        return lookup_join(
            probes,
            materialize(repeated_digests, "digests"),
            _DIGEST_COLUMNS,
            "left_semi",
        )


def _compute_minimizers(window: int, k: int, texts: list[bytes]) -> pa.StructArray:
    """Return each text's minimizer hashes and positions, breaking ties by the leftmost k-mer."""
    joined = b" ".join(texts)
    starts, ends = word_bounds(joined)
    kmers = rolling_hashes(word_hashes(joined, starts, ends), k)
    minima = kmers & ~_POSITION_MASK | np.arange(len(kmers), dtype=np.uint64)
    covered, kmers_per_window = 1, window - k + 1
    while covered < kmers_per_window:
        step = min(covered, kmers_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step

    text_starts = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    crosses_boundary = _coverage_mask(
        text_starts - window + 1, text_starts, len(minima)
    )
    positions = (minima[~crosses_boundary] & _POSITION_MASK).view(np.int64)
    positions = positions[np.diff(positions, prepend=-1) > 0]
    offsets = np.searchsorted(positions, text_starts)
    local_positions = positions - text_starts[:-1].repeat(np.diff(offsets))
    fields = kmers[positions].view(np.int64), local_positions.astype(np.int32)
    list_arrays = [pa.ListArray.from_arrays(offsets, field) for field in fields]
    return pa.StructArray.from_arrays(list_arrays, ["kmer", "start"])


def _extract_kmer_occurrences(minimizers: DataFrame) -> DataFrame:
    """Return one row per stored k-mer, with hashes of its incoming and outgoing transitions."""

    def with_lag_and_lead(name: str) -> list[Column]:
        return [
            col(name),
            array_prepend(name, lit(None)).alias(f"previous_{name}"),
            F.slice(name, 2, F.size(name)).alias(f"next_{name}"),
        ]

    shifted = minimizers.select(
        "key", "row", *with_lag_and_lead("kmer"), *with_lag_and_lead("start")
    )
    exploded = shifted.select("key", "row", inline(arrays_zip(*shifted.columns[2:])))
    step = col("next_start") - col("start")
    return exploded.where(isnotnull("kmer")).select(
        "key",
        "row",
        "kmer",
        "start",
        step.alias("step"),
        xxhash64("previous_kmer", col("start") - col("previous_start")).alias("way_in"),
        xxhash64("next_kmer", step).alias("way_out"),
    )


def _find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return each repeated k-mer with the ``row`` and ``start`` of its first occurrence."""
    edges = occurrences.groupBy("kmer").agg(
        count("*").alias("count"),
        F.min(struct("row", "start", "step")).alias("first"),
        (F.min("way_in") == F.max("way_in")).alias("has_one_predecessor"),
        (F.min("way_out") == F.max("way_out")).alias("has_one_successor"),
    )
    repeated = edges.where(col("count") > 1)
    return repeated.select(
        "kmer", "first.*", "has_one_predecessor", "has_one_successor"
    )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's distinct ``spans``, which number fewer than twice its word count.

    Adjacent windows occur in long runs, so spans are encoded as triples: a span length, the index
    of a 64-word block, and a bitmap of the positions in that block where such a span starts.
    """
    blocks = spans.groupBy("key", "length", shiftright("start", 6).alias("stretch"))
    bitmaps = blocks.agg(bit_or(expr("shiftleft(1L, start % 64)")).alias("bits"))
    triples = collect_list(array("length", "stretch", "bits"))
    return bitmaps.groupBy("key").agg(flatten(triples).alias("spans"))


def _decode_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode spans from :func:`_collect_spans_by_document` into half-open word ranges."""
    lengths, blocks, bitmaps = spans.reshape(-1, 3).T
    triple_index, bit_index = np.nonzero(bitmaps[:, None] >> np.arange(64) & 1)
    starts = 64 * blocks[triple_index] + bit_index
    return starts, starts + lengths[triple_index]


def _build_probes(
    window: int, k: int, text: bytes, paths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, length and digest of long paths and of windows crossing a path boundary."""
    normalized = b" ".join(text.split())
    word_starts, word_ends = word_bounds(normalized)
    starts, ends = _decode_spans(paths)
    is_long = ends - starts >= window
    n_windows = len(word_starts) - window + 1
    overlaps_path = _coverage_mask(starts - (window - k), ends - k + 1, n_windows)
    inside_path = _coverage_mask(starts[is_long], ends[is_long] - window + 1, n_windows)
    boundary_starts = np.flatnonzero(overlaps_path & ~inside_path)
    starts = np.append(boundary_starts, starts[is_long]).astype(np.int32)
    ends = np.append(boundary_starts + window, ends[is_long]).astype(np.int32)
    byte_ranges = zip(word_starts[starts].tolist(), word_ends[ends - 1].tolist())
    digests = b"".join(
        [hashlib.sha256(normalized[start:end]).digest() for start, end in byte_ranges]
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 4).T[:2].copy()
    return starts, ends - starts, high, low


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions below ``size`` covered by at least one half-open range."""
    start_counts, end_counts = (
        np.bincount(bounds.clip(0, size), minlength=size + 1)
        for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:size] > 0


def _remove_repeated_spans(text: bytes, repeats: np.ndarray) -> tuple:
    offsets = np.append(word_bounds(text)[0], len(text))
    n_words = len(offsets) - 1
    if not len(repeats):
        return text, n_words, 0, []
    is_removed = _coverage_mask(*_decode_spans(repeats), n_words)
    bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    split_offsets = [0, *offsets[bounds], len(text)]
    deduped_text = b"".join(
        text[start:end] for start, end in zip(split_offsets[::2], split_offsets[1::2])
    )
    spans = [(start, end - start) for start, end in bounds.reshape(-1, 2).tolist()]
    return deduped_text, n_words, int(is_removed.sum()), spans
