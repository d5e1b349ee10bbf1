"""Approximate nearest neighbour search by cosine similarity, using learned partitions.

The k-NN graph of a sample is split into balanced partitions, and a small classifier is trained to
predict them (Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor
Search", 2020). Each vector is assigned to its most probable partition. A query probes several of
its most probable partitions, and the candidates are reranked by exact similarity.

The required probe count depends on how clustered the vectors are, so it is calibrated: sample
queries are searched by brute force, and the index uses the fewest probes that reach the target
recall. Recall on those queries is biased upward, so it is then measured on a held-out sample.

Identical vectors always route to the same partition, so heavy duplication causes skew. Ties are
broken by the smaller id, so only the first few duplicates can be returned; search prunes the rest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    from_json,
    isnotnull,
    lit,
    max_by,
    pmod,
    sequence,
    xxhash64,
)

from tillwright.llm.batches import matrix
from tillwright.llm.graph_partition import partition_graph, build_knn_graph
from tillwright.llm.learning import SoftmaxClassifier
from tillwright.llm.rows import bounded_sample
from tillwright.scaling.ranking import top_k_per_group
from tillwright.session import task_count
from tillwright.storage.scratch import materialize

_GRAPH_NEIGHBOURS = 32
# A partition is skewed if it has more than this many times the mean row count.
_SKEW_FACTOR = 2
_QUERIES_PER_BATCH = 256
# Well above the rounding error of a matrix product of unit vectors.
_ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class PartitionIndex:
    """A partitioned index of all valid vectors.

    ``recall`` is measured against brute-force search at the calibrated ``probes``. It uses
    held-out queries, and is None if none were available.

    A row is ignored, both as a query and as a candidate, if its ``vec_id`` is null, or its
    ``embedding`` is null, is all zeros, contains a null or non-finite value, or does not have the
    most common dimension. Other columns are not read.
    """

    vectors: DataFrame
    router: SoftmaxClassifier
    sizes: tuple[int, ...]
    full_of_copies: tuple[int, ...]
    block_rows: int
    probes: int
    recall: float | None = None

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        k: int = 5,
        target_recall: float = 0.97,
        sample_rows: int = 8_192,
        calibration_rows: int = 400,
        block_rows: int = 8_192,
    ) -> "PartitionIndex":
        """Index all valid rows and calibrate the probe count to reach ``target_recall`` at ``k``.

        Only the router is fitted on a sample, of at most ``sample_rows`` vectors. The sample size
        determines the partition count, 256 by default. Up to ``calibration_rows`` queries calibrate
        the probe count, and as many held-out queries measure recall, both against all rows. Each
        task compares about ``block_rows`` vectors per side at a time.
        """
        finite_vectors = _filter_valid_embeddings(embeddings)
        length_counts = finite_vectors.groupBy(F.size("vector").alias("length")).count()
        most_common = length_counts.orderBy(desc("count"), "length").first()
        dimension = most_common.length if most_common else 1
        valid_vectors = finite_vectors.where(F.size("vector") == dimension)

        sample = bounded_sample(valid_vectors, ["vec_id"], sample_rows).toArrow()
        router = _fit_router(matrix(sample["vector"], dimension))
        assigned = valid_vectors.withColumn("partition", _top_partitions(router, 1)[0])
        vectors = materialize(assigned, "vectors")
        index = cls(
            vectors,
            router,
            *_profile_partitions(vectors, router),
            block_rows,
            len(router.biases),
        )
        queries = materialize(
            bounded_sample(vectors, ["vec_id"], calibration_rows, 1), "queries"
        )
        remaining = vectors.join(
            broadcast(queries.select("vec_id")), "vec_id", "left_anti"
        )
        held_out = materialize(
            bounded_sample(remaining, ["vec_id"], calibration_rows, 2), "queries"
        )
        return index._calibrated(queries, held_out, k, target_recall)

    def search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score
        is the double-precision cosine similarity of the original vectors, with ties broken by the
        smaller ``vec_id``. Rows with the query's own id are excluded. A query probes additional
        partitions until it has ``k`` candidates, so it gets fewer results only if no more exist.
        Results are deduplicated by id, keeping the best score. The output is empty if there are no
        queries or no vectors.
        """
        valid_queries = _filter_valid_embeddings(queries).where(
            F.size("vector") == len(self.router.weights)
        )
        neighbours = self._reachable(k)._search(valid_queries, k)
        return neighbours.select("query_id", "rank", "vec_id", "score")

    def _reachable(self, k: int) -> "PartitionIndex":
        """Return an index pruned to ``k + 1`` copies per vector in duplicate-heavy partitions.

        The top ``k`` results are unaffected. The extra copy is needed because one may be the query
        itself. Other partitions are not shuffled.
        """
        if not self.full_of_copies:
            return self
        is_skewed = col("partition").isin(*self.full_of_copies)
        skewed_rows = self.vectors.where(is_skewed).distinct()
        retained = top_k_per_group(
            skewed_rows, ["partition", "vector"], ["vec_id"], k + 1
        ).drop("position")
        vectors = self.vectors.where(~is_skewed).unionByName(
            materialize(retained, "vectors")
        )
        return replace(
            self, vectors=vectors, sizes=_count_partition_rows(vectors, self.router)
        )

    def _search(self, queries: DataFrame, k: int) -> DataFrame:
        """Search each partition in tiles, each pairing one vector block with one query block."""
        probed = _top_partitions(
            self.router, self.probes, np.array(self.sizes), k + 1
        ).alias("visited")
        routed = materialize(queries.select("vec_id", "vector", probed), "queries")
        query_probes = routed.select(
            "vec_id", "vector", explode("visited").alias("partition")
        )
        # Many similar vectors can skew a partition, so split it even if it is below block_rows.
        rows_per_block = min(
            self.block_rows, _SKEW_FACTOR * sum(self.sizes) // len(self.sizes) + 1
        )
        vector_blocks = _block_counts(self.sizes, rows_per_block)
        query_blocks = _block_counts(
            _count_partition_rows(query_probes, self.router), self.block_rows
        )

        def group_by_tile(rows: DataFrame, vector_block: Column, query_block: Column):
            tiled = rows.withColumn("vector_block", vector_block)
            tiled = tiled.withColumn("query_block", query_block)
            tile_keys = ["partition", "vector_block", "query_block"]
            return tiled.repartition(task_count(rows.sparkSession), *tile_keys).groupBy(
                *tile_keys
            )

        query_tiles = group_by_tile(
            query_probes,
            _explode_block_ids(vector_blocks),
            _vector_block_id(query_blocks),
        )
        vector_tiles = group_by_tile(
            self.vectors,
            _vector_block_id(vector_blocks),
            _explode_block_ids(query_blocks),
        )
        candidates = query_tiles.cogroup(vector_tiles).applyInArrow(
            lambda left, right: _rerank(left, right, k),
            "query_id bigint, vec_id bigint, score double, partition int",
        )
        best_scores = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score"),
            max_by("partition", "score").alias("partition"),
        )
        return top_k_per_group(
            best_scores, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )

    def _calibrated(
        self, queries: DataFrame, held_out: DataFrame, k: int, target_recall: float
    ) -> "PartitionIndex":
        """Return an index with probes tuned on ``queries`` and recall measured on ``held_out``."""
        pruned_index = self._reachable(k)
        required_probes = pruned_index._probes_needed(queries, k)
        if not len(required_probes):
            return self
        probes = int(
            required_probes[math.ceil(target_recall * len(required_probes)) - 1]
        )
        hits = pruned_index._probes_needed(held_out, k) <= probes
        return replace(
            self, probes=probes, recall=float(hits.mean()) if len(hits) else None
        )

    def _probes_needed(self, queries: DataFrame, k: int) -> np.ndarray:
        """Return the probe count needed to find each true neighbour, in ascending order.

        The uncalibrated index probes all partitions, so its results are the ground truth.
        """
        probe_order = _top_partitions(self.router, self.probes).alias("order")
        probe_orders = queries.select(col("vec_id").alias("query_id"), probe_order)
        ground_truth = self._search(queries, k).join(
            broadcast(probe_orders), "query_id"
        )
        positions = ground_truth.select(
            array_position("order", col("partition"))
        ).collect()
        return np.sort([position for position, in positions])


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    ).toDF("vec_id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.where(
        isnotnull("vec_id") & is_finite & exists("vector", lambda x: x != 0)
    )


def _fit_router(sample: np.ndarray) -> SoftmaxClassifier:
    unit_vectors = np.unique(_l2_normalize(sample).astype(np.float32), axis=0)
    target_partitions = min(3 * math.isqrt(len(unit_vectors)), len(unit_vectors) // 4)
    depth = max(target_partitions, 1).bit_length() - 1
    labels = np.zeros(len(unit_vectors), np.int64)
    if depth:
        labels = partition_graph(
            build_knn_graph(unit_vectors, _GRAPH_NEIGHBOURS), depth
        )
    return SoftmaxClassifier.fit(
        unit_vectors, np.eye(2**depth, dtype=np.float32)[labels], 1e-6
    )


def _top_partitions(
    router: SoftmaxClassifier,
    count: int,
    sizes: np.ndarray | None = None,
    min_rows: int = 0,
) -> Column:
    """Return the top ``count`` partitions for ``vector``, extended to cover ``min_rows`` rows."""

    def route(vectors: pa.Array) -> pa.Array:
        logits = router.logits(_l2_normalize(matrix(vectors, len(router.weights))))
        if count == 1 and not min_rows:
            return pa.ListArray.from_arrays(
                np.arange(len(logits) + 1), np.int32(logits.argmax(1))
            )
        order = np.argsort(-logits, kind="stable").astype(np.int32)
        is_probed = np.broadcast_to(np.arange(order.shape[1]) < count, order.shape)
        if min_rows:
            is_probed = is_probed | (
                np.cumsum(sizes[order], 1) - sizes[order] < min_rows
            )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(is_probed.sum(1))), order[is_probed]
        )

    return arrow_udf(route, "array<int>")("vector")


def _profile_partitions(
    vectors: DataFrame, router: SoftmaxClassifier
) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Return the row count per partition and the skewed partitions that are mostly duplicates."""
    distinct_count = approx_count_distinct(xxhash64("vector"), 0.1)
    counts = vectors.groupBy("partition").agg(F.count("*"), distinct_count).collect()
    sizes = {partition: n_rows for partition, n_rows, _ in counts}
    skew_threshold = _SKEW_FACTOR * sum(sizes.values()) / len(router.biases)
    return (
        tuple(sizes.get(partition, 0) for partition in range(len(router.biases))),
        tuple(
            partition
            for partition, n_rows, n_distinct in counts
            if n_rows > max(skew_threshold, 2 * n_distinct)
        ),
    )


def _count_partition_rows(
    rows: DataFrame, router: SoftmaxClassifier
) -> tuple[int, ...]:
    counts = dict(rows.groupBy("partition").count().collect())
    return tuple(counts.get(partition, 0) for partition in range(len(router.biases)))


def _block_counts(sizes: tuple[int, ...], rows_per_block: int) -> Column:
    counts = [max(math.ceil(size / rows_per_block), 1) for size in sizes]
    return from_json(lit(str(counts)), "array<int>")[col("partition")]


def _vector_block_id(blocks: Column) -> Column:
    return pmod(xxhash64("vec_id"), blocks).cast("int")


def _explode_block_ids(blocks: Column) -> Column:
    return explode(sequence(lit(0), blocks - 1))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def _rerank(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest neighbours in a vector block for each query in a query block."""
    query_ids = queries["vec_id"].to_numpy()
    ids = vectors["vec_id"].to_numpy()
    matches = []
    if len(query_ids) and len(ids):
        as_matrix = partial(matrix, width=len(vectors["vector"][0]))
        query_matrix = _l2_normalize(as_matrix(queries["vector"]))
        vector_matrix = _l2_normalize(as_matrix(vectors["vector"]))
        for start in range(0, len(query_matrix), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            matches += _find_top_k(
                query_ids[batch], query_matrix[batch], ids, vector_matrix, k
            )
    hit_query_ids, row_indices, scores = zip(*matches) if matches else ([], [], [])
    hits = vectors.take(pa.array(row_indices, pa.int64())).select(
        ["vec_id", "partition"]
    )
    hits = hits.append_column("query_id", pa.array(hit_query_ids, pa.int64()))
    return hits.append_column("score", pa.array(scores, pa.float64()))


def _find_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple[int, int, float]]:
    """Yield the query id, vector row index and score of each query's top ``k`` matches.

    A matrix product may round identical vectors differently, so it only selects the candidates,
    which are then rescored.
    """
    approx_scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
    n_candidates = min(k + len(ids) - len(set(ids.tolist())), len(ids))
    cutoffs = (
        np.partition(approx_scores, -n_candidates)[:, -n_candidates] - _ROUNDING_MARGIN
    )
    for query_id, query, is_candidate in zip(
        query_ids.tolist(), queries, approx_scores > cutoffs[:, None]
    ):
        row_indices = np.flatnonzero(is_candidate)
        scores = (vectors[row_indices] * query).sum(1)
        seen_ids = set()
        for i in np.lexsort((ids[row_indices], -scores)):
            if len(seen_ids) == k:
                break
            if ids[row_indices[i]] not in seen_ids:
                seen_ids.add(ids[row_indices[i]])
                yield query_id, int(row_indices[i]), float(scores[i])
