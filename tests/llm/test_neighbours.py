"""Tests for ``PartitionIndex`` nearest neighbour search against a brute-force reference."""

import math

import numpy as np

from tests.comparison import assert_same_rows
from tests.llm.corpora import read_rows, table
from tillwright.llm import neighbours as search
from tillwright.llm import queries
from tillwright.llm.graph_partition import partition_graph, build_knn_graph
from tillwright.llm.neighbours import PartitionIndex

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(count, num_clusters):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(num_clusters, 16))
    vectors = centroids[np.arange(count) % num_clusters] + 0.3 * rng.normal(
        size=(count, 16)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(results, rows, is_query, k=5):
    """Validate every score and rank, then return recall@k against the exact neighbours."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    norms, hits = np.linalg.norm(vectors, axis=1), []
    assert {row.query_id for row in results} == set(filter(is_query, ids.tolist()))
    for i in np.flatnonzero(is_query(ids)):
        scores = dict(zip(ids, (vectors * vectors[i]).sum(1) / norms / norms[i]))
        del scores[ids[i]]
        top_k = sorted(
            (row for row in results if row.query_id == ids[i]),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in top_k] == list(range(1, k + 1))
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert all(abs(row.score - scores[row.vec_id]) < 1e-14 for row in top_k)
        nearest = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        hits += [row.vec_id in nearest for row in top_k]
    return np.mean(hits)


def test_query_meets_target_recall(spark, sample_dir):
    results = queries.nearest_neighbours(spark, sample_dir).collect()
    rows = read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    assert compute_recall(results, rows, lambda ids: ids % 50 == 0) >= 0.9


def test_recall_is_measured_on_queries_held_out_from_probe_calibration(
    spark, monkeypatch
):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(200, 16)).tolist()))
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA)
    samples = []
    sample_fn = search.bounded_sample

    def sample_spy(*args):
        samples.append(sample_fn(*args))
        return samples[-1]

    monkeypatch.setattr(search, "bounded_sample", sample_spy)
    index = PartitionIndex.build(embeddings, calibration_rows=100)
    held_out_ids = sorted(
        set(range(200)) - {row.vec_id for row in samples[1].collect()}
    )
    results = index.search(
        embeddings.where(embeddings.vec_id.isin(held_out_ids))
    ).collect()
    assert index.recall == compute_recall(
        results, rows, lambda ids: np.isin(ids, held_out_ids)
    )


def test_clustered_vectors_need_few_probes_despite_many_duplicates(spark):
    vectors = make_clustered_vectors(3_000, 40)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA)
    index = PartitionIndex.build(embeddings, sample_rows=1_000, block_rows=80)
    assert sum(index.sizes) == 3_000 and index.probes <= len(index.sizes) / 8
    results = index.search(embeddings.where("vec_id % 10 = 0")).collect()
    assert compute_recall(results, rows, lambda ids: ids % 10 == 0) >= 0.93
    assert sorted(row.vec_id for row in results if row.query_id == 30) == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_search_prunes_duplicate_vectors_and_still_returns_k_results(
    spark, monkeypatch
):
    vectors = make_clustered_vectors(900, 12)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings = table(spark, rows + rows[:1] * 20, EMBEDDINGS_SCHEMA)
    index = PartitionIndex.build(embeddings)
    comparisons = spark.sparkContext.accumulator(0)
    rerank = search._rerank

    def rerank_spy(query_batch, candidates, k):
        comparisons.add(
            len(query_batch) * sum(i % 3 == 0 for i in candidates["vec_id"].to_pylist())
        )
        return rerank(query_batch, candidates, k)

    monkeypatch.setattr(search, "_rerank", rerank_spy)
    results = (
        index.search(embeddings.where("vec_id IN (3, 600)"), k=8)
        .drop("score")
        .collect()
    )
    nearest = {3: [0, *range(6, 27, 3)], 600: range(0, 24, 3)}
    assert sorted(results) == [
        (i, *hit) for i in nearest for hit in enumerate(nearest[i], 1)
    ]
    assert comparisons.value == 2 * 9


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, as_if_large
):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1e300]),
        (2, [0.0, 1e300]),
        (3, [-1e-300, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = valid_rows + list(enumerate(invalid, 10)) + [(None, [1.0, 0.0])]
    embeddings = table(spark, rows, EMBEDDINGS_SCHEMA, clashing=True)
    expected = [(1, 1, 2, 0.0), (1, 2, 3, -1.0), (2, 1, 1, 0.0), (2, 2, 3, 0.0)]
    expected += [(3, 1, 2, 0.0), (3, 2, 1, -1.0)]
    assert_same_rows(PartitionIndex.build(embeddings).search(embeddings), expected)


def test_handles_empty_input(spark):
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    assert not PartitionIndex.build(empty_df).search(empty_df).collect()


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = build_knn_graph(make_clustered_vectors(1_027, 8), 10)
    partition_ids = partition_graph(neighbours, 3)
    assert sorted(set(np.bincount(partition_ids))) == [128, 129]
    assert np.mean(partition_ids[neighbours] == partition_ids[:, None]) > 0.8
