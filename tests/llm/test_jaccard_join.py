"""Tests for the MinHash similarity join against a brute-force reference."""

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    apply_random_edits,
    brute_force_near_duplicates,
    edge_case_documents,
    prose,
    read_rows,
    table,
)
from tillwright.llm import queries
from tillwright.llm.jaccard_join import JaccardJoin
from tillwright.llm.minhash import Banding, MinHashSketcher
from tillwright.llm.rows import fetch_documents, row_key
from tillwright.storage.scratch import materialize


def assert_matches_brute_force(result_df, rows):
    results = result_df.collect()
    assert_same_rows([row[:4] for row in results], brute_force_near_duplicates(rows))
    canonical_rows = [row for row in results if row.kept]
    assert all(row.doc_id == row.class_id for row in canonical_rows)
    assert sum(row.class_size for row in canonical_rows) == len(rows)


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert_matches_brute_force(queries.jaccard_join(spark, sample_dir), rows)


def test_edge_case_rows_match_brute_force(odd_docs):
    assert_matches_brute_force(JaccardJoin().classes(odd_docs), edge_case_documents())


def test_finds_all_matches_in_skewed_buckets_in_chains_and_at_threshold(spark):
    similar = [
        apply_random_edits(prose("crowd", 150), seed, seed % 4) for seed in range(120)
    ]
    words = prose("chain", 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 8)]
    words = prose("edge", 54).split()
    boundary_texts = [" ".join(words), " ".join(words[:44]), " ".join(words[11:])]
    long_texts = [
        apply_random_edits(prose("long", 9_000), seed, 30) for seed in range(3)
    ]
    rows = list(enumerate(similar + chain + boundary_texts + long_texts))
    assert_matches_brute_force(
        JaccardJoin(block_shingles=12_000).classes(table(spark, rows)), rows
    )


def test_two_pass_dedup_of_skewed_buckets_keeps_one_row_per_cluster(spark):
    # The outliers share LSH buckets with the similar texts, but each matches only its edited copy.
    similar = [apply_random_edits(prose("crowd", 150), seed, 1) for seed in range(60)]
    outliers = [
        apply_random_edits(prose("crowd", 150), seed, 6) for seed in range(100, 160)
    ]
    rows = list(
        enumerate(
            similar + outliers + [apply_random_edits(text, 200, 3) for text in outliers]
        )
    )
    deduped_df = JaccardJoin(block_shingles=5_000).drop_near_copies(table(spark, rows))
    canonical_ids = {
        cluster_id for _, cluster_id, *_ in brute_force_near_duplicates(rows)
    }
    assert_same_rows(deduped_df, [rows[doc_id] for doc_id in canonical_ids])


def test_fetch_documents_shuffles_text_once(odd_docs, plan_of):
    keys_df = materialize(odd_docs.select(row_key()).distinct(), "keys")
    assert plan_of(fetch_documents(odd_docs, keys_df)).count("Exchange") == 2


def test_handles_empty_input(no_docs):
    deduped_df = JaccardJoin().drop_near_copies(no_docs)
    assert deduped_df.dtypes == no_docs.dtypes and deduped_df.isEmpty()


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 256)
    assert banding == Banding(bands=31, rows=6)
    assert banding.recall(0.8) >= 0.9999 > Banding(256 // 7, 7).recall(0.8)
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    sketcher = MinHashSketcher(Banding(31, 6), 5)
    collisions = []
    for seed in range(400):
        words = [f"{seed}w{pos}".encode() for pos in range(104)]
        collisions.append(
            sketcher(b" ".join(words))[2] == sketcher(b" ".join(words[:84]))[2]
        )
    prob = 0.8**6
    assert np.mean(collisions) == pytest.approx(prob, abs=0.015)
    assert np.var(np.sum(collisions, 1)) == pytest.approx(
        31 * prob * (1 - prob), rel=0.25
    )
