"""Tests for substring deduplication against a brute-force count of every window."""

import random

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    apply_random_edits,
    edge_case_documents,
    prose,
    table,
    brute_force_substring_dedup,
    split_into_words,
)
from tillwright.llm import queries, substring_dedup
from tillwright.llm.substring_dedup import SubstringDedup
from tillwright.llm.words import word_hashes
from tillwright.session import register_pickle_by_value

register_pickle_by_value(__name__)


def assert_matches_brute_force(actual, input_rows, window):
    remaining_words = [
        (row.doc_id, row.n_words, split_into_words(row.text)) for row in actual
    ]
    assert_same_rows(remaining_words, brute_force_substring_dedup(input_rows, window))
    for row in actual:
        assert row.n_removed == row.n_words - len(split_into_words(row.text))
        assert row.n_removed == sum(span["length"] for span in row.removed)


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.substring_dedup(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.SUBSTRING_DEDUP_SQL)


def test_handles_edge_case_rows_and_passages_near_window_length(spark, as_if_large):
    texts = [
        f"{prose((size, variant).__repr__(), 20 * variant)} x{variant} {prose(size, size)} y{variant}\n"
        for size in (33, 34, 35, 36, 52, 53, 200)
        for variant in (0, 1, 2)
    ]
    texts += [apply_random_edits(prose("near", 300), seed, 3) for seed in range(20)]
    texts += [
        "la " * 35,
        "di " * 36,
        "do re mi " * 50,
        f"{prose(1, 40)} again {prose(1, 40)}",
    ]
    rows = edge_case_documents() + list(enumerate(texts, 100))
    result_df = SubstringDedup().remove_repeats(table(spark, rows, clashing=True))
    actual = result_df.collect()
    assert_matches_brute_force(actual, rows, 35)
    assert {(row["spans"], row["a.b"]) for row in actual} == {("own", "own")}
    assert " x0 y0\n" in [row.text for row in actual]


@pytest.mark.parametrize("window, k", [(9, 5), (9, 9), (12, None)])
def test_highly_branched_graph_matches_brute_force(spark, window, k):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("aaab", k=rng.randint(0, 40))))
        for doc_id in range(40)
    ]
    actual = SubstringDedup(window, k).remove_repeats(table(spark, rows)).collect()
    assert 0 < sum(row.n_removed for row in actual) < sum(row.n_words for row in actual)
    assert_matches_brute_force(actual, rows, window)


def test_edge_hash_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    def hash_ignoring_case(text, starts, ends):
        return word_hashes(text.lower(), starts, ends)

    monkeypatch.setattr(substring_dedup, "word_hashes", hash_ignoring_case)
    text = prose("collide", 90)
    result_df = SubstringDedup().remove_repeats(
        table(spark, [(1, text), (2, text), (3, text.upper())])
    )
    assert_same_rows(
        result_df.select("doc_id", "n_removed"), [(1, 90), (2, 90), (3, 0)]
    )


def test_windows_do_not_cross_document_boundaries(spark):
    halves = [prose("first", 30), prose("second", 30)]
    rows = list(enumerate([*halves, " ".join(halves), *halves, None, *halves]))
    actual = SubstringDedup().remove_repeats(table(spark, rows)).collect()
    assert_matches_brute_force(actual, rows, 35)
    assert not any(row.n_removed for row in actual)


def test_empty_input_returns_no_rows(no_docs):
    assert not SubstringDedup().remove_repeats(no_docs).collect()


def test_rejects_k_too_small_for_edges_to_overlap():
    with pytest.raises(ValueError):
        SubstringDedup(window=35, k=17)
