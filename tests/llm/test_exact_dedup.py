"""Tests for exact deduplication with the digest index."""

from pathlib import Path

from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpora import table
from tillwright.llm import queries
from tillwright.llm.exact_dedup import DigestIndex, filter_new_entries

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.exact_dedup(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, queries.EXACT_DEDUP_SQL)


def test_returns_one_decision_per_edge_case_row(spark, odd_docs, output_dir):
    decisions_df = (
        DigestIndex(spark, output_dir).deduplicate(odd_docs).select(DECISION_COLUMNS)
    )
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (7, 7, 8, 9, 10, 13, 2**62)]
    pairs = [(keep_id + i, keep_id, 2, not i) for keep_id in (1, 3, 11) for i in (0, 1)]
    null_id_rows = [(None, None, 2, True), (None, None, 2, False)]
    duplicates = [
        (-6, -6, 4, True),
        (5, -6, 4, False),
        (5, -6, 4, False),
        (None, -6, 4, False),
    ]
    assert_same_rows(decisions_df, singletons + pairs + null_id_rows + duplicates)


def test_dropping_duplicates_preserves_all_columns(spark, odd_docs, output_dir):
    deduped_df = DigestIndex(spark, output_dir).drop_copies(odd_docs.union(odd_docs))
    assert deduped_df.columns == odd_docs.columns
    ids = [1, 3, -6, None, 7, 7, 8, 9, 10, 11, 13, 2**62]
    assert_same_rows(
        deduped_df.select("doc_id", "key"), [(doc_id, "own") for doc_id in ids]
    )


def test_incremental_dedup_uses_persisted_index_and_is_idempotent(
    spark, no_docs, tmp_path
):
    path = str(tmp_path / "team's index")
    assert DigestIndex(spark, path, buckets=3).deduplicate(no_docs).isEmpty()
    DigestIndex(spark, path).deduplicate(table(spark, [(10, "old"), (11, "older")]))

    index = DigestIndex(spark.newSession(), path, buckets=99)
    assert index.buckets == 3
    index = DigestIndex(spark, path)
    batch_df = table(spark, [(1, "old"), (2, "new"), (3, "new")])
    expected = [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    for _ in range(2):
        assert_same_rows(index.deduplicate(batch_df).select(DECISION_COLUMNS), expected)
        assert spark.read.parquet(path).count() == 3

    compacted_index = index.compact_into(str(tmp_path / "compact"), buckets=1)
    assert len(list(Path(tmp_path / "compact").glob("*.parquet"))) == 1
    assert_same_rows(
        compacted_index.deduplicate(batch_df).select(DECISION_COLUMNS), expected
    )
    assert not [
        entry for entry in spark.catalog.listTables() if "digest_index" in entry.name
    ]


def test_anti_join_does_not_shuffle_or_sort_index(spark, output_dir, plan_of):
    index = DigestIndex(spark, output_dir)
    index.deduplicate(spark.range(50).selectExpr("id AS doc_id", "string(id) AS text"))
    with index.as_table() as table_name:
        batch_df = spark.range(5).selectExpr("binary(string(id)) AS digest")
        plan = plan_of(filter_new_entries(batch_df, spark.table(table_name)))
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == plan.count("Sort [") == 1
