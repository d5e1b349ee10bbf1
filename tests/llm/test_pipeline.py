"""End-to-end tests for the pipeline from raw documents to packed sequences."""

from collections import Counter

import pyarrow as pa

import corpus_pipeline
from tests.llm.corpora import (
    brute_force_near_duplicates,
    edge_case_documents,
    read_rows,
    split_into_words,
    write_table,
)

DOCUMENTS_SCHEMA = dict(
    doc_id=pa.int64(), text=pa.string(), lang=pa.string(), rate=pa.string()
)
LABELS_SCHEMA = dict(doc_id=pa.int64(), quality=pa.int32())


def run_and_capture_stage_inputs(spark, data_dir, monkeypatch):
    """Run the pipeline and return each stage's input rows, followed by the final output rows."""
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs_df, sf_dir):
            stage_inputs.append(docs_df.collect())
            return stage(spark, docs_df, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, data_dir).collect()
    for before, after in zip(stage_inputs, stage_inputs[1:]):
        assert set(after) <= set(before)
    return *stage_inputs, packed


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_applies_every_stage_to_sample_data(spark, sample_dir, monkeypatch):
    _, filtered, exact_deduped, near_deduped, mixed, packed = (
        run_and_capture_stage_inputs(spark, sample_dir, monkeypatch)
    )
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    filtered_ids = ids(filtered)
    assert sum(filtered_ids[doc_id] == label for doc_id, label in labels) >= 0.98 * len(
        labels
    )
    first_row_by_words = {
        tuple(split_into_words(row.text)): row for row in sorted(filtered, reverse=True)
    }
    assert ids(exact_deduped) == ids(first_row_by_words.values())
    cluster_assignments = brute_force_near_duplicates(
        [row[:2] for row in exact_deduped]
    )
    assert ids(near_deduped) == Counter({row[1] for row in cluster_assignments})

    def english_share(rows):
        return sum(row.n_chars for row in rows if row.lang == "en") / sum(
            r.n_chars for r in rows
        )

    assert english_share(mixed) < english_share(near_deduped) - 0.03
    assert ids(row for row in packed if row.piece == 0) == ids(mixed)


def test_pipeline_handles_edge_case_rows(spark, tmp_path, monkeypatch):
    rows = [(*row, None, "own") for row in edge_case_documents()]
    write_table(tmp_path, "documents", rows, **DOCUMENTS_SCHEMA)
    write_table(tmp_path, "labels", [(5, 1), (None, 0), (7, None)], **LABELS_SCHEMA)
    *_, mixed, packed = run_and_capture_stage_inputs(spark, str(tmp_path), monkeypatch)
    assert ids(mixed) == Counter([1, -6, None, 7, 7, 9, 10, 11, 13, 2**62])
    assert ids(row for row in packed if row.piece == 0) == ids(mixed)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_table(tmp_path, "documents", [], **DOCUMENTS_SCHEMA)
    write_table(tmp_path, "labels", [], **LABELS_SCHEMA)
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
