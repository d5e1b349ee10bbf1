"""Tests for the byte-level classifier and quality scoring. The junk texts are synthetic."""

import zlib

import numpy as np
import pytest

from tests.llm.corpora import edge_case_documents, prose, read_rows, table
from tillwright.llm import queries, quality
from tillwright.llm.byte_network import CHUNK_BYTES, ByteNetwork
from tillwright.llm.quality import (
    drop_low_quality,
    score_quality,
    train_quality_network,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed, words):
    return prose(seed, words).replace(" ", "### ")


@pytest.fixture(scope="module")
def network():
    positives, negatives = (
        [make_text(seed, 60).encode() for seed in range(30)]
        for make_text in (prose, junk)
    )
    return ByteNetwork.fit(positives, negatives, steps=100)


@pytest.fixture
def training_texts(monkeypatch):
    """Patch ByteNetwork.fit to return its positive and negative examples instead of training."""
    monkeypatch.setattr(
        quality.ByteNetwork, "fit", lambda positives, negatives: (positives, negatives)
    )


def test_classifier_query_is_accurate_on_held_out_labels(spark, sample_dir):
    predictions = {
        row.doc_id: row
        for row in queries.quality_classifier(spark, sample_dir).collect()
    }
    assert len(predictions) == len(read_rows(sample_dir, "documents", "doc_id"))
    for row in predictions.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    for target, min_recall in ((1, 0.98), (0, 0.9)):
        held_out = [
            predictions[doc_id]
            for doc_id, label in labels
            if label == target and predictions[doc_id].held_out
        ]
        assert np.mean([row.predicted == target for row in held_out]) >= min_recall


def test_training_excludes_held_out_documents(spark, sample_dir, training_texts):
    texts = dict(read_rows(sample_dir, "documents", "doc_id", "text"))
    labeled_ids = [doc_id for doc_id, in read_rows(sample_dir, "labels", "doc_id")]
    expected = [
        texts[doc_id].encode()
        for doc_id in labeled_ids
        if zlib.crc32(str(doc_id).encode()) % 3 != 1
    ]
    positives, negatives = queries.quality_network(spark, sample_dir)
    assert sorted(positives + negatives) == sorted(expected)


def test_training_sample_respects_size_limits(spark, training_texts):
    rows = [(doc_id, "x" * (100 if doc_id % 2 else 10)) for doc_id in range(200)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(300)] + [
        (None, 1),
        (1, None),
        (2, 0),
    ]
    positives, negatives = train_quality_network(
        table(spark, rows), table(spark, labels, LABELS_SCHEMA), 20, 550
    )
    assert (len(positives), len(negatives)) == (5, 20)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [weights.shape for weights in ByteNetwork.fit([], [], filters=4)]
    model = ByteNetwork(*(rng.normal(0, 0.3, shape) for shape in shapes))
    texts = [rng.permutation(256)[: CHUNK_BYTES - 2].astype(np.uint8) for _ in range(2)]
    symbols = np.array([[[256, *text.tolist(), 256]] for text in texts])

    def loss(classifier):
        positive_score, negative_score = (
            classifier.score(text.tobytes()) for text in texts
        )
        return -(np.log(positive_score) + np.log(1 - negative_score)) / 2

    for name, gradient in (
        model.gradients(symbols, np.array([1.0, 0.0]))._asdict().items()
    ):
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = model._replace(**{name: getattr(model, name) + step})
        assert loss(perturbed) - loss(model) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_score_uses_entire_text(network):
    assert network.score(f"{prose(0, 1_000)} {junk(1, 20_000)}".encode()) < 0.5
    assert network.score(f"{junk(0, 1_000)} {prose(1, 20_000)}".encode()) > 0.5


def test_scores_edge_case_rows_and_drops_low_quality(spark, odd_docs, network):
    actual = score_quality(odd_docs, network).collect()
    expected = [
        network.score((text or "").encode()) for _, text in edge_case_documents()
    ]
    assert [row.score for row in actual] == pytest.approx(expected)
    docs_df = table(spark, [(1, prose(99, 50)), (2, junk(99, 50))], clashing=True)
    assert (
        drop_low_quality(docs_df, network).collect()
        == docs_df.where("doc_id = 1").collect()
    )


def test_accepts_all_documents_without_training_labels(spark, odd_docs, no_docs):
    untrained = train_quality_network(odd_docs, table(spark, [], LABELS_SCHEMA))
    assert {row[-1] for row in score_quality(odd_docs, untrained).collect()} == {1}
    assert (
        untrained.score(b"") == 0.5 and not score_quality(no_docs, untrained).collect()
    )
