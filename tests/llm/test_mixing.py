"""Tests for domain posteriors and fitted sampling rates."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpora import edge_case_documents, prose, read_rows, table
from tillwright.llm import queries
from tillwright.llm.mixing import DomainClassifier, fit_mixture
from tillwright.llm.tokens import load_encoder, token_count

DOMAINS = ["a", "b", "c"]
POSTERIORS_SCHEMA = "doc_id bigint, n_tokens bigint, posteriors map<string, double>"


@pytest.fixture(scope="module")
def soft():
    """Return token counts and soft posteriors skewed toward the first domain."""
    rng = np.random.default_rng(0)
    return rng.integers(0, 2_000, 600), rng.dirichlet([0.6, 0.2, 0.1], 600)


def make_posteriors_df(spark, tokens, posteriors):
    probs = [dict(zip(DOMAINS, row)) for row in posteriors.tolist()]
    return table(
        spark, list(zip(range(len(probs)), tokens.tolist(), probs)), POSTERIORS_SCHEMA
    )


def collect_rates(mixture):
    return np.array([row.rate for row in mixture.rated.orderBy("doc_id").collect()])


def test_query_classifies_languages_and_meets_target_weights(spark, sample_dir):
    results = queries.domain_mixing(spark, sample_dir).collect()
    languages = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    assert sorted(row.doc_id for row in results) == sorted(languages)
    assert (
        np.mean([row.posteriors[languages[row.doc_id]] > 0.5 for row in results]) > 0.95
    )
    total = sum(row.n_tokens for row in results)
    for language, weight in queries.LANGUAGE_WEIGHTS.items():
        shares = (
            np.array([row.n_tokens * row.posteriors[language] for row in results])
            / total
        )
        assert shares @ [row.rate for row in results] == pytest.approx(weight, abs=2e-4)
        assert shares @ [row.copies for row in results] == pytest.approx(
            weight, abs=0.05
        )
    assert all(abs(row.copies - row.rate) < 1 for row in results)


def test_predicts_posteriors_for_unseen_and_mixed_domain_texts(spark):
    syllables = {"a": "ka lo mi ru ten".split(), "b": "sch zu ber ein ung".split()}
    train_rows = [
        (prose(i, 60, syllables[domain]), domain)
        for i in range(80)
        for domain in "aaab"
    ]
    train_rows += [(None, "a"), ("stray", None), ("stray", "other")]
    train_df = table(spark, train_rows, "text string, key string")
    classifier = DomainClassifier.fit(
        train_df, "key", ["a", "b"], max_rows_per_domain=40
    )
    text_a, text_b = (prose("unseen", 100, syllables[domain]) for domain in "ab")
    docs = table(spark, [(0, text_a), (1, f"{text_a} {text_b}"), (2, text_b)])
    result_df = classifier.describe(docs, load_encoder(spark))
    only_a, mixed, only_b = (
        row.posteriors["a"] for row in result_df.orderBy("doc_id").collect()
    )
    assert only_a > 0.95 and 0.1 < mixed < 0.9 and only_b < 0.05


def test_rates_meet_targets_when_some_are_clipped_to_zero(spark, soft):
    tokens, posteriors = soft
    weights = {"a": 1, "b": 2, "c": 2}
    mixture = fit_mixture(
        make_posteriors_df(spark, *soft), weights, 200_000, tolerance=1e-3
    )
    rates = collect_rates(mixture)
    assert rates.min() == 0 and rates.max() <= 4
    assert rates * tokens @ posteriors == pytest.approx(
        [40_000, 80_000, 80_000], abs=200
    )
    assert rates * tokens @ posteriors == pytest.approx(
        list(mixture.expected_tokens.values())
    )
    copies = {row.doc_id: row.copies for row in mixture.draw().collect()}
    sampled = sorted(map(tuple, mixture.sample().select("doc_id", "copy").collect()))
    assert sampled == [
        (doc_id, i) for doc_id in sorted(copies) for i in range(copies[doc_id])
    ]


def test_rare_domain_is_upsampled_to_target_weight(spark):
    skewed_df = make_posteriors_df(spark, np.array([9_400, 400, 200]), np.eye(3))
    weights = {"a": 0.47, "b": 0.38, "c": 0.15}
    assert collect_rates(fit_mixture(skewed_df, weights)) == pytest.approx(
        [0.5, 9.5, 7.5]
    )
    with pytest.warns(RuntimeWarning, match="misses its targets"):
        assert collect_rates(
            fit_mixture(skewed_df, weights, max_rate=4)
        ) == pytest.approx([0.5, 4, 4])


def test_mix_languages_upsamples_rare_languages_to_target_weights(spark):
    # Each synthetic language is generated from a distinct set of syllables.
    syllables = {
        "en": "ka lo mi",
        "de": "sch zu ber",
        "fr": "eau que oi",
        "es": "rra ci dad",
    }
    languages = ["en"] * 450 + ["de", "fr"] * 20 + ["es"] * 10
    rows = [
        (i, prose(i, 60, syllables[lang].split()), lang)
        for i, lang in enumerate(languages)
    ]
    docs = table(spark, rows, "doc_id bigint, text string, lang string")

    def count_tokens_by_language(df):
        counts_df = df.select(
            "lang", token_count("text", load_encoder(spark)).alias("tokens")
        )
        return dict(counts_df.groupBy("lang").sum("tokens").collect())

    total = sum(count_tokens_by_language(docs).values())
    mixed_counts = count_tokens_by_language(
        corpus_pipeline.mix_languages(spark, docs, "unused")
    )
    shares = {lang: tokens / total for lang, tokens in mixed_counts.items()}
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.04)


def test_infeasible_targets_converge_to_least_squares_fit(spark, soft):
    tokens, posteriors = soft
    weights = {"a": 0, "b": 1, "c": 8, "absent": 1}
    mixture = fit_mixture(
        make_posteriors_df(spark, *soft), weights, max_rate=2, tolerance=1e-2
    )
    available = tokens @ posteriors
    targets = tokens.sum() * np.array([0, 0.1, 0.8])
    optimal_rates = np.ones(len(tokens))
    for _ in range(5_000):
        residual = (targets - optimal_rates * tokens @ posteriors) / available
        optimal_rates = np.clip(optimal_rates + posteriors @ residual, 0, 2)

    def loss(rates):
        return ((rates * tokens @ posteriors - targets) ** 2 / available).sum()

    assert loss(collect_rates(mixture)) == pytest.approx(loss(optimal_rates), rel=1e-3)
    assert mixture.expected_tokens["absent"] == 0 < mixture.target_tokens["absent"]


def test_unlabeled_edge_case_rows_have_sampling_rate_of_one(odd_docs):
    docs = queries.describe_languages(
        odd_docs.withColumn("lang", lit(None).cast("string"))
    )
    results = fit_mixture(docs, queries.LANGUAGE_WEIGHTS).draw().collect()
    assert [row.rate for row in results] == pytest.approx(
        [1] * len(edge_case_documents())
    )
    assert {(row.posteriors["en"], row.copies, row.key) for row in results} == {
        (0.25, 1, "own")
    }


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    empty_df = table(spark, [], POSTERIORS_SCHEMA)
    assert not fit_mixture(empty_df, {"a": 1}).sample().collect()
    with pytest.raises(ValueError):
        fit_mixture(empty_df, {"a": 0})
