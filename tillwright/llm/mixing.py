"""Corpus resampling to match target domain weights, using soft domain assignments.

A classifier fitted on a labelled table gives each document a posterior over the domains. Projected
gradient descent then fits a nonnegative sampling rate per document, so that each domain's expected
token count, the sum of ``rate * n_tokens * posterior``, matches its target in the least-squares
sense.

A document's gradient is the dot product of its posterior and the per-domain residuals, so each step
is one Spark aggregation that returns only a few numbers to the driver. Rates are recomputed from
the posterior and the step history rather than stored between steps, so a failed task loses no state.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    explode,
    floor,
    from_json,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    try_element_at,
    zeroifnull,
)

from tillwright.llm.batches import matrix, per_document_udf
from tillwright.llm.learning import SoftmaxClassifier
from tillwright.llm.rows import hash_uniform, to_utf8, workspace
from tillwright.llm.tokens import token_count
from tillwright.scaling.ranking import top_k_per_group

_FEATURE_BITS = 11


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on the hashed byte trigrams of the whole text."""

    domains: tuple[str, ...]
    model: SoftmaxClassifier

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        label_col: str,
        domains: Sequence[str],
        max_rows_per_domain: int = 500,
    ) -> "DomainClassifier":
        """Fit a classifier for ``domains`` on a bounded random sample of ``text`` and ``label_col``.

        Rows whose label is null or not in ``domains`` are ignored. Sampling is stratified by domain
        so that rare domains are learned as well as common ones. With no training rows, posteriors
        are uniform.
        """
        domain_position = array_position(
            lit(list(domains)), col(label_col).cast("string")
        )
        examples = labelled_docs.select(
            (domain_position - 1).alias("domain"), to_utf8("text").alias("text")
        )
        examples = examples.where(col("domain") >= 0).withColumn(
            "ticket", hash_uniform(0, "text")
        )
        domain_counts = dict(examples.groupBy("domain").count().collect())
        fractions = [
            2 * max_rows_per_domain / domain_counts.get(i, 1)
            for i in range(len(domains))
        ]
        candidates = examples.where(
            col("ticket") < lit(fractions)[col("domain")]
        ).distinct()
        sampled = top_k_per_group(
            candidates, ["domain"], ["ticket"], max_rows_per_domain
        )
        features = per_document_udf(_trigram_features, "array<float>")("text").alias(
            "features"
        )
        train_table = sampled.select("domain", "ticket", features).toArrow()
        train_table = train_table.sort_by(
            [("domain", "ascending"), ("ticket", "ascending")]
        )
        targets = np.eye(len(domains), dtype=np.float32)[
            train_table["domain"].to_numpy()
        ]
        model = SoftmaxClassifier.fit(
            matrix(train_table["features"], 2**_FEATURE_BITS), targets
        )
        return cls(tuple(domains), model)

    def describe(self, docs: DataFrame, encoder: Broadcast) -> DataFrame:
        """Add the columns ``n_tokens`` and ``posteriors``, a map from domain to probability.

        Null text is treated as empty. Existing columns with these names are replaced.
        """
        posteriors = per_document_udf(
            partial(_predict_posteriors, self.model), "array<double>"
        )(to_utf8("text"))
        return docs.withColumns(
            {
                "n_tokens": token_count("text", encoder),
                "posteriors": map_from_arrays(lit(list(self.domains)), posteriors),
            }
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts per domain."""

    rated: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]
    steps: int

    def draw(self, seed: int = 0) -> DataFrame:
        """Add ``copies`` by stochastically rounding each row's rate, keyed on its ``doc_id``."""
        random_offset = hash_uniform(seed, "doc_id", "n_tokens")
        return self.rated.withColumn(
            "copies", floor(col("rate") + random_offset).cast("int")
        )

    def sample(self, seed: int = 0) -> DataFrame:
        """Return the resampled corpus, with one row per copy and a zero-based ``copy`` index."""
        sampled = self.draw(seed).where(col("copies") > 0)
        return sampled.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))


def fit_mixture(
    scored_docs: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> Mixture:
    """Fit a nonnegative sampling ``rate`` for each row from :meth:`DomainClassifier.describe`.

    ``total_tokens`` defaults to the corpus token count and is allocated in proportion to
    ``weights``. Each domain's squared error is divided by its token count in the corpus, which
    makes a unit step size stable; momentum speeds up convergence (Beck and Teboulle, 2009). The fit
    stops when no domain total misses its target, or still changes, by more than ``tolerance`` times
    the token budget. Infeasible targets, such as one for an absent domain, get the closest fit.
    Rates are unbounded unless capped by ``max_rate``, which can also make a rare domain's target
    infeasible. A ``RuntimeWarning`` is issued if the fit misses its targets.

    Identical texts get identical rates, and duplicate rows each count. Rows without tokens do not
    affect the fit. Other columns pass through, but an existing ``rate`` column is replaced. Empty
    input produces empty output.
    """
    if min(weights.values(), default=0) < 0 or sum(weights.values()) <= 0:
        raise ValueError("weights must be nonnegative and not all zero")
    with workspace(scored_docs.sparkSession, "described") as materialize:
        materialized = materialize(scored_docs)
    posteriors = [
        zeroifnull(try_element_at("posteriors", lit(domain))) for domain in weights
    ]

    def compute_expected_tokens(rate: Column) -> np.ndarray:
        weighted = materialized.select(
            (rate * col("n_tokens")).alias("tokens"), "posteriors"
        )
        sums = [
            zeroifnull(F.sum(col("tokens") * posterior)) for posterior in posteriors
        ]
        return np.array(weighted.agg(*sums).first(), float)

    corpus_tokens = compute_expected_tokens(lit(1.0))
    budget = corpus_tokens.sum() if total_tokens is None else total_tokens
    targets = budget * np.array(list(weights.values())) / sum(weights.values())
    initial_rate = min(budget / max(corpus_tokens.sum(), 1), max_rate)
    totals = prev_totals = initial_rate * corpus_tokens
    steps: list[tuple[float, np.ndarray]] = []
    while (
        len(steps) < max_steps and np.abs(targets - totals).max() > tolerance * budget
    ):
        momentum = max(len(steps) - 1, 0) / (len(steps) + 2)
        lookahead = totals + momentum * (totals - prev_totals)
        steps.append((momentum, (targets - lookahead) / np.maximum(corpus_tokens, 1)))
        prev_totals = totals
        totals = compute_expected_tokens(
            _rate(posteriors, initial_rate, steps, max_rate)
        )
        if np.abs(totals - prev_totals).max() <= tolerance * budget / len(steps):
            break
    if np.abs(targets - totals).max() > tolerance * budget:
        warnings.warn(
            f"the mix misses its targets after {len(steps)} steps: {list(weights)} get"
            f" {totals.round().tolist()} tokens instead of {targets.round().tolist()}",
            RuntimeWarning,
            stacklevel=2,
        )
    return Mixture(
        materialized.withColumn(
            "rate", _rate(posteriors, initial_rate, steps, max_rate)
        ),
        dict(zip(weights, targets.tolist())),
        dict(zip(weights, totals.tolist())),
        len(steps),
    )


def _rate(
    posteriors: Sequence[Column],
    initial_rate: float,
    steps: Sequence[tuple[float, np.ndarray]],
    max_rate: float,
) -> Column:
    """Compute a document's rate by replaying the (momentum, relative domain residuals) steps."""

    def apply_step(rates: Column, step: Column) -> Column:
        lookahead = rates[0] + step[0] * (rates[0] - rates[1])
        updated = sum(
            (posterior * step[i] for i, posterior in enumerate(posteriors, 1)),
            lookahead,
        )
        return array(greatest(lit(0.0), least(lit(float(max_rate)), updated)), rates[0])

    # Round off floating-point differences caused by summation order, so that runs are reproducible.
    rounded_steps = [
        np.round([momentum, *residuals], 9).tolist() for momentum, residuals in steps
    ]
    history = from_json(lit(str(rounded_steps)), "array<array<double>>")
    return aggregate(history, lit([round(float(initial_rate), 9)] * 2), apply_step)[0]


def _predict_posteriors(model: SoftmaxClassifier, text: bytes) -> np.ndarray:
    probabilities = model.probabilities(_trigram_features(text)).astype(np.float64)
    return probabilities / probabilities.sum()


def _trigram_features(text: bytes) -> np.ndarray:
    """Return the square roots of the hashed trigram frequencies, a vector with unit L2 norm."""
    byte_values = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    buckets = trigrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    counts = np.bincount(buckets, minlength=2**_FEATURE_BITS).astype(np.float32)
    return np.sqrt(counts / max(len(trigrams), 1))
