"""License notice detection with a trained paragraph classifier, using only Spark built-ins.

A multinomial logistic regression on word unigrams and bigrams assigns each paragraph a license
family or ``unknown``. The weights fit in a small table, so scoring is a broadcast join and a sum,
and only in-vocabulary n-grams are shuffled. A prediction is confirmed only if the paragraph also
contains most of one of that family's templates.

A notice may wrap across lines, so overlapping runs of adjacent paragraphs are scored as well, up
to the length needed to cover the longest template from any starting position.

``unknown`` is a separate class, trained on hard negatives and background text from the corpus.
Probabilities are calibrated on held-out examples with a temperature and an offset for that class.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exists,
    exp,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillwright.llm.license_notices import HARD_NEGATIVES, TEMPLATES, UNKNOWN
from tillwright.llm.rows import bounded_sample, null_to_empty, row_key, hash_uniform
from tillwright.llm.stop_words import ENGLISH, STOP_WORDS
from tillwright.storage.scratch import materialize

LINE_END = r"\R"
_RUN_COLUMNS = ("position", "paragraph", "last_paragraph")
_VARIANTS = 20
_HELD_OUT_VARIANTS = 4
_WORD_DROPOUT_RATE = 0.1
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseScanner:
    """A fitted license classifier. ``grams`` holds each n-gram's weights and template shares."""

    families: Sequence[str]
    intercepts: Sequence[float]
    grams: DataFrame
    longest_template_words: int
    temperature: float = 1.0
    unknown_offset: float = 0.0

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        hard_negatives: Sequence[str] = HARD_NEGATIVES,
        background_rows: int = 1_000,
    ) -> "LicenseScanner":
        """Train on templates augmented with word dropout, with and without surrounding text.

        Background text is one paragraph per document from a random sample of at most
        ``background_rows`` documents, excluding paragraphs that contain most of a template.
        ``docs`` may be empty.
        """
        spark = docs.sparkSession
        families = [UNKNOWN, *templates]
        seed_texts = _create_literal_df(
            spark,
            [
                {"label": families.index(family), "seed": text}
                for family, texts in {**templates, UNKNOWN: hard_negatives}.items()
                for text in texts
            ],
            "label int, seed string",
        )
        shares = _compute_template_shares(seed_texts)
        max_words = (
            seed_texts.where("label > 0")
            .agg(F.max(F.size(_tokenize("seed"))))
            .first()[0]
        )
        untrained = cls(
            families,
            [0.0] * len(families),
            _build_ngram_table(spark, shares, {}),
            max_words,
        )
        background = materialize(untrained._prose(docs, background_rows), "prose")
        examples = materialize(
            _build_training_examples(seed_texts, hard_negatives, background), "examples"
        )
        intercepts, weights = _fit_logistic_regression(
            examples.where("NOT held_out"), sorted(shares)
        )
        fitted = cls(
            families, intercepts, _build_ngram_table(spark, shares, weights), max_words
        )
        return fitted._calibrated(examples.where("held_out"))

    def scan(
        self,
        docs: DataFrame,
        min_probability: float = 0.5,
        min_template_share: float = 0.6,
        separator: str = LINE_END,
    ) -> DataFrame:
        """Detect the license notices in each document.

        Returns ``doc_id``, ``license``, ``probability``, ``licenses`` and ``notices``.

        ``notices`` lists every paragraph with a predicted family: its index, the family, the
        probability, the share of the closest template it contains, and whether it is *confirmed*
        (both values meet their thresholds). ``licenses`` lists the confirmed families. ``license``
        is the most probable one, with ties broken by name, or ``unknown`` with a null probability
        if there are none.

        A confirmed notice that spans several paragraphs is listed once, from ``paragraph`` to
        ``last_paragraph``, in place of its fragments.

        Paragraphs are split on the regular expression ``separator``. Null and empty texts have no
        notices. Every input row produces an output row, including duplicates and rows with a null
        or non-unique id. Other columns are not read, and empty input produces empty output.
        """
        runs = _build_paragraph_runs(docs, separator, self.longest_template_words)
        # Always keep the first paragraph so that input rows can be counted without a second scan.
        scored = self._score(runs, ["key", *_RUN_COLUMNS], col("last_paragraph") == 0)
        with_probabilities = scored.withColumn("chances", self._probabilities())
        probability = array_max("chances")
        label = (array_position("chances", probability) - 1).cast("int")
        label_shares = F.filter("shares", lambda entry: entry["label"] == col("label"))
        share = _max_template_share(col("shares"))
        predictions = with_probabilities.withColumns(
            {"label": label, "probability": probability}
        )
        predictions = predictions.withColumn("shares", label_shares)
        predictions = predictions.withColumn(
            "template_share", when(col("label") > 0, share)
        )
        is_confirmed = (col("probability") >= min_probability) & (
            col("template_share") >= min_template_share
        )
        is_single_paragraph = col("paragraph") == col("last_paragraph")
        predictions = predictions.withColumn("confirmed", is_confirmed).withColumn(
            "listed", (col("label") > 0) & (is_single_paragraph | col("confirmed"))
        )
        predictions = _deduplicate_notices(predictions, self.longest_template_words)
        notice = struct(
            "paragraph",
            lit(list(self.families))[col("label")].alias("family"),
            "probability",
            "template_share",
            "confirmed",
            "last_paragraph",
        )
        notices_by_key = predictions.groupBy("key").agg(
            F.sum("marks").alias("rows"),
            sort_array(collect_list(when(col("listed"), notice))).alias("notices"),
        )
        return _summarise(_replicate_rows(notices_by_key, "rows"))

    def _score(
        self, paragraphs: DataFrame, key_cols: list[str], always_keep: Column
    ) -> DataFrame:
        """Compute ``logits`` and template ``shares`` from each paragraph's distinct n-grams.

        A paragraph with no in-vocabulary n-grams scores only the intercepts, so it is unknown and
        is dropped unless ``always_keep`` is true. ``marks`` counts the input rows per key for
        which ``always_keep`` is true.
        """
        ngrams = _extract_ngrams(
            paragraphs.withColumn("always", always_keep), [*key_cols, "always"]
        )
        indexed = ngrams.join(
            broadcast(self.grams.select("gram", "number")), "gram", "left"
        )
        is_row_marker = col("always") & col("is_first")
        matched = (
            indexed.where(isnotnull("number") | is_row_marker)
            .groupBy(*key_cols, "number")
            .agg(count_if(is_row_marker).alias("marks"))
        )
        weighted = matched.join(broadcast(self.grams.drop("gram")), "number", "left")
        # Weights are integers scaled by 1e6, so the result does not depend on summation order.
        logits = [
            intercept + zeroifnull(F.sum(get("weights", label))) / 1e6
            for label, intercept in enumerate(self.intercepts)
        ]
        return weighted.groupBy(*key_cols).agg(
            F.sum("marks").alias("marks"),
            array(*logits).alias("logits"),
            flatten(collect_list("shares")).alias("shares"),
        )

    def _probabilities(self) -> Column:
        return _softmax(lit(self.temperature), lit(self.unknown_offset))

    def _prose(self, docs: DataFrame, max_rows: int) -> DataFrame:
        lines = split(null_to_empty("text"), LINE_END)
        sampled_line = get(lines, pmod(F.hash("text"), F.size(lines))).alias("text")
        sampled = bounded_sample(
            docs.select("doc_id", "text"), ["doc_id"], max_rows
        ).select(sampled_line)
        tokenized = sampled.select(
            col("text").alias("prose"), _tokenize("text").alias("words")
        )
        scored = self._score(tokenized, ["prose"], lit(True))
        return scored.where(_max_template_share(col("shares")) < 0.5).select("prose")

    def _calibrated(self, held_out: DataFrame) -> "LicenseScanner":
        """Return a copy with the temperature and offset that minimize held-out log loss."""
        param_grid = [
            struct(lit(temperature).alias("temperature"), lit(offset).alias("offset"))
            for temperature, offset in product(_TEMPERATURES, _UNKNOWN_OFFSETS)
        ]
        scored = self._score(held_out, ["example", "label"], lit(True))
        trials = scored.select("label", "logits", inline(array(*param_grid)))
        likelihood = _softmax(col("temperature"), col("offset"))[col("label")]
        losses = trials.groupBy("temperature", "offset").agg(
            avg(-log(likelihood)).alias("loss")
        )
        best = losses.orderBy(F.round("loss", 9), "temperature", "offset").first()
        return replace(self, temperature=best.temperature, unknown_offset=best.offset)


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so no Python worker is needed."""
    parsed = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def _tokenize(text: Column | str) -> Column:
    """Split text into lowercase words, normalizing "licence" to "license" and dropping numbers."""
    normalized = F.replace(lower(text), lit("licence"), lit("license"))
    return regexp_extract_all(normalized, lit(r"cc0|\p{L}+"), 0)


def _build_paragraph_runs(docs: DataFrame, separator: str, max_words: int) -> DataFrame:
    """Return ``words`` for each paragraph and each paragraph run that ``max_words`` words can span.

    Paragraphs without words are dropped, except the first; ``position`` indexes those that remain.
    Single paragraphs are never truncated. In a run, the first and last paragraphs are truncated to
    ``max_words`` words, which is more than a passage of that length can have on one side of a break.
    """

    def tokenize_paragraph(text: Column, index: Column) -> Column:
        return struct(index.alias("number"), _tokenize(text).alias("words"))

    def get_longest_run(_: Column, position: Column) -> Column:
        def extend_run(acc: Column, size: Column) -> Column:
            return when(
                acc[1] < max_words - 1, array(acc[0] + 1, acc[1] + size)
            ).otherwise(acc)

        run_length = aggregate(
            F.slice("sizes", position + 2, max_words), lit([1, 0]), extend_run
        )[0]
        return F.slice("paragraphs", position + 1, run_length)

    all_paragraphs = transform(
        split(null_to_empty("text"), separator), tokenize_paragraph
    )
    paragraphs = F.filter(
        all_paragraphs, lambda p: (p["number"] == 0) | (F.size(p["words"]) > 0)
    )
    tokenized = docs.select(row_key(), paragraphs.alias("paragraphs"))
    tokenized = tokenized.withColumn(
        "sizes", transform("paragraphs", lambda p: F.size(p["words"]))
    )
    longest_runs = posexplode(transform("paragraphs", get_longest_run)).alias(
        "position", "run"
    )
    runs = tokenized.select("key", longest_runs)
    runs = runs.withColumn("more", explode(sequence(lit(0), F.size("run") - 1)))
    first = col("run")[0]
    last = col("run")[col("more")]
    tail = F.slice(
        first["words"],
        greatest(F.size(first["words"]) - max_words, lit(0)) + 1,
        max_words,
    )
    heads = transform(
        F.slice("run", 2, col("more")), lambda p: F.slice(p["words"], 1, max_words)
    )
    words = when(col("more") == 0, first["words"]).otherwise(
        concat(tail, flatten(heads))
    )
    runs = runs.select("key", "position", first["number"], last["number"], words)
    return runs.toDF("key", *_RUN_COLUMNS, "words")


def _deduplicate_notices(predictions: DataFrame, max_words: int) -> DataFrame:
    """Clear ``listed`` for all but the best run of each notice, then for that run's fragments.

    A fragment may be classified as another family: half of an LGPL notice looks like the GPL.
    Unlike a separate notice, a fragment gets most of its template share from the run's n-grams.
    """
    first = col("paragraph")
    last = col("last_paragraph")
    share = col("template_share")
    current = struct(
        "label",
        first.alias("first"),
        last.alias("last"),
        array(share, first - last, -first).alias("fit"),
        array(share, last - first).alias("extent"),
        col("shares.number").alias("grams"),
    )

    def is_better_run(other: Column) -> Column:
        return (
            (last > first)
            & (other["label"] == current["label"])
            & (other["fit"] > current["fit"])
        )

    def is_fragment_of(other: Column) -> Column:
        residual_shares = F.filter(
            "shares", lambda entry: ~array_contains(other["grams"], entry["number"])
        )
        return (other["extent"] > current["extent"]) & (
            2 * _max_template_share(residual_shares) < share
        )

    window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rangeBetween(-max_words, max_words)
    )
    candidates = collect_list(when(col("listed") & col("confirmed"), current)).over(
        window
    )
    overlapping = F.filter(
        "rivals", lambda other: (other["first"] <= last) & (first <= other["last"])
    )
    for should_suppress in (is_better_run, is_fragment_of):
        predictions = predictions.withColumn("rivals", candidates)
        predictions = predictions.withColumn(
            "listed", col("listed") & ~exists(overlapping, should_suppress)
        )
    return predictions


def _extract_ngrams(paragraphs: DataFrame, keep_cols: list[str]) -> DataFrame:
    """Return one row per word unigram and bigram, with at least one row per paragraph."""
    pairs = arrays_zip("words", F.slice("words", 2, F.size("words")).alias("next"))
    exploded = paragraphs.select(
        *keep_cols, posexplode_outer(pairs).alias("place", "pair")
    )
    unigram_and_bigram = array(
        "pair.words", concat("pair.words", lit(" "), "pair.next")
    )
    ngrams = exploded.select(
        *keep_cols, "place", posexplode(unigram_and_bigram).alias("extra_words", "gram")
    )
    is_first = zeroifnull("place") + col("extra_words") == 0
    return ngrams.select(*keep_cols, "gram", is_first.alias("is_first"))


def _compute_template_shares(seed_texts: DataFrame) -> dict[str, list[dict]]:
    """Map each vocabulary n-gram to its share of every template that contains it.

    N-grams are weighted by inverse family frequency, so "licensed under" cannot confirm a notice.
    N-grams made up only of stop words are dropped: they carry no signal and would cause every
    paragraph to be shuffled.
    """
    rows = (
        _extract_ngrams(
            seed_texts.withColumn("words", _tokenize("seed")), ["label", "seed"]
        )
        .dropna()
        .collect()
    )
    ngrams_by_template: dict[tuple[int, str], set[str]] = {}
    labels_by_ngram: dict[str, set[int]] = {}
    for row in rows:
        if row.gram not in STOP_WORDS and not ENGLISH.issuperset(row.gram.split()):
            ngrams_by_template.setdefault((row.label, row.seed), set()).add(row.gram)
            labels_by_ngram.setdefault(row.gram, set()).add(row.label)
    shares: dict[str, list[dict]] = {ngram: [] for ngram in labels_by_ngram}
    for template_id, ((label, _), ngrams) in enumerate(
        sorted(ngrams_by_template.items())
    ):
        total_weight = math.fsum(1 / len(labels_by_ngram[ngram]) for ngram in ngrams)
        for ngram in ngrams if label else ():
            share = round(1e6 / len(labels_by_ngram[ngram]) / total_weight)
            shares[ngram].append(
                {"label": label, "template": template_id, "share": share}
            )
    return shares


def _build_ngram_table(
    spark: SparkSession,
    shares: Mapping[str, list[dict]],
    weights: Mapping[str, list[int]],
) -> DataFrame:
    rows = [
        {
            "gram": ngram,
            "number": ngram_id,
            "weights": weights.get(ngram),
            "shares": [{**entry, "number": ngram_id} for entry in shares[ngram]],
        }
        for ngram_id, ngram in enumerate(sorted(shares))
    ]
    schema = (
        "gram string, number int, weights array<int>,"
        " shares array<struct<label int, template int, share int, number int>>"
    )
    return materialize(_create_literal_df(spark, rows, schema), "grams")


def _max_template_share(shares: Column) -> Column:
    """Sum the n-gram shares per template and return the maximum."""

    def sum_shares(template_id: Column) -> Column:
        entries = F.filter(shares, lambda entry: entry["template"] == template_id)
        return aggregate(entries["share"], lit(0), lambda acc, share: acc + share)

    max_share = array_max(transform(array_distinct(shares["template"]), sum_shares))
    return F.round(zeroifnull(max_share) / 1e6, 4)


def _build_training_examples(
    seed_texts: DataFrame, hard_negatives: Sequence[str], background: DataFrame
) -> DataFrame:
    """Build labelled paragraphs from background text and augmented seed texts.

    Augmentation applies word dropout and randomly adds surrounding text.
    """
    variants = seed_texts.withColumn(
        "variant", explode(sequence(lit(1), lit(_VARIANTS)))
    )
    retained_words = F.filter(
        split("seed", " "),
        lambda _, index: hash_uniform(0, "seed", "variant", index)
        >= _WORD_DROPOUT_RATE,
    )
    contexts = background.agg(sort_array(collect_list("prose"))).scalar()

    def sample_text_or_null(texts: Column, seed: int) -> Column:
        return get(
            texts,
            (3 * hash_uniform(seed, "seed", "variant") * F.size(texts)).cast("int"),
        )

    text = concat_ws(
        ". ",
        sample_text_or_null(lit(list(hard_negatives)).cast("array<string>"), 1),
        array_join(retained_words, " "),
        sample_text_or_null(contexts, 2),
    )
    augmented_examples = variants.select(
        "label", text, col("variant") <= _HELD_OUT_VARIANTS
    )
    background_examples = background.select(
        lit(0), "prose", hash_uniform(3, "prose") < _HELD_OUT_VARIANTS / _VARIANTS
    )
    examples = augmented_examples.union(background_examples).toDF(
        "label", "text", "held_out"
    )
    sorted_examples = examples.repartition(1).sortWithinPartitions(
        "text", "label", "held_out"
    )
    indexed_examples = sorted_examples.withColumn(
        "example", monotonically_increasing_id()
    )
    return indexed_examples.withColumn("words", _tokenize("text"))


def _fit_logistic_regression(
    examples: DataFrame, vocabulary: list[str]
) -> tuple[list[float], dict[str, list]]:
    """Fit the model and return class intercepts and integer n-gram weights scaled by 1e6."""
    ngram_sets = _extract_ngrams(examples, ["example", "label"]).groupBy(
        "example", "label"
    )
    ngram_sets = ngram_sets.agg(collect_set("gram").alias("grams"))
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    vectors = (
        vectorizer.transform(ngram_sets).repartition(1).sortWithinPartitions("example")
    )
    model = LogisticRegression(
        family="multinomial", regParam=3e-4, standardization=False, maxIter=40
    ).fit(vectors)
    coefficients = zip(*model.coefficientMatrix.toArray().tolist())
    weights = {
        ngram: [round(1e6 * x) for x in row]
        for ngram, row in zip(vocabulary, coefficients)
    }
    return model.interceptVector.toArray().tolist(), weights


def _softmax(temperature: Column, unknown_offset: Column) -> Column:
    def exponentiate(logit: Column, label: Column) -> Column:
        offset = when(label == 0, unknown_offset).otherwise(0.0)
        return exp((logit + offset - array_max("logits")) / temperature)

    def normalize(values: Column) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda acc, value: acc + value,
            lambda total: transform(values, lambda value: value / total),
        )

    return transform(array(transform("logits", exponentiate)), normalize)[0]


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding twice to limit array length to sqrt(count)."""
    block_size = ceil(sqrt(count_col))
    blocks = df.withColumn(
        "first", explode(sequence(lit(1), col(count_col), block_size))
    )
    block_end = least(col("first") + block_size - 1, col(count_col))
    return blocks.withColumn("copy", explode(sequence("first", block_end)))


def _summarise(doc_notices: DataFrame) -> DataFrame:
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    best = array_min(
        transform(
            confirmed,
            lambda notice: struct(
                (-notice["probability"]).alias("doubt"),
                notice["family"].alias("family"),
            ),
        )
    )
    return doc_notices.select(
        "key.doc_id",
        coalesce(best["family"], lit(UNKNOWN)).alias("license"),
        (-best["doubt"]).alias("probability"),
        sort_array(array_distinct(confirmed["family"])).alias("licenses"),
        "notices",
    )
