"""Predict a product's category from its raw name."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    min_by,
    regexp_extract_all,
    struct,
)

from tillwright.functions.labels import CATEGORY_SPELLINGS, standardize_category
from tillwright.functions.text import normalize_text
from tillwright.scaling.lookup import lookup_join
from tillwright.storage.scratch import materialize

NUM_FEATURES = 2**16
SMOOTHING = 0.05
# Longer names contain pasted text. They are down-weighted to this length rather than truncated.
FULL_WEIGHT_LENGTH = 40


@dataclass(frozen=True)
class CategoryModel:
    """Majority-label lookup for names seen in training, with naive Bayes for unseen names.

    The classifier uses overlapping character 4-grams, most of which are unaffected by a typo.
    """

    usual_labels: DataFrame
    classifier: NaiveBayesModel | None
    labels: list[str]

    @classmethod
    def fit(cls, raw_df: DataFrame) -> "CategoryModel":
        """Train on the rows whose raw category maps to a standard label."""
        label_counts = (
            raw_df.groupBy(
                _normalized_product_name(), standardize_category().alias("category")
            )
            .count()
            .dropna()
        )
        majority_label = min_by("category", struct(-col("count"), "category")).alias(
            "_usual"
        )
        # Use one example per name so that best sellers do not dominate training.
        labeled_names = materialize(
            label_counts.groupBy("_name").agg(majority_label), "names"
        )
        labels = sorted(
            row[0] for row in labeled_names.select("_usual").distinct().collect()
        )
        if not labels:
            return cls(labeled_names, None, sorted(CATEGORY_SPELLINGS))
        label_index = array_position(lit(labels), col("_usual")) - 1
        weight = FULL_WEIGHT_LENGTH / greatest(length("_name"), lit(FULL_WEIGHT_LENGTH))
        train_df = _with_features(labeled_names).withColumns(
            {"label": label_index, "weight": weight}
        )
        estimator = NaiveBayes(
            featuresCol="_features",
            weightCol="weight",
            smoothing=SMOOTHING,
            predictionCol="_guess",
            rawPredictionCol="",
            probabilityCol="",
        )
        return cls(labeled_names, estimator.fit(train_df), labels)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_category``, based only on the normalised product name."""
        joined = lookup_join(
            df.select("*", _normalized_product_name()), self.usual_labels, ["_name"]
        )
        if self.classifier is None:
            scored = joined.withColumn("_guess", lit(0))
        else:
            scored = self.classifier.transform(_with_features(joined))
        fallback_label = get(lit(self.labels), col("_guess").cast("int"))
        predictions = scored.withColumn(
            "predicted_category", coalesce("_usual", fallback_label)
        )
        return predictions.drop("_name", "_usual", "_runs", "_features", "_guess")


def _normalized_product_name() -> Column:
    return coalesce(normalize_text("product_name"), lit("")).alias("_name")


def _with_features(df: DataFrame) -> DataFrame:
    padded = concat(lit(" "), "_name", lit(" "))
    ngrams = regexp_extract_all(padded, lit(r"(?U)(?=([\p{L}\s]\p{L}{2}[\p{L}\s]))"), 1)
    hasher = HashingTF(
        inputCol="_runs", outputCol="_features", numFeatures=NUM_FEATURES, binary=True
    )
    return hasher.transform(df.withColumn("_runs", ngrams))
