"""Predict the probability that a purchase has a failed payment attempt."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, lit, log1p, when

from tillwright.functions.labels import is_failed
from tillwright.functions.text import normalize_text
from tillwright.models.holdout import split_label
from tillwright.operators.catalogue import Catalogue
from tillwright.operators.cleaning import build_sales
from tillwright.storage.scratch import materialize

NUM_FEATURES = 2**12
REGULARIZATION = 1e-3
TOLERANCE = 1e-4


def predict_failure_risk(raw_df: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return ``split``, ``had_failure`` and predicted ``risk`` for each sale with a transaction id.

    The model is a logistic regression. Numeric features are rounded, so the training set aggregates
    in one pass to a count per distinct example, and the solver iterates only over those counts.
    """
    failed_ids = raw_df.where(is_failed()).select("transaction_id").dropna().distinct()
    features = _feature_columns()
    examples = (
        build_sales(raw_df, catalogue)
        .dropna(subset="transaction_id")
        .join(failed_ids.withColumn("_failed", lit(True)), "transaction_id", "left")
        .select(
            "transaction_id",
            split_label().alias("split"),
            isnotnull("_failed").alias("had_failure"),
            *(column.alias(name) for name, column in features.items()),
        )
    )
    sales = materialize(examples, "sales")
    label = col("had_failure").cast("int").alias("label")
    train_df = sales.where("split = 'train'")
    example_counts = materialize(train_df.groupBy(label, *features).count(), "examples")
    if example_counts.isEmpty():
        return sales.drop(*features).withColumn("risk", lit(0.0))

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_FEATURES
    )
    estimator = LogisticRegression(
        family="binomial", weightCol="count", regParam=REGULARIZATION, tol=TOLERANCE
    )
    scored = estimator.fit(hasher.transform(example_counts)).transform(
        hasher.transform(sales)
    )
    risk = get(vector_to_array(col("probability")), 1)
    return scored.select("transaction_id", "split", "had_failure", risk.alias("risk"))


def _feature_columns() -> dict[str, Column]:
    """Return the features by name. The hasher skips nulls, so missing values have no effect."""
    amount = col("quantity") * col("price")
    has_amount = (amount >= 0) & (amount < float("inf"))
    discount = col("discount")
    return {
        "method": normalize_text("payment_method"),
        "channel": normalize_text("purchase_location"),
        "log_amount": when(has_amount, F.round(log1p(amount), 1)),
        "has_amount": when(has_amount, 1.0),
        "discount": when(discount.between(0, 1), F.round(discount, 2)),
    }
