"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to the shared checkpoint directory
and read back as the next stage's input, so executor loss never recomputes a completed stage.
Every stage except the last returns unmodified input rows with the full input schema.

Null text is treated as empty, a null ``doc_id`` sorts last when breaking ties, nulls in other
columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tillwright.llm import queries
from tillwright.llm.jaccard_join import JaccardJoin
from tillwright.llm.mixing import fit_mixture
from tillwright.llm.quality import drop_low_quality
from tillwright.llm.rows import workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    return drop_low_quality(docs, queries.quality_network(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID."""
    return queries.new_digest_index(spark).drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by word-shingle similarity and keep each cluster's lowest-ID row."""
    return JaccardJoin().drop_near_copies(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the language weights, targeting the same total token count.

    ``lang`` is only used to train the classifier, so unlabeled documents are resampled too.
    """
    nested_df = docs.select("doc_id", "text", "lang", struct("*").alias("document"))
    classified_df = queries.describe_languages(nested_df).drop("text")
    return (
        fit_mixture(classified_df, queries.LANGUAGE_WEIGHTS)
        .sample()
        .select("document.*")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Duplicate rows are packed separately."""
    return queries.packing_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("domain_mixing", mix_languages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with workspace(spark, name) as checkpoint:
            docs = checkpoint(stage(spark, docs, sf_dir))
    return docs
