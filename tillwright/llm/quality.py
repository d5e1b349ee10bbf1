"""Document quality scoring with a byte-level convolutional network."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length

from tillwright.llm.batches import per_document_udf
from tillwright.llm.byte_network import ByteNetwork
from tillwright.llm.rows import bounded_sample, hash_uniform, to_utf8
from tillwright.storage.scratch import materialize, scratch_scope

THRESHOLD = 0.5


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 2_000,
    max_bytes_per_class: int = 16 * 2**20,
) -> ByteNetwork:
    """Train a network to predict ``labels`` (``doc_id``, ``quality`` 0 or 1) from text alone.

    Training uses a random sample of untruncated texts, within the per-class row and byte limits.
    Null labels, labels with no matching document and texts that individually exceed the byte limit
    are ignored. A document with both labels belongs to both classes. If either class has no
    examples, the network always predicts the smoothed positive rate, which is 0.5 with no examples.
    """
    valid_labels = (
        labels.where(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    with scratch_scope():
        matched = materialize(
            valid_labels.join(docs.select("doc_id").distinct(), "doc_id"), "labels"
        )
        positives, negatives = (
            bounded_sample(
                matched.where(col("quality") == label), ["doc_id"], max_rows_per_class
            )
            for label in (1, 0)
        )
        texts = docs.select("doc_id", to_utf8("text").alias("text"))
        sampled_texts = texts.join(
            broadcast(positives.union(negatives)), "doc_id"
        ).distinct()
        sampling_window = Window.partitionBy("quality").orderBy(
            hash_uniform(1, "doc_id", "text")
        )
        sample = (
            sampled_texts.where(length("text") <= max_bytes_per_class)
            .withColumn("bytes_so_far", F.sum(length("text")).over(sampling_window))
            .where(col("bytes_so_far") <= max_bytes_per_class)
            .collect()
        )
    return ByteNetwork.fit(
        good=sorted(bytes(row.text) for row in sample if row.quality == 1),
        bad=sorted(bytes(row.text) for row in sample if row.quality == 0),
    )


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    The score depends only on the full ``text``, so duplicate rows get the same score and no shuffle
    is needed. Null text is scored as empty. Existing columns with the output names are replaced.
    """
    scored = docs.withColumn("score", _score(network))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, without adding columns."""
    return docs.where(_score(network) >= THRESHOLD)


def _score(network: ByteNetwork) -> Column:
    return per_document_udf(network.score, "double")(to_utf8("text"))
