"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, equal_null, lit, sha2, trim

from tillwright.llm.byte_network import ByteNetwork
from tillwright.llm.exact_dedup import DigestIndex, collapse_whitespace
from tillwright.llm.html_text import BlockThresholds
from tillwright.llm.jaccard_join import JaccardJoin
from tillwright.llm.licenses import LicenseScanner
from tillwright.llm.mixing import DomainClassifier, fit_mixture
from tillwright.llm.neighbours import PartitionIndex
from tillwright.llm.packing import tokenize_and_split, pack_best_fit
from tillwright.llm.quality import score_quality, train_quality_network
from tillwright.llm.substring_dedup import SubstringDedup
from tillwright.llm.tokens import load_encoder
from tillwright.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tillwright.storage.scratch import create_scratch_folder

# Target fraction of tokens per language in the mixed corpus.
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, using a new index."""
    return new_digest_index(spark).deduplicate(read_table(spark, data_dir, "documents"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families declared in each document, with the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return LicenseScanner.train(docs).scan(docs)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 1,024-token sequences."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words; return word counts and the remaining text's hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(collapse_whitespace("text"))
    return (
        SubstringDedup(window=35)
        .remove_repeats(docs)
        .select(
            "doc_id",
            "n_words",
            "n_removed",
            sha2(normalized_text, 256).alias("kept_sha256"),
        )
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching rule and verdict. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's posteriors, sampling rate and copy count for ``LANGUAGE_WEIGHTS``."""
    annotated = describe_languages(read_table(spark, data_dir, "documents"))
    mixture = fit_mixture(
        annotated.select("doc_id", "n_tokens", "posteriors"), LANGUAGE_WEIGHTS
    )
    return mixture.draw()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of those with an id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = PartitionIndex.build(embeddings, k=5)
    neighbours = index.search(embeddings.where(col("vec_id") % 50 == 0), k=5)
    return neighbours.withColumn("measured_recall", lit(index.recall).cast("double"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    return BlockThresholds().extract(pages).select("page_id", "url", "text", "n_chars")


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_network(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_digest_index(spark: SparkSession) -> DigestIndex:
    """Create an empty digest index in scratch space."""
    return DigestIndex(spark, create_scratch_folder(spark, "digest-index").path)


def quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train a quality network on the documents in ``data_dir``, using two thirds of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    return train_quality_network(read_table(spark, data_dir, "documents"), labels)


def describe_languages(docs: DataFrame) -> DataFrame:
    """Add token counts and language posteriors, using a classifier trained on ``lang`` labels."""
    classifier = DomainClassifier.fit(docs, "lang", list(LANGUAGE_WEIGHTS))
    return classifier.describe(docs, load_encoder(docs.sparkSession))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packed document pieces, with a checksum in place of their token ids."""
    pieces = tokenize_and_split(docs, load_encoder(docs.sparkSession))
    return pack_best_fit(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _is_held_out() -> Column:
    return equal_null(crc32(col("doc_id").cast("string")) % 3, lit(1))


# Equivalent DuckDB queries, run against views named after the tables.

EXACT_DEDUP_SQL = r"""
WITH digests AS (
    SELECT doc_id,
        sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""

SUBSTRING_DEDUP_SQL = r"""
WITH lists AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM lists
), windows AS (
    SELECT *, sha256(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) AS passage
    FROM words
), judged AS (
    SELECT *, place + 35 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

URL_FILTER_SQL = f"""
WITH rules (rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT row_number() OVER () AS page, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1
"""
