"""Allow or block URLs by host and path rules, without joining pages to rules.

A URL's candidate *keys* are the rules that could match it: a host suffix followed by a path prefix.
A Bloom filter cascade, built over the keys of all pages, tests whether a key is in the rule list. A
second cascade, built over the rule keys, tests whether the rule blocks. Each task evaluates its
pages locally, so even a host with a third of all pages causes no skew.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrow_udf,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from tillwright.functions.columns import ColumnOrName, with_pushdown_barrier
from tillwright.llm.batches import broadcast
from tillwright.llm.bloom_cascade import build_cascade, compute_fingerprints
from tillwright.llm.rows import null_to_empty
from tillwright.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_URL_PARTS = "://([^/?#]*)([^?#]*)"
_MATCHES_SCHEMA = "array<struct<key: string, blocks: boolean>>"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to any of ``/?#``; else empty."""
    return _ascii_lower(regexp_extract(null_to_empty(url), _URL_PARTS, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return regexp_extract(null_to_empty(url), _URL_PARTS, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_pass: int = 20_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and a ``verdict`` for each page's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence,
    with ties going to the longer host and then to block, if a rule has both verdicts. If no rule
    matches, or the URL is null or malformed, ``rule`` is null and the verdict is ``default``.

    A rule with a null path matches every path. Rules with no host, an unknown verdict or a path
    without a leading slash are ignored. Duplicate rows get the same verdict, existing columns with
    the output names are overwritten, and either input may be empty.

    The cascades are broadcast and take a few bytes per rule. ``rules_per_pass`` limits their size:
    a longer rule list is split into batches that are applied in sequence.
    """
    unique_rules = materialize(_deduplicate_rules(rules), "rules")
    rule_count, depths, path_lengths = unique_rules.agg(
        count("*"), collect_set("depth"), collect_set("path_length")
    ).first()
    parsed = pages.select(
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        struct("*").alias("page"),
        array().cast(_MATCHES_SCHEMA).alias("hits"),
    )
    parsed = with_pushdown_barrier(
        parsed.withColumn("keys", _candidate_keys(depths, path_lengths)), "keys"
    )
    num_passes = math.ceil(rule_count / rules_per_pass)
    for pass_index in range(num_passes):
        if pass_index:
            parsed = materialize(parsed, "pages")
        rule_batch = unique_rules.where(
            pmod(xxhash64("key"), lit(num_passes)) == pass_index
        )
        matches = _match_rule_keys(
            rule_batch, parsed.select(explode("keys").alias("key"))
        )
        parsed = parsed.withColumn("hits", concat("hits", matches))

    best_match = array_max(transform("hits", _precedence_key))
    verdict = (
        when(best_match["blocks"], BLOCK)
        .when(~best_match["blocks"], ALLOW)
        .otherwise(default)
    )
    page = col("page").withField("host", col("host")).withField("path", col("path"))
    page = page.withField("rule", best_match["key"]).withField("verdict", verdict)
    return parsed.select(page.alias("page")).select("page.*")


def _ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower("host")
    path = null_to_empty("path")
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK) & host.rlike("^[^/]+$") & path.rlike("^(/|$)")
    )
    return (
        rules.where(is_valid)
        .groupBy(
            concat(host, path).alias("key"),
            size(split(host, r"\.")).alias("depth"),
            F.length(path).alias("path_length"),
        )
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
    )


def _candidate_keys(depths: Sequence[int], path_lengths: Sequence[int]) -> Column:
    """Combine every host suffix with every path prefix, using only lengths found in the rules."""
    labels = split("host", r"\.")

    def filter_lengths(lengths: Sequence[int], limit: Column) -> Column:
        return F.filter(
            lit(sorted(lengths)).cast("array<int>"), lambda length: length <= limit
        )

    def keys_at_depth(depth: Column) -> Column:
        suffix = array_join(F.slice(labels, -depth, depth), ".")
        lengths = filter_lengths(path_lengths, F.length("path"))
        return transform(lengths, lambda length: concat(suffix, left("path", length)))

    return flatten(transform(filter_lengths(depths, size(labels)), keys_at_depth))


def _match_rule_keys(rules: DataFrame, candidate_keys: DataFrame) -> Column:
    """Return the page's ``keys`` that match a rule, each with its ``blocks`` flag."""
    rule_keys = rules.select("key")
    rule_cascade = build_cascade(rule_keys, candidate_keys)
    block_cascade = build_cascade(rules.where("blocks").select("key"), rule_keys)
    cascades = broadcast(rules.sparkSession, (rule_cascade, block_cascade))

    def find_matches(candidates: pa.Array) -> pa.Array:
        rule_cascade, block_cascade = cascades.value
        keys = candidates.flatten()
        fingerprints = compute_fingerprints(keys)
        match_indices = np.flatnonzero(rule_cascade.contains(fingerprints))
        matches = pa.StructArray.from_arrays(
            [
                keys.take(match_indices),
                pa.array(block_cascade.contains(fingerprints[match_indices])),
            ],
            ["key", "blocks"],
        )
        offsets = np.append(0, np.cumsum(candidates.value_lengths()))
        return pa.ListArray.from_arrays(
            np.searchsorted(match_indices, offsets), matches
        )

    return arrow_udf(find_matches, _MATCHES_SCHEMA)("keys")


def _precedence_key(rule: Column) -> Column:
    host_length = F.length(substring_index(rule["key"], "/", 1))
    return struct(
        F.length(rule["key"]),
        host_length,
        rule["key"].alias("key"),
        rule["blocks"].alias("blocks"),
    )
