"""Fuzzy name matching within edit distance two, using equi-joins with no false negatives.

When a reference name is split into eight segments, two edits leave at least six unchanged. Names
that share six segments form a *block*, and only names in the same block are compared. An oversized
block, such as a product family with many model numbers, is not compared pairwise. Instead, the
remaining text of its names (the ``rest`` column) is split recursively in the same way.

Once ``rest`` is short, matches are found by deleting up to two of its characters on both sides
(Bocek, Hunt and Stiller, "Fast similarity search in large dictionaries", 2007). Reference names
that are equal after deleting the same positions are interchangeable, so only the lowest id is kept.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    expr,
    isnull,
    length,
    levenshtein,
    lit,
    struct,
    when,
    xxhash64,
)

from tillwright.scaling.lookup import lookup_join
from tillwright.session import task_count
from tillwright.storage.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 8

_SEGMENT_PAIRS = tuple(combinations(range(NUM_SEGMENTS), 2))
# Possible length changes for a pair of segments within the maximum edit distance.
_SEGMENT_LENGTH_DELTAS = tuple(
    (first, second)
    for first, second in product(range(-MAX_EDITS, MAX_EDITS + 1), repeat=2)
    if abs(first) + abs(second) <= MAX_EDITS
)


def fuzzy_match_names(
    names_df: DataFrame, reference_df: DataFrame, max_block_size: int = 32
) -> DataFrame:
    """Match each distinct ``name`` in ``names_df`` to the nearest in ``reference_df (name, id)``.

    Returns ``name``, ``id`` and the Levenshtein ``distance``, omitting unmatched names. Ties are
    broken by lowest id. Blocks with more than ``max_block_size`` reference names are split again,
    which only affects performance.
    """
    entries_df = reference_df.groupBy("name").agg(F.min("id").alias("id"))
    joined_df = materialize(
        names_df.select("name").distinct().join(entries_df, "name", "left"), "names"
    )
    exact_matches_df = joined_df.dropna(subset="id").withColumn("distance", lit(0))

    query_df = joined_df.where(isnull("id")).selectExpr(
        "name", "0L AS block", "name AS rest"
    )
    index_df = entries_df.selectExpr(
        "struct(id, name) AS entry", "0L AS block", "name AS rest"
    )
    candidate_dfs = list(_generate_candidates(query_df, index_df, max_block_size))
    if not candidate_dfs:
        return exact_matches_df
    distance = levenshtein("name", "entry.name", MAX_EDITS).alias("distance")
    scored_df = reduce(DataFrame.union, candidate_dfs).select(
        "name", "entry.id", distance
    )
    sort_key = when(col("distance") >= 0, struct("distance", "id"))
    best_matches_df = (
        scored_df.groupBy("name")
        .agg(F.min(sort_key).alias("best"))
        .dropna(subset="best")
    )
    return exact_matches_df.unionByName(best_matches_df.select("name", "best.*"))


def _generate_candidates(
    query_df: DataFrame, index_df: DataFrame, max_block_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate ``(name, entry)`` pairs that include each name's best match."""
    is_short = length("rest") <= NUM_SEGMENTS
    short_count, long_count = index_df.agg(
        count_if(is_short), count_if(~is_short)
    ).first()
    if short_count:
        yield _match_by_deletions(query_df, index_df.where(is_short))
    if long_count:
        query_df, index_df = _build_shared_blocks(query_df, index_df.where(~is_short))
        block_sizes_df = index_df.groupBy("block").count()
        oversized_blocks_df = materialize(
            block_sizes_df.where(col("count") > max_block_size).select("block"),
            "blocks",
        )
        small_blocks_df = lookup_join(
            index_df, oversized_blocks_df, ["block"], "left_anti"
        )
        yield query_df.join(small_blocks_df, "block").select("name", "entry")
        oversized_inputs = (
            lookup_join(df, oversized_blocks_df, ["block"], "left_semi")
            for df in (query_df, index_df)
        )
        yield from _generate_candidates(*oversized_inputs, max_block_size)


def _build_shared_blocks(
    query_df: DataFrame, index_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split both sides into blocks, keeping only the index blocks that match a query block."""
    original_length = expr("length(rest) - grow1 - grow2")
    sized_index_df = index_df.selectExpr("*", "0 AS grow1", "0 AS grow2").withColumn(
        "size", original_length
    )
    variants_df = _repartition_for_matching(query_df).selectExpr(
        "*", f"inline(array{_SEGMENT_LENGTH_DELTAS}) AS (grow1, grow2)"
    )
    # Safe to broadcast: the number of distinct lengths is bounded by the longest name's length.
    lengths_df = broadcast(sized_index_df.select("size").distinct())
    valid_variants_df = variants_df.withColumn("size", original_length).join(
        lengths_df, "size", "left_semi"
    )

    # Spark's estimates ignore the row fan-out from blocking, so materialize to get accurate sizes.
    query_blocks_df = materialize(_split_into_blocks(valid_variants_df), "blocks")
    index_blocks_df = _split_into_blocks(
        _repartition_for_matching(sized_index_df)
    ).join(query_blocks_df, "block", "left_semi")
    return query_blocks_df, materialize(index_blocks_df, "blocks")


def _split_into_blocks(df: DataFrame) -> DataFrame:
    """Emit one row per segment pair, using the pair as ``rest`` and the others as the blocking key.

    Segment boundaries are computed for a string of length ``size``, with the lengths of the two
    selected segments adjusted by ``grow1`` and ``grow2``.
    """
    bounds = [
        "0",
        f"first * size DIV {NUM_SEGMENTS}",
        f"(first + 1) * size DIV {NUM_SEGMENTS} + grow1",
        f"second * size DIV {NUM_SEGMENTS} + grow1",
        f"(second + 1) * size DIV {NUM_SEGMENTS} + grow1 + grow2",
        "size + grow1 + grow2",
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        expr(f"substr(rest, {start} + 1, {end} - ({start}))")
        for start, end in pairwise(bounds)
    )
    blocking_key = xxhash64("block", "size", "first", "second", prefix, middle, suffix)
    return (
        df.selectExpr("*", f"inline(array{_SEGMENT_PAIRS}) AS (first, second)")
        .withColumns(
            {"block": blocking_key, "rest": concat(first_segment, second_segment)}
        )
        .drop("size", "grow1", "grow2", "first", "second")
    )


def _match_by_deletions(query_df: DataFrame, index_df: DataFrame) -> DataFrame:
    index_variants_df = (
        _generate_deletion_variants(index_df)
        .groupBy("block", "remainder", "first", "second")
        .agg(F.min("entry").alias("entry"))
    )
    query_variants_df = _generate_deletion_variants(
        query_df.where(length("rest") <= NUM_SEGMENTS + MAX_EDITS)
    )
    # Force a sort-merge join: both sides far exceed Spark's estimates and must not be broadcast.
    matches_df = query_variants_df.join(
        index_variants_df.hint("merge"), ["block", "remainder"]
    )
    return matches_df.select("name", "entry")


def _generate_deletion_variants(df: DataFrame) -> DataFrame:
    """Generate variants of ``rest`` by deleting positions ``first < second``; 0 deletes nothing."""

    def delete_char(text_col: str, position_col: str) -> Column:
        return expr(
            f"concat(substr({text_col}, 1, {position_col} - 1), substr({text_col}, {position_col} + 1))"
        )

    return (
        df.withColumn("second", expr("explode(sequence(0, length(rest)))"))
        .withColumn("shortened", delete_char("rest", "second"))
        .withColumn("first", expr("explode(sequence(0, greatest(second - 1, 0)))"))
        .withColumn("remainder", delete_char("shortened", "first"))
    )


def _repartition_for_matching(df: DataFrame) -> DataFrame:
    return df.repartition(task_count(df.sparkSession), "block", "rest")
