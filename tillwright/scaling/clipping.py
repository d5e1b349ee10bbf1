"""Iterative sigma clipping: remove outliers from each group until convergence.

Iterations run inside tasks, on *blocks* that summarise a group's values. In a low-cardinality
group, each distinct value is a block. In a larger group, only the tail values get their own blocks,
and the *core* between the tails is aggregated into one. If a clipping bound falls inside the core,
the group goes through another pass with narrower bounds.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    desc,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tillwright.scaling.lookup import lookup_join
from tillwright.scaling.ranking import MAX_PUSHED_DOWN_K, top_k_per_group
from tillwright.session import register_pickle_by_value
from tillwright.storage.scratch import materialize

register_pickle_by_value(__name__)

_PASS_RESULT_COLUMNS = {
    "all_rows": "bigint",
    "kept_rows": "bigint",
    "rounds": "int",
    "mean": "double",
    "low": "double",
    "high": "double",
    "is_final": "boolean",
}


def sigma_clip(
    df: DataFrame,
    key_col: str,
    value_col: str,
    sigmas: float = 3.0,
    values_per_task: int = 50_000,
) -> DataFrame:
    """Return ``kept_rows``, ``dropped_rows``, ``rounds``, ``mean``, ``low`` and ``high`` per key.

    Each iteration drops all values more than ``sigmas`` sample standard deviations from the mean
    of the remaining values. ``rounds`` counts the iterations that dropped values; there is no
    iteration limit. A task processes at most about ``values_per_task`` values from any one group.
    """
    values_df = df.select(
        col(key_col).alias("key"), col(value_col).cast("double").alias("value")
    )
    histogram_df = materialize(
        values_df.dropna().groupBy("key", "value").count(), "histogram"
    )
    group_stats_df = histogram_df.groupBy("key").agg(
        *_initial_state_aggregates(),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    )
    large_groups_df = materialize(
        group_stats_df.where(col("size") > values_per_task).drop("size"), "limits"
    )

    small_groups_df = lookup_join(
        histogram_df, large_groups_df.select("key"), ["key"], "left_anti"
    )
    single_value_block = expr(
        "struct(value AS low, value AS high, count, value AS mean, 0D AS squares)"
    )
    results = [
        _clip_groups(
            small_groups_df.groupBy("key").agg(
                *_initial_state_aggregates(), _collect_sorted_blocks(single_value_block)
            ),
            sigmas,
        )
    ]
    while not large_groups_df.isEmpty():
        with_bounds_df = lookup_join(histogram_df, large_groups_df, ["key"], "inner")
        in_bounds_df = with_bounds_df.where("value BETWEEN low AND high").drop(
            "low", "high"
        )
        remaining_df = materialize(in_bounds_df, "histogram")
        clipped_df = materialize(
            _clip_groups(
                _build_tail_and_core_blocks(remaining_df, values_per_task), sigmas
            ),
            "limits",
        )
        results.append(clipped_df.where("is_final"))
        histogram_df = remaining_df.select("key", "value", "count")
        large_groups_df = clipped_df.where("NOT is_final").select(
            large_groups_df.columns
        )

    dropped_count = (col("all_rows") - col("kept_rows")).alias("dropped_rows")
    return reduce(DataFrame.union, results).select(
        col("key").alias(key_col),
        "kept_rows",
        dropped_count,
        "rounds",
        "mean",
        "low",
        "high",
    )


def _initial_state_aggregates() -> list[Column]:
    return [F.sum("count").alias("all_rows"), lit(0).alias("rounds")]


def _collect_sorted_blocks(block: Column) -> Column:
    return sort_array(collect_list(block)).alias("blocks")


def _build_tail_and_core_blocks(
    histogram_df: DataFrame, values_per_task: int
) -> DataFrame:
    """Build blocks for large groups. Each tail ends at the k-th value of a sampled histogram."""
    k = min(values_per_task // 2 + 1, MAX_PUSHED_DOWN_K)
    sampled_df = histogram_df.where(
        xxhash64("value") % max(values_per_task // (2 * k), 1) == 0
    )
    lower_tail_df = top_k_per_group(sampled_df, ["key"], [asc("value")], k)
    upper_tail_df = top_k_per_group(sampled_df, ["key"], [desc("value")], k)
    core_bounds_df = (
        lower_tail_df.selectExpr("key", "value AS low", "NULL AS high")
        .union(upper_tail_df.selectExpr("key", "NULL", "value"))
        .groupBy("key")
        .agg(F.max("low").alias("core_low"), F.min("high").alias("core_high"))
    )
    # Compute moments about a value in the block to avoid precision loss for blocks far from 0.
    anchored_df = lookup_join(
        histogram_df, materialize(core_bounds_df, "cores"), ["key"]
    ).withColumn(
        "anchor", expr("IF(value BETWEEN core_low AND core_high, core_low, value)")
    )
    offset = col("value") - col("anchor")
    count = col("count")
    mean_offset = F.sum(count * offset) / F.sum(count)
    block = struct(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum(count).alias("count"),
        (col("anchor") + mean_offset).alias("mean"),
        F.abs(F.sum(count * offset**2) - F.sum(count) * mean_offset**2).alias(
            "squares"
        ),
    )
    group_cols = ["key", "all_rows", "rounds"]
    blocks_df = anchored_df.groupBy(*group_cols, "anchor").agg(block.alias("block"))
    return blocks_df.groupBy(*group_cols).agg(_collect_sorted_blocks(col("block")))


def _clip_groups(groups_df: DataFrame, sigmas: float) -> DataFrame:
    def clip_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_clip_batch(batch, sigmas) for batch in batches if batch.num_rows)

    column_types = {
        "key": groups_df.schema["key"].dataType.simpleString(),
        **_PASS_RESULT_COLUMNS,
    }
    return groups_df.mapInArrow(
        clip_partition,
        ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
    )


def _clip_batch(batch: pa.RecordBatch, sigmas: float) -> pa.RecordBatch:
    """Run vectorised sigma clipping on all groups in a batch. Dropped blocks get zero weight."""
    block_counts = batch["blocks"].value_lengths().to_numpy()
    starts = np.cumsum(block_counts) - block_counts
    group_idx = np.repeat(np.arange(len(block_counts)), block_counts)
    lows, highs, weights, means, sum_squares = map(
        np.array, batch["blocks"].flatten().flatten()
    )
    rounds = np.array(batch["rounds"])
    while True:
        is_active = weights > 0
        kept_counts = np.add.reduceat(weights, starts)
        low = np.minimum.reduceat(np.where(is_active, lows, np.inf), starts)
        high = np.maximum.reduceat(np.where(is_active, highs, -np.inf), starts)
        mean = np.clip(
            np.add.reduceat(weights * means, starts) / kept_counts, low, high
        )
        total_sum_squares = np.add.reduceat(
            is_active * sum_squares + weights * (means - mean[group_idx]) ** 2, starts
        )
        max_deviation = sigmas * np.sqrt(
            total_sum_squares / np.maximum(kept_counts - 1, 1)
        )
        low = np.fmax(low, mean - max_deviation)
        high = np.fmin(high, mean + max_deviation)

        has_outliers = is_active & ((lows < low[group_idx]) | (highs > high[group_idx]))
        core_has_outliers = np.logical_or.reduceat(
            has_outliers & (lows < highs), starts
        )
        drop_mask = has_outliers & ~core_has_outliers[group_idx]
        if not drop_mask.any():
            result = [
                batch["all_rows"],
                kept_counts,
                rounds + core_has_outliers,
                mean,
                low,
                high,
                ~core_has_outliers,
            ]
            return pa.record_batch(
                [batch["key"], *result], names=["key", *_PASS_RESULT_COLUMNS]
            )
        rounds += np.logical_or.reduceat(drop_mask, starts)
        weights[drop_mask] = 0
