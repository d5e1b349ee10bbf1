"""As-of joins that match each row to the version of its key that is nearest in time."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when, xxhash64

from tillwright.scaling.ordered import Next, Previous, range_partition_rows


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    key_col: str,
    time_col: str,
    direction: Literal["backward", "forward"] = "backward",
) -> DataFrame:
    """Add a ``match`` struct holding the nearest-in-time ``versions_df`` row with the same key.

    ``backward`` selects the latest version at or before the row's time, ``forward`` the earliest at
    or after it. At most one version is allowed per key and time. Null keys and times never match.

    The inputs are unioned into one timeline and the versions are forward- or backward-filled. This
    avoids a many-to-many join, and even a key with a third of all rows is distributed across tasks.
    """
    is_backward = direction == "backward"
    has_key_and_time = isnotnull(key_col) & isnotnull(time_col)
    # Break ties by row hash so that rows with the same key and time can span range partitions.
    left_df = df.select(
        key_col,
        time_col,
        lit(0).alias("_turn"),
        xxhash64(struct("*")).alias("_spread"),
        struct("*").alias("_row"),
    )
    right_df = versions_df.where(has_key_and_time).select(
        key_col,
        time_col,
        lit(-1 if is_backward else 1).alias("_turn"),
        struct("*").alias("_version"),
    )
    timeline_df = left_df.unionByName(right_df, allowMissingColumns=True)
    nearest_version = Previous("_version") if is_backward else Next("_version")
    matched_df = (
        range_partition_rows(timeline_df, [key_col], [time_col, "_turn", "_spread"])
        .scan(match=nearest_version)
        .rows
    )
    return matched_df.where(col("_turn") == 0).select(
        "_row.*", when(has_key_and_time, col("match")).alias("match")
    )
