"""Top-k selection per group.

Spark rewrites a filter on ``row_number`` as a group limit that it also applies before the shuffle.
Each task therefore shuffles at most ``k`` rows per group, regardless of the group's size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwright.functions.columns import ColumnOrName
from tillwright.scaling.census import KeyProfile, profile_keys
from tillwright.scaling.lookup import fits_broadcast

# Largest k for which Spark applies the limit before the shuffle under its default configuration.
MAX_PUSHED_DOWN_K = 1000


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group with all its columns unchanged."""
    return top_k_per_group(df, group_by, order_by, 1, "_place").drop("_place")


def first_per_group_low_shuffle(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    key_profile: KeyProfile | None = None,
) -> DataFrame:
    """Apply :func:`first_per_group` to wide rows, shuffling only possible duplicates.

    ``key_profile`` identifies the duplicate keys and is computed eagerly if omitted. A large
    ``df`` is then read twice more, so it should be a plain scan.
    """
    if fits_broadcast(df):
        return first_per_group(df, group_by, order_by)
    possible_duplicates_df, unique_df = (
        key_profile or profile_keys(df, group_by)
    ).split(df)
    return first_per_group(possible_duplicates_df, group_by, order_by).unionByName(
        unique_df
    )
