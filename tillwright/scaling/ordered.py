"""Running sums and lag/lead values over groups of any size.

A standard window sorts each group in a single task. Here the rows are range-partitioned into
*slices* of roughly equal size, windows run within each slice, and one-row partial aggregates carry
state between slices. Only a group at a partition boundary spans slices, so there are fewer than two
such aggregates per slice regardless of the data distribution.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillwright.functions.columns import ColumnOrName, as_column
from tillwright.storage.scratch import materialize

_SLICE = "_slice"
_GLOBAL_GROUP = "_one_group"


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of a non-null value, including the current row. Sum 1 to get row numbers."""

    value: ColumnOrName
    direction: Callable[[str], Column] = asc

    def of_slice(self, sort_key: Column) -> Column:
        """Aggregate a slice to its total, which is carried into later slices."""
        return F.sum(self.value)

    def before(self, value: ColumnOrName, window: WindowSpec) -> Column:
        """Return the sum over all preceding rows in the window."""
        return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, carried_value: Column, local_value: Column) -> Column:
        """Add the current value to the sums of earlier slices and preceding rows in this slice."""
        return (
            zeroifnull(carried_value) + zeroifnull(local_value) + as_column(self.value)
        )


@dataclass(frozen=True)
class Previous:
    """The last non-null value before the current row. Wrap it in a struct to include nulls."""

    value: ColumnOrName
    direction: Callable[[str], Column] = asc

    def of_slice(self, sort_key: Column) -> Column:
        """Aggregate a slice to its last non-null value, which is carried into later slices."""
        return max_by(self.value, when(isnotnull(self.value), sort_key))

    def before(self, value: ColumnOrName, window: WindowSpec) -> Column:
        """Return the last non-null value among the preceding rows in the window."""
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(value, ignorenulls=True).over(preceding_window)

    def combine(self, carried_value: Column, local_value: Column) -> Column:
        """Return the value found in this slice, falling back to the one from preceding slices."""
        return coalesce(local_value, carried_value)


@dataclass(frozen=True)
class Next(Previous):
    """The first non-null value after the current row."""

    direction: Callable[[str], Column] = desc

    def of_slice(self, sort_key: Column) -> Column:
        """Aggregate a slice to its first non-null value, which is carried into earlier slices."""
        return min_by(self.value, when(isnotnull(self.value), sort_key))


@dataclass(frozen=True)
class OrderedRows:
    """A DataFrame range-partitioned into slices. Create one with :func:`range_partition_rows`."""

    sliced: DataFrame
    group_by: Sequence[str]
    order_by: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far, excluding internal ones."""
        return self.sliced.drop(_SLICE, _GLOBAL_GROUP)

    def where(self, condition: Column) -> "OrderedRows":
        """Filter the rows; subsequent scans see only those that match."""
        return replace(self, sliced=self.sliced.where(condition))

    def scan(self, **measures: RunningSum | Previous) -> "OrderedRows":
        """Add one column per measure, computed in sort order within each group."""
        partition_cols = [_SLICE, *self.group_by]
        carried_df = broadcast(self._carried_into_slices(measures))
        joined_df = self.sliced.join(
            carried_df, struct(*partition_cols) == col("_piece"), "left"
        )
        result_cols = {}
        for name, measure in measures.items():
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(measure.direction, self.order_by)
            )
            local_value = measure.before(measure.value, window)
            result_cols[name] = measure.combine(col("_carried")[name], local_value)
        return replace(
            self, sliced=joined_df.withColumns(result_cols).drop("_piece", "_carried")
        )

    def _carried_into_slices(
        self, measures: dict[str, RunningSum | Previous]
    ) -> DataFrame:
        """Return per-slice carry-in values for groups spanning slices (under two rows per slice)."""
        sort_key = struct(*self.order_by)
        partial_aggs_df = self.sliced.groupBy(_SLICE, *self.group_by).agg(
            *(
                measure.of_slice(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        group_window = Window.partitionBy(*self.group_by)
        carried_cols = [
            measure.before(name, group_window.orderBy(measure.direction(_SLICE))).alias(
                name
            )
            for name, measure in measures.items()
        ]
        summaries_df = partial_aggs_df.select(
            struct(_SLICE, *self.group_by).alias("_piece"),
            struct(*carried_cols).alias("_carried"),
            count("*").over(group_window).alias("_pieces"),
        )
        return summaries_df.where(col("_pieces") > 1).drop("_pieces")


def range_partition_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    slices: int | None = None,
) -> OrderedRows:
    """Range-partition rows by group and then by ascending ``order_by``, nulls first.

    Range boundaries are sampled, so the result is materialized to keep them stable across passes.
    If ``slices`` is omitted, the partition count follows the session's shuffle settings.
    """
    if not group_by:
        df = df.withColumn(_GLOBAL_GROUP, lit(0))
        group_by = [_GLOBAL_GROUP]
    range_cols = [*group_by, *order_by]
    partitioned_df = df.repartitionByRange(
        *([slices, *range_cols] if slices else range_cols)
    )
    sliced_df = materialize(
        partitioned_df.withColumn(_SLICE, spark_partition_id()), "slices"
    )
    return OrderedRows(sliced_df, group_by, order_by)
