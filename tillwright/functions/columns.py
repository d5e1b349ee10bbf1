"""Helpers for column references and null handling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    isnull,
    least,
    lit,
    nanvl,
    when,
    zeroifnull,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a source column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark orders NaN above all numbers, but here it means missing."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    if not float_cols:
        return df
    return df.withColumns({name: nanvl(quoted(name), lit(None)) for name in float_cols})


def with_pushdown_barrier(df: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on the named columns so expensive expressions are evaluated once.

    Spark pushes a filter below a projection by inlining the column's expression at every reference.
    It cannot inline through a generator, so a single-element explode prevents this without
    changing the rows.
    """
    for name in names:
        df = df.withColumn(name, explode_outer(array(name)))
    return df


def count_nulls(value: ColumnOrName) -> Column:
    """Aggregate: count the rows where the value is null."""
    return count_if(isnull(value))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Aggregate: sum the value over rows matching the condition, or return 0 if none match."""
    return zeroifnull(F.sum(when(condition, as_column(value))))


def count_distinct_with_null(value: ColumnOrName) -> Column:
    """Aggregate: return the exact distinct count, treating null as one value."""
    return count_distinct(value) + least(count_nulls(value), lit(1))


def count_duplicates(value: ColumnOrName) -> Column:
    """Aggregate: count the rows beyond the first for each value, treating nulls as equal."""
    return count("*") - count_distinct_with_null(value)
