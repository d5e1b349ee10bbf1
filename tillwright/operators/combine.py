"""Union transaction tables and split them by source.

DataFrames are unordered, so unioned rows record their input order in ``ARRIVAL_COLUMNS``:
extracts in the order given, each ordered by ``row_seq``, then the feed by batch and record.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from tillwright import schema
from tillwright.functions.dates import infer_cell_kind

BATCH = "_batch_no"
ARRIVAL_COLUMNS = ("_source_rank", BATCH, "row_seq")
HELPER_COLUMNS = (*ARRIVAL_COLUMNS, "date_kind")

_FEED_SOURCE_RANK = 2**31 - 1


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def tagged_union(
    tables: Mapping[str, DataFrame], tag_column: str = "source"
) -> DataFrame:
    """Union tables, prepending a ``tag_column`` that holds each row's table name."""
    return union_by_name(
        df.drop(tag_column).select(lit(name).alias(tag_column), "*")
        for name, df in tables.items()
    )


def split_by_source(df: DataFrame, sources: Iterable[str]) -> dict[str, DataFrame]:
    """Split into one table per listed source and drop ``source``. Other sources are excluded."""
    return {name: df.where(col("source") == name).drop("source") for name in sources}


def union_extracts(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Union the raw extracts, adding ``source`` and the arrival order columns."""
    return tagged_union(
        {
            name: _with_date_kind(extract).withColumns(
                {"_source_rank": lit(rank), BATCH: lit(0)}
            )
            for rank, (name, extract) in enumerate(extracts.items())
        }
    )


def rank_sources(df: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Add the arrival order columns of :func:`union_extracts` to a table that has ``source``."""
    rank = array_position(lit(list(sources)), col("source")).cast("int") - 1
    return df.withColumns({"_source_rank": rank, BATCH: lit(0)})


def feed_as_raw_rows(feed: DataFrame) -> DataFrame:
    """Convert feed records to the unioned extract schema; ``record_id`` becomes ``row_seq``."""
    source_columns = {
        "source": lit(schema.FEED),
        "_source_rank": lit(_FEED_SOURCE_RANK),
    }
    return (
        feed.withColumns(source_columns)
        .withColumnsRenamed({"batch_no": BATCH, "record_id": "row_seq"})
        .drop("recorded_at", "received_at")
    )


def append_feed(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Append feed records to the unioned extracts."""
    return union_by_name([raw, feed_as_raw_rows(feed)])


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed on ``record_id``. Duplicates are identical, so any one can be kept."""
    return feed.dropDuplicates(["record_id"])


def _with_date_kind(extract: DataFrame) -> DataFrame:
    if "date_kind" in extract.columns:
        return extract
    with_string_dates = extract.withColumn(
        "transaction_date", col("transaction_date").cast("string")
    )
    return with_string_dates.withColumn("date_kind", infer_cell_kind())
