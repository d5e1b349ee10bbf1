"""Read CSV extracts with one record per line and validate them against the declared schema.

Spark's CSV reader reports neither empty lines nor why a record is malformed, so the lines are read
as text and parsed here.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from tillwright import schema
from tillwright.functions.columns import with_pushdown_barrier
from tillwright.functions.dates import PLAIN_DECIMAL, infer_cell_kind, parse_date
from tillwright.functions.labels import first_matching_label

HEADER = ",".join(schema.BUSINESS_COLUMNS)

# Matches a field and its trailing comma. Quotes are escaped by doubling; backslashes are literal.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'
_NUMBER_PATTERNS = {"bigint": r"^-?\d+\z", "double": PLAIN_DECIMAL}


def read_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of all CSV files under a folder. Large files are split across tasks."""
    lines_df = spark.read.text(
        folder, pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    # The ids derive from fixed file splits, so they are stable across task retries.
    return lines_df.select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        col("value").alias("line_text"),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse non-header lines into a ``status`` and typed columns, which are null unless ``ok``.

    The status is ``field_count`` for a wrong number of fields or malformed quoting, and
    ``bad_number`` if a numeric field contains anything but a plain number that fits its type.
    """
    records_df = lines_df.where(col("line_text") != HEADER)
    split_df = with_pushdown_barrier(
        records_df.withColumn("_fields", _split_fields(col("line_text"))), "_fields"
    )
    split_df = with_pushdown_barrier(
        split_df.withColumn("_texts", transform("_fields", _unquote)), "_texts"
    )

    typed_cols, has_bad_number = {}, lit(False)
    for index, (name, dtype) in enumerate(schema.BUSINESS_COLUMNS.items()):
        typed_cols[name] = text = get("_texts", index)
        if name == "transaction_date":
            typed_cols[name] = parse_date(text, infer_cell_kind(text))
        elif dtype in _NUMBER_PATTERNS:
            typed_cols[name] = when(text.rlike(_NUMBER_PATTERNS[dtype]), text).try_cast(
                dtype
            )
            has_bad_number |= isnotnull(text) & isnull(typed_cols[name])

    # Splitting stops at malformed quoting, so the rejoined fields then differ from the line.
    round_trips = array_join("_fields", ",") == col("line_text")
    is_well_formed = round_trips & (size("_fields") == len(typed_cols))
    status = first_matching_label(
        {"field_count": ~is_well_formed, "bad_number": has_bad_number}, "ok"
    )
    is_ok = col("status") == "ok"
    return with_pushdown_barrier(
        split_df.withColumn("status", status), "status"
    ).select(
        *schema.CSV_LINE_COLUMNS,
        "status",
        *(when(is_ok, value).alias(name) for name, value in typed_cols.items()),
    )


def _split_fields(line: Column) -> Column:
    quote_aware = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), quote_aware).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
