"""Lossless CSV I/O: null is written as an empty field and an empty string as ``""``."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so cap the rows per file to keep reads parallel.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame as CSV to a new folder, with a header in every file."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch or malformed record."""
    # By default the reader also parses "" as null. A random nullValue sentinel prevents that.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=uuid4().hex)
    return reader.csv(
        folder, schema, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
