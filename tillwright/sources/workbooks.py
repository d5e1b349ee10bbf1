"""Read collections of XLSX workbooks into DataFrames.

Executors parse the files into *sheet rows*; all later steps are column expressions. Files are not
splittable, but the format limits a sheet to about a million rows and the rows are streamed.

Each workbook produces these sheet rows:

* one row with a null ``sheet_name``, whose ``error`` gives the reason if the file is unreadable;
* one header row per sheet with ``row_seq`` 1, even if the sheet is empty;
* one row for each stored data row.

A sheet's header is resolved once into *slots* (array indexes): first the sheet's declared columns
in schema order, then any extra columns. Row 1 has the ``names`` and ``positions`` of the slots,
with null for a missing declared column. Data rows have the ``kinds`` and ``texts`` of their cells
by slot, and repeat only the names of the extra columns, in ``extra_names``.
"""

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    get,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwright import schema
from tillwright.functions.dates import PLAIN_DECIMAL
from tillwright.session import micro_batch_bytes, register_pickle_by_value
from tillwright.sources.xlsx import UnreadableWorkbookError, Workbook
from tillwright.storage.files import Location

register_pickle_by_value(__name__)

# Placeholder strings that users and tools enter for missing values.
NULL_MARKERS = ("NA", "N/A", "n/a", "#N/A", "NULL", "null", "None", "NaN", "nan")
# The required sheets, each with its declared columns.
SHEET_COLUMNS = {
    schema.CATALOGUE: schema.CATALOGUE_COLUMNS,
    **dict.fromkeys(schema.EXTRACTS, schema.BUSINESS_COLUMNS),
}

_SHEET_ROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "error": pa.string(),
        "sheet_position": pa.int32(),
        "sheet_name": pa.string(),
        "row_seq": pa.int64(),
        "positions": pa.list_(pa.int32()),
        "names": pa.list_(pa.string()),
        "extra_names": pa.list_(pa.string()),
        "kinds": pa.list_(pa.string()),
        "texts": pa.list_(pa.string()),
    }
)
_ROWS_PER_BATCH = 4096
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_[^/=]*(/|$))")
_FILE_OPTIONS = {"pathGlobFilter": "*.[xX][lL][sS][xX]", "recursiveFileLookup": "true"}
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every XLSX file under a folder, one row per workbook. The id is a hash of the path."""
    return read_listed_workbooks(spark, folder).union(
        read_unlisted_workbooks(spark, folder)
    )


def read_listed_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the workbooks in a folder that are visible to Spark's file source."""
    return _as_workbooks(
        spark.read.load(folder, "binaryFile", **_FILE_OPTIONS).where("length > 0")
    )


def watch_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the workbooks that :func:`read_listed_workbooks` reads.

    Files must be fully written before they are moved into the folder.
    """
    reader = spark.readStream.options(
        **_FILE_OPTIONS, maxBytesPerTrigger=micro_batch_bytes(spark)
    )
    return _as_workbooks(
        reader.load(folder, "binaryFile", _FILE_SCHEMA).where("length > 0")
    )


def read_unlisted_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the workbooks that Spark skips: empty files and hidden paths (``_`` or ``.`` prefix).

    Executors list and read the files, with top-level entries hash-partitioned across tasks.
    """
    root = Location(spark, folder).qualified()
    num_tasks = spark.sparkContext.defaultParallelism

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(quote(root, safe="/:@"))
        bucket_ids = {
            bucket_id for batch in batches for bucket_id in batch["id"].to_pylist()
        }
        for entry in fs.get_file_info(FileSelector(root_path)):
            if zlib.crc32(entry.path.encode()) % num_tasks not in bucket_ids:
                continue
            selector = FileSelector(entry.path, recursive=True, allow_not_found=True)
            for file in [entry] if entry.is_file else fs.get_file_info(selector):
                rel_path = file.path.removeprefix(root_path)
                is_workbook = file.is_file and rel_path.lower().endswith(".xlsx")
                if is_workbook and (
                    not file.size or _HIDDEN_PATH_PATTERN.search(rel_path)
                ):
                    with fs.open_input_file(file.path) as stream:
                        arrays = [
                            [root + rel_path],
                            [file.mtime],
                            [file.size],
                            [stream.read()],
                        ]
                    yield pa.record_batch(
                        arrays, ["path", "modificationTime", "length", "content"]
                    )

    return _as_workbooks(
        spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
            scan_partition, _FILE_SCHEMA
        )
    )


def parse_sheet_rows(
    workbooks_df: DataFrame, headers_only: bool = False, only: Sequence[str] = ()
) -> DataFrame:
    """Parse workbooks into sheet rows. An unreadable file yields an error row instead of failing.

    If ``only`` is given, those columns are the slots of every sheet and other cells are dropped.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            _unpack_workbook(workbook_id.as_py(), content.as_py(), headers_only, only)
            for batch in batches
            for workbook_id, content in zip(*batch.columns)
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _SHEET_ROW_SCHEMA)

    files_df = workbooks_df.select("workbook_id", "file_bytes")
    # Parsing costs far more per byte than scanning, so too few input files would leave cores idle.
    parallelism = workbooks_df.sparkSession.sparkContext.defaultParallelism
    if len(files_df.inputFiles()) < parallelism:
        files_df = files_df.repartition(parallelism, "workbook_id")
    return files_df.mapInArrow(parse_partition, from_arrow_schema(_SHEET_ROW_SCHEMA))


def is_null_cell(text: Column) -> Column:
    """Return true for missing, empty or error cells, and for null markers."""
    return isnull(text) | text.isin(*NULL_MARKERS)


def extract_transaction_rows(rows_df: DataFrame) -> DataFrame:
    """Return the transaction sheets' data rows with the declared columns and ``date_kind``.

    Cells in undeclared columns are kept in ``extra_cells`` as ``(name, kind, text)``.
    """
    slot = list(schema.BUSINESS_COLUMNS).index("transaction_date")
    date_kind = when(is_null_cell(get("texts", slot)), "null").otherwise(
        get("kinds", slot)
    )
    return _filter_data_rows(rows_df, schema.EXTRACTS).select(
        "workbook_id",
        "sheet_name",
        "row_seq",
        *_typed_columns(schema.BUSINESS_COLUMNS),
        date_kind.alias("date_kind"),
        _extra_cells(schema.BUSINESS_COLUMNS).alias("extra_cells"),
    )


def extract_product_rows(rows_df: DataFrame) -> DataFrame:
    """Return the product sheets' data rows with the declared columns."""
    products_df = _filter_data_rows(rows_df, [schema.CATALOGUE])
    return products_df.select(
        "workbook_id", "row_seq", *_typed_columns(schema.CATALOGUE_COLUMNS)
    )


def cell_values() -> Column:
    """Return a data row's cell values as an array of strings in slot order.

    Declared columns are first cast to their schema type, and null markers become null.
    """
    values = lit(None)
    for columns in (schema.BUSINESS_COLUMNS, schema.CATALOGUE_COLUMNS):
        typed = array(*(column.cast("string") for column in _typed_columns(columns)))
        raw_extras = F.slice("texts", len(columns) + 1, size("texts"))
        extras = transform(raw_extras, lambda text: when(~is_null_cell(text), text))
        sheets = [
            name
            for name, sheet_columns in SHEET_COLUMNS.items()
            if sheet_columns == columns
        ]
        values = when(col("sheet_name").isin(sheets), concat(typed, extras)).otherwise(
            values
        )
    return values


def _as_workbooks(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "shiftrightunsigned(xxhash64(path), 1) AS workbook_id",
        "path AS file_name",
        "CAST(modificationTime AS TIMESTAMP_NTZ) AS uploaded_at",
        "content AS file_bytes",
    )


def _unpack_workbook(
    workbook_id: int, content: bytes, headers_only: bool, only: Sequence[str]
) -> Iterator[dict]:
    try:
        workbook = Workbook(content)
    except UnreadableWorkbookError as error:
        yield {"workbook_id": workbook_id, "error": str(error)}
        return
    yield {"workbook_id": workbook_id}
    for position, name in enumerate(workbook.sheets, start=1):
        rows = workbook.rows(name)
        peeked = list(islice(rows, 1))
        header = {column: text for column, (_, text) in dict(peeked).get(1, {}).items()}
        column_by_name = {text: column for column, text in reversed(header.items())}
        declared_cols = [
            column_by_name.get(text) for text in only or SHEET_COLUMNS.get(name, ())
        ]
        extra_cols = (
            [] if only else [column for column in header if column not in declared_cols]
        )
        slots = declared_cols + extra_cols
        sheet = {
            "workbook_id": workbook_id,
            "sheet_position": position,
            "sheet_name": name,
        }
        yield sheet | {
            "row_seq": 1,
            "positions": slots,
            "names": list(map(header.get, slots)),
        }
        sheet["extra_names"] = (
            [header[column] for column in extra_cols] if declared_cols else []
        )
        for row_num, cells in () if headers_only else chain(peeked, rows):
            if row_num > 1:
                slot_cells = [cells.get(column, (None, None)) for column in slots]
                kinds = [kind for kind, _ in slot_cells]
                texts = [text for _, text in slot_cells]
                yield sheet | {"row_seq": row_num, "kinds": kinds, "texts": texts}


def _filter_data_rows(rows_df: DataFrame, sheet_names: Sequence[str]) -> DataFrame:
    return rows_df.where(col("sheet_name").isin(*sheet_names) & (col("row_seq") > 1))


def _typed_columns(columns: Mapping[str, str]) -> Iterator[Column]:
    for slot, (name, dtype) in enumerate(columns.items()):
        text = get("texts", slot)
        is_valid = (
            ~is_null_cell(text) if dtype == "string" else text.rlike(PLAIN_DECIMAL)
        )
        yield when(is_valid, text).try_cast(dtype).alias(name)


def _extra_cells(declared_cols: Mapping[str, str]) -> Column:
    def build_cell(name: Column, index: Column) -> Column:
        kind, text = (
            get(field, index + len(declared_cols)) for field in ("kinds", "texts")
        )
        value = when(~is_null_cell(text), text)
        cell = struct(name.alias("name"), kind.alias("kind"), value.alias("text"))
        return when(~name.isin(*declared_cols), cell)

    return array_compact(transform("extra_names", build_cell))
