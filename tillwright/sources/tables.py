"""Read and validate the Parquet input tables in a folder."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64

from tillwright import schema
from tillwright.errors import InputError
from tillwright.functions.columns import nan_to_null
from tillwright.session import map_concurrently
from tillwright.storage.files import Location

# Tables not listed here are validated against the extract schema.
_REQUIRED_COLUMNS = {
    schema.CATALOGUE: schema.CATALOGUE_COLUMNS,
    schema.CATALOGUE_UPDATES: schema.UPDATE_COLUMNS,
    schema.FEED: schema.FEED_COLUMNS,
    schema.WORKBOOKS: schema.WORKBOOK_COLUMNS,
    schema.CSV_LINES: schema.CSV_LINE_COLUMNS,
}


class InputFolder:
    """A folder that stores each table as a ``<name>.parquet`` file or subfolder.

    ``extract_names`` lists the transaction extracts, highest priority first. Required columns are
    validated when a table is first loaded, and NaN is read as null. ``elsewhere`` overrides the
    paths of tables stored outside the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        extract_names: Sequence[str] = schema.EXTRACTS,
        elsewhere: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.extract_names = tuple(extract_names)
        self._folder = Location(spark, path)
        self._elsewhere = dict(elsewhere or {})
        self._opened: dict[str, DataFrame] = {}

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """Load the named tables. A single error lists all missing tables or all missing columns."""
        to_load = [name for name in names if name not in self._opened]
        missing_tables = sorted(
            name for name in to_load if not self._location(name).exists()
        )
        if missing_tables:
            raise InputError(
                f"missing tables in {self._folder.path}: {', '.join(missing_tables)}"
            )
        loaded = dict(zip(to_load, map_concurrently(self.spark, self._open, to_load)))
        missing_columns = [
            f"{name}.{column}"
            for name, df in loaded.items()
            for column in _REQUIRED_COLUMNS.get(name, schema.EXTRACT_COLUMNS)
            if column not in df.columns
        ]
        if missing_columns:
            raise InputError(f"missing columns: {', '.join(missing_columns)}")
        self._opened.update(loaded)
        return {name: self._opened[name] for name in names}

    def table(self, name: str) -> DataFrame:
        """Load a single table by name."""
        return self.tables(name)[name]

    def extracts(self) -> dict[str, DataFrame]:
        """Load the extracts, keyed by name in priority order."""
        return self.tables(*self.extract_names)

    def fingerprint(self, names: Iterable[str]) -> str:
        """Return a hash that changes when a file in these tables is added, removed or rewritten."""
        paths = [self._location(name).path for name in names]
        files_df = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        metadata_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files_df.agg(
            F.hex(xxhash64(metadata_hash, lit(",".join(paths))))
        ).first()[0]

    def _location(self, name: str) -> Location:
        if name in self._elsewhere:
            return Location(self.spark, self._elsewhere[name])
        return self._folder / f"{name}.parquet"

    def _open(self, name: str) -> DataFrame:
        return nan_to_null(self.spark.read.parquet(self._location(name).path))
