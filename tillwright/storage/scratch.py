"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a table truncates its lineage, and the data survives executor loss. Unlike a checkpointed
RDD it is columnar and has a known size, so later steps can prune columns and pick a join strategy.
"""

import atexit
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tillwright.errors import TillwrightError
from tillwright.storage.files import Location, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_process_folders: dict[str, OwnFolder] = {}
_lock = threading.Lock()
_scratch_scope: ContextVar[list[OwnFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Return a new folder accessible to all executors. It is removed when this process exits."""
    shared_path = _get_shared_path(spark)
    with _lock:
        if shared_path not in _process_folders:
            _process_folders[shared_path] = Location(spark, shared_path).new_folder(
                "tillwright"
            )
            atexit.register(_remove_quietly, _process_folders[shared_path])
    folder = _process_folders[shared_path].new_folder(prefix)
    if (scoped_folders := _scratch_scope.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit.

    Use for work whose results are published, so that no DataFrame reads from scratch afterwards.
    """
    scoped_folders: list[OwnFolder] = []
    token = _scratch_scope.set(scoped_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scoped_folders:
            _remove_quietly(folder)


def materialize(
    df: DataFrame, prefix: str, partition_by: str | None = None
) -> DataFrame:
    """Eagerly write a DataFrame to scratch space and read it back, so it is computed only once."""
    return write_and_read(
        df, create_scratch_folder(df.sparkSession, prefix), partition_by
    )


def write_and_read(
    df: DataFrame, folder: Location, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The folder must not exist yet."""
    df.write.parquet(folder.path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _get_shared_path(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise TillwrightError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors share"
    )


def _remove_quietly(folder: OwnFolder) -> None:
    # The JVM may shut down before the Python interpreter does.
    with suppress(Py4JError, OSError):
        folder.remove()
