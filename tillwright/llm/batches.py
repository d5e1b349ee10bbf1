"""Arrow UDF helpers for processing whole documents with NumPy."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Large enough to amortise NumPy call overhead, small enough to fit in the CPU cache.
_BATCH_BYTES = 2**17


def per_document_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with the :func:`values` of each document."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(values, columns))), arrow_type)

    return arrow_udf(process_batch, spark_type)


def per_batch_udf(
    func: Callable[[list[bytes]], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``func`` on batches of texts, returning one value per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(map(func, _batch_texts(values(texts)))))

    return arrow_udf(process_batch, DataType.fromDDL(return_type))


def values(column: pa.Array) -> Iterator:
    """Iterate over values lazily to avoid copying the whole batch. Lists become NumPy arrays."""
    if pa.types.is_list(column.type):
        return (item.values.to_numpy() for item in column)
    return (item.as_py() for item in column)


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of lists of length ``width`` to a 2D array with one row per list."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), width)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object, pickled by value so executors need not install its class."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(value)))


def _batch_texts(texts: Iterator[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for text in texts:
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(text)
        batch_bytes += len(text)
    yield batch


class _PickledByValue(bytes):
    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)
