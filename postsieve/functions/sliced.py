"""Run Python UDFs on slices of a few megabytes to keep worker memory bounded regardless of input size."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

SLICE_BYTES = 4 << 20
# Smaller limit for UDFs that convert their input to Python objects, which use several times more memory.
OBJECT_SLICE_BYTES = 1 << 19
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sizes_of(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list. Nulls and other types count as 0."""
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        return pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    if values.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return np.zeros(len(values), np.int64)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is less than ``limit``."""
    start_indices = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*start_indices.tolist(), len(sizes)])
    )


def sliced_udf(
    func: Callable[..., pa.Array], return_type: DataType | str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` on about ``limit`` bytes at a time, regardless of session batch size."""

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        with _manage_worker_memory():
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for row_slice in slice_by_size(sum(map(sizes_of, columns)), limit):
                    yield func(*(column[row_slice] for column in columns))

    run.__name__ = getattr(func, "__name__", run.__name__)
    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(run, return_type)


def map_batches(
    df: DataFrame, transform: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to large values, with the same batch size cap and memory management as ``sliced_udf``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _manage_worker_memory():
            yield from transform(batches)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run, schema)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless it is already configured.

    Spark keeps several off-heap copies of each batch, and a batch of 10,000 documents is large.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


@contextmanager
def _manage_worker_memory() -> Iterator[None]:
    """Use the system allocator so that Arrow and NumPy can reuse each other's freed memory.

    Unused memory is released on exit because Python workers are reused across tasks.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    pa.system_memory_pool().release_unused()
