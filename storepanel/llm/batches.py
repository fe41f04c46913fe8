"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Loaded = TypeVar("Loaded")

# Small enough for a slice's intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 20

# Fixed per-row overhead, so that slices of empty values are also bounded.
ROW_BYTES = 64


def batch_udf(func: Callable[..., dict], fields: str) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF that returns a struct with the schema ``fields``.

    ``func`` must return a dict with one array per field. Inputs are sliced so that the first
    argument holds about ``SLICE_BYTES`` per call; a single larger value is never split.
    """
    spark_type = DataType.fromDDL(fields)
    arrow_fields = list(to_arrow_type(spark_type))

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = []
        for start, end in slice_bounds(_sizes(columns[0]), SLICE_BYTES):
            values = func(*(column[start:end] for column in columns))
            arrays = [
                pa.array(values[field.name], field.type) for field in arrow_fields
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, spark_type)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since reused Python workers would retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``target_bytes`` in ``column``, preserving order."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = _sizes(batch[column])
        for start, end in slice_bounds(sizes, min(target_bytes, SLICE_BYTES)):
            buffer.append(batch[start:end])
            buffered_bytes += sizes[start:end].sum()
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def slice_bounds(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, end) of consecutive row slices whose ``sizes`` total about ``target_size``."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // target_size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    )


def broadcast_with_loader(
    spark: SparkSession, content: object, load: Callable[..., Loaded]
) -> Callable[[], Loaded]:
    """Broadcast ``content`` and return a getter that lazily loads it once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"content": content})

    def get_or_load() -> Loaded:
        state = broadcast_state.value
        if "loaded" not in state:
            state["loaded"] = load(state["content"])
        return state["loaded"]

    return get_or_load


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous ranges, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices of all the given ranges, concatenated in order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _sizes(column: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
