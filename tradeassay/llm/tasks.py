"""Run array code in Spark's Python workers, on blocks of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeassay.operators.shipping import ship_library

# Number of text bytes or list items processed per block. A larger row gets its own block.
BLOCK_SIZE = 2**20

# Per-worker cache shared across tasks: builder function -> (input digest, built resource).
worker_cache: dict[Callable, tuple[str, object]] = {}


def release_memory() -> None:
    """Return freed memory to the OS; allocators would otherwise hold it while a worker lives."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def clear_worker_cache() -> None:
    """Evict resources cached by earlier jobs, before work that needs all of a worker's memory."""
    worker_cache.clear()
    release_memory()


def blocks(values: pa.Array, size: int = BLOCK_SIZE) -> Iterator[slice]:
    """Split a string, binary or list array into row slices of about ``size`` bytes or items."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    cumulative_sizes = np.cumsum(
        length_fn(values).fill_null(0).to_numpy().astype(np.int64) + 1
    )
    start = 0
    while start < len(values):
        limit = size + (cumulative_sizes[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(cumulative_sizes, limit, "right")))
        yield slice(start, stop)
        start = stop


def apply_in_blocks(
    function: Callable[..., pa.Array],
    result_type: str,
    *columns: Column | str,
    size: int = BLOCK_SIZE,
) -> Column:
    """Apply a function of Arrow arrays to ``columns``, in blocks sized by the first column."""
    ship_library(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch.flatten()
            for block in blocks(arguments[0], size):
                yield function(*(argument[block] for argument in arguments))
                # The pool would otherwise hold its peak allocation while the worker is reused.
                pa.default_memory_pool().release_unused()
        release_memory()

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF a second time.
    return F.arrow_udf(apply, result_type).asNondeterministic()(F.struct(*columns))


def map_partitions(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema,
) -> DataFrame:
    """Ship this library and run ``mapInArrow``, freeing worker memory before and after."""
    ship_library(df.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clear_worker_cache()
        yield from function(batches)
        release_memory()

    return df.mapInArrow(apply, schema)
