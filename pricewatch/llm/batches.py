"""Helpers for passing text to Python UDFs in size-bounded batches."""

import ctypes
import platform
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

BATCH_BYTES = 1 << 20

# glibc mallopt settings: M_TRIM_THRESHOLD (-1) limits retained free memory, and M_MMAP_THRESHOLD
# (-3) limits the size of blocks allocated from the heap.
_ALLOCATOR_OPTIONS = {-1: 512 << 20, -3: 32 << 20}


def utf8(text: Column | str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    text: Column | str,
    batch_fn: Callable[[list[bytes]], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``batch_fn`` to batches of UTF-8 texts in an Arrow UDF, producing one value per row.

    Only the text column is serialized to Python; all other columns stay in the JVM.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        configure_allocator()
        for texts in batches:
            for row_slice in slice_texts_by_bytes(texts, batch_bytes):
                yield batch_fn(texts[row_slice].to_pylist())

    return arrow_udf(process_batches, return_type)(utf8(text))


def configure_allocator() -> None:
    """Configure the worker's allocator to reuse memory across batches.

    By default, large arrays are released to the OS immediately, so the next batch incurs a page
    fault for every page. On a virtual machine, this can cost more than the computation itself.
    """
    if platform.libc_ver()[0] == "glibc":
        pa.set_memory_pool(pa.system_memory_pool())
        for option, value in _ALLOCATOR_OPTIONS.items():
            ctypes.CDLL(None).mallopt(option, value)


def slice_texts_by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a text array into contiguous slices of roughly ``limit`` bytes."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size, excluding their last row, is below ``limit``."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def struct_array(**fields: object) -> pa.StructArray:
    """Build an Arrow struct array from one sequence of values per field."""
    return pa.record_batch(fields).to_struct_array()
