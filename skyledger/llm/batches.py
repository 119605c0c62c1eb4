"""Helpers for running NumPy code over a text column in chunks of bounded size."""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyledger.session import limit_arrow_batch_size

# Intermediate arrays are tens of times larger than their text, and are fastest in the CPU cache.
CHUNK_BYTES = 1 << 18


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that passes whole texts to `func` in chunks of about `chunk_bytes`.

    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, pieces(batch, chunk_bytes))

    return lambda text: map_chunks(F.make_valid_utf8(text))


def pieces(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of `texts`, each exceeding `chunk_bytes` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[row_slice] for row_slice in slice_by_size(sizes, chunk_bytes))


def iter_passages(
    texts: Iterable[AnyStr], boundary: re.Pattern[AnyStr], size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[AnyStr]]]:
    """Yield passage groups, splitting long texts at the first `boundary` after `size` characters.

    Each group holds one passage from each text in its slice. Every split ends the current group.
    """
    first_idx, group = 0, []
    for idx, text in enumerate(texts):
        start = 0
        while len(text) > start + size and (
            match := boundary.search(text, start + size)
        ):
            yield slice(first_idx, idx + 1), [*group, text[start : match.start()]]
            first_idx, group, start = idx, [], match.start()
        group.append(text[start:])
    if group:
        yield slice(first_idx, first_idx + len(group)), group


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `target_bytes` of `text` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 1
        for row_slice in slice_by_size(sizes, target_bytes):
            if buffer and buffered_bytes + sizes[row_slice].sum() > target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
    if buffer:
        yield pa.concat_batches(buffer)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split a sequence wherever its cumulative size crosses a multiple of `target_size`."""
    _, starts = np.unique(offsets(sizes)[:-1] // target_size, return_index=True)
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(sizes)])
    ]


def offsets(sizes) -> np.ndarray:
    """Return the start offsets of contiguous items of these sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and position of every element in the given ranges."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - offsets(counts)[:-1])[range_ids],
    )


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of True values in `mask`."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def build_list_array(
    sizes, values: pa.Array, null_mask: pa.Array | None = None
) -> pa.ListArray:
    """Build a list array by splitting `values` into consecutive rows of the given `sizes`."""
    return pa.ListArray.from_arrays(
        pa.array(offsets(sizes), pa.int32()), values, mask=null_mask
    )


def build_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from NumPy or Arrow arrays of equal length."""
    arrays = [
        arr if isinstance(arr, pa.Array) else pa.array(arr) for arr in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def pack_arrays(sizes, values: np.ndarray) -> pa.BinaryArray:
    """Like `build_list_array`, but pack each row into one binary value that is opaque to Spark."""
    byte_offsets = (offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpack_arrays(
    packed: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Invert `pack_arrays`, returning the row sizes and the flattened values."""
    values = np.frombuffer(b"".join(packed.to_pylist()), dtype)
    return pc.binary_length(packed).to_numpy() // values.itemsize, values
