"""Helpers for processing Arrow batches with NumPy in slices of bounded size."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Large enough to amortize NumPy's per-call overhead, small enough for its arrays to fit in the CPU cache.
SLICE_BYTES = 256 << 10


def release_unused_memory() -> None:
    """Return freed memory to the OS. Workers outlive their tasks and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def slice_bounds(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (start, stop) row ranges that exceed ``max_bytes`` by at most one text. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return pairwise(
        [*find_run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist(), len(texts)]
    )


def iter_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in slice_bounds(batch[column], max_bytes):
            yield batch[start:stop]
        release_unused_memory()


def make_sliced_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to a text column one slice at a time."""

    def run(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                kernel(texts[start:stop])
                for start, stop in slice_bounds(texts, max_bytes)
            ]
        )
        release_unused_memory()
        return results

    return arrow_udf(run, return_type)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Rebatch input sorted by numeric keys so that no group spans batches. Yield each batch with its group offsets."""
    pending_group = None
    for batch in batches:
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        offsets = find_run_starts(*(rows[key].to_numpy() for key in keys)).tolist()
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        pending_group = rows[offsets[-1] :] if offsets else None
    if pending_group is not None:
        yield pending_group, [0, len(pending_group)]
    release_unused_memory()


def joined(
    texts: Sequence[bytes], separator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by ``separator``. Return the bytes and the start offsets plus the end offset."""
    data = np.frombuffer(separator.join([*texts, b""]), np.uint8)
    return data, lengths_to_offsets([len(text) + len(separator) for text in texts])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert int64 NumPy arrays to an Arrow list array with one row per input array."""
    values = np.concatenate([np.zeros(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]).astype(np.int32), values
    )


def from_list_array(list_array: pa.ListArray) -> list[np.ndarray]:
    """Convert an Arrow list array to zero-copy NumPy views. This is the inverse of `to_list_array`."""
    values = list_array.values.to_numpy()
    return [
        values[start:stop] for start, stop in pairwise(list_array.offsets.to_pylist())
    ]
