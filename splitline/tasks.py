"""Helpers for running NumPy code inside Spark tasks."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def sum_over_tasks(
    df: DataFrame, reduce_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Reduce each partition to a fixed-length vector, then sum the vectors element-wise in Spark."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = reduce_partition(batches)
        yield pa.record_batch({"position": np.arange(len(vector)), "value": vector})

    totals_df = (
        df.mapInArrow(map_partition, "position bigint, value double")
        .groupBy("position")
        .sum("value")
    )
    return totals_df.toArrow().sort_by("position").column(1).to_numpy()


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric arrays to a float64 matrix, mapping null to NaN."""
    combined = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return (
        combined.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(combined), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array. The inverse of `to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def factorize(values: pa.ChunkedArray) -> np.ndarray:
    """Encode values as zero-based integer codes, one per distinct value (including null)."""
    return (
        values.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )


register_module_by_value(__name__)
