"""Pearson correlations between all columns, using pairwise-complete observations.

Thirty columns produce 435 pairs, far more aggregation state than Spark's code generation supports.
A few matrix products per batch give the same sums, and each task emits one small table of partial
aggregates.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, expr, get, lit, when

from splitline.functions.sql_text import sql_array
from splitline.tasks import to_matrix, register_module_by_value

_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "min_a",
    "min_b",
    "max_a",
    "max_b",
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n`` and ``correlation`` per column pair; the latter is null if either is constant on the pair's rows."""
    # Append an all-null row so that every pair is returned, even for empty input.
    null_row = df.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(None), len(columns))
    )
    vectors = df.select(
        sql_array(f"double({name})" for name in columns).alias("cells")
    ).union(null_row)
    partial_moments = vectors.mapInArrow(
        _pair_moments,
        ", ".join(["a int", "b int", *(f"{name} double" for name in _MOMENTS)]),
    )

    # Partial moments are centred on the partition means, so correct for their offset from the global means.
    pair_window = "OVER (PARTITION BY a, b)"
    shifts = (
        f"mean_{x} - try_divide(sum(n * mean_{x}) {pair_window}, sum(n) {pair_window}) AS shift_{x}"
        for x in "ab"
    )
    denominator = " * ".join(
        f"sqrt(sum(squares_{x} + n * shift_{x} * shift_{x}))" for x in "ab"
    )
    pearson = expr(f"try_divide(sum(products + n * shift_a * shift_b), {denominator})")
    both_vary = expr("min(min_a) < max(max_a) AND min(min_b) < max(max_b)")
    names = lit(list(columns))
    return (
        partial_moments.selectExpr("*", *shifts)
        .groupBy("a", "b")
        .agg(
            F.sum("n").cast("long").alias("n"),
            when(both_vary, pearson).alias("correlation"),
        )
        .select(
            get(names, "a").alias("column_a"),
            get(names, "b").alias("column_b"),
            "n",
            "correlation",
        )
    )


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments. Element [a, b] of each matrix describes column a on rows where b is non-null."""
    origin = None
    sums = 0.0
    minima = np.inf
    maxima = -np.inf
    for batch in batches:
        values = to_matrix(batch["cells"])
        if origin is None:
            # Centre on the median to avoid catastrophic cancellation when deriving variance from sums of squares.
            origin = np.ma.median(np.ma.masked_invalid(values), axis=0).filled(0)
        valid_mask = (~np.isnan(values)).astype(np.float64)
        centred = np.nan_to_num(values - origin)
        sums += np.stack(
            [
                valid_mask.T @ valid_mask,
                centred.T @ valid_mask,
                np.square(centred).T @ valid_mask,
                centred.T @ centred,
            ]
        )
        minima = np.minimum(minima, _pair_minima(values))
        maxima = np.maximum(maxima, -_pair_minima(-values))
    if origin is None:
        return
    count, total, squares, products = sums
    offset = total / np.maximum(count, 1)
    mean = offset + origin[:, None]
    squares = squares - total * offset
    products = products - total * offset.T
    a, b = (index.astype(np.int32) for index in np.triu_indices(len(count), 1))
    moments = (
        count,
        mean,
        mean.T,
        squares,
        squares.T,
        products,
        minima,
        minima.T,
        maxima,
        maxima.T,
    )
    yield pa.record_batch(
        [a, b, *(matrix[a, b] for matrix in moments)], names=["a", "b", *_MOMENTS]
    )


def _pair_minima(values: np.ndarray) -> np.ndarray:
    """Compute pairwise minima. Complete rows apply to every pair, so only incomplete rows are reduced per pair."""
    is_complete = ~np.isnan(values).any(axis=1)
    rows = np.vstack(
        [values[~is_complete], values[is_complete].min(axis=0, initial=np.inf)]
    )
    return np.column_stack(
        [np.fmin.reduce(rows[~np.isnan(column)]) for column in rows.T]
    )


register_module_by_value(__name__)
