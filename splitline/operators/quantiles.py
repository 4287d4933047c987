"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task, so it is used only after
checking that the cardinality is low. Otherwise quantiles are found by selection: values are counted
per bucket, and only the few buckets that contain a target rank are sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, log1p, percentile, signum, when

from splitline.functions.conditions import any_of
from splitline.operators.hints import broadcast_if_small
from splitline.sources.scratch import checkpoint

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
MAX_VALUES_PER_TASK = 200_000

# Log-scale buckets, about 0.02% of the value wide: the range need not be known, and outliers don't widen them.
_BUCKETS_PER_LOG_UNIT = 4096


def unpivot_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], keep_nulls: bool = False
) -> DataFrame:
    """Unpivot numeric columns into one row of ``keys``, ``column_no`` and ``value`` per cell."""
    cast_exprs = ", ".join(f"double({column})" for column in columns)
    unpivoted = df.selectExpr(
        *keys, f"posexplode(array({cast_exprs})) AS (column_no, value)"
    )
    return unpivoted if keep_nulls else unpivoted.filter("value IS NOT NULL")


def column_name(columns: Sequence[str]) -> Column:
    """Map ``column_no`` to its column name."""
    names = ", ".join(f"'{column}'" for column in columns)
    return expr(f"array({names})[column_no] AS column_name")


def value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Count the occurrences of each value, returning ``keys``, ``column_name``, ``value`` and ``weight``.

    Times and paces repeat heavily, so the result is usually far smaller than the input. It is
    checkpointed so that multi-pass statistics can reuse it. For pre-aggregated input, pass the
    count column as ``weight``.
    """
    unpivoted = unpivot_columns(df, [*keys, f"{weight} AS weight"], columns)
    counts = unpivoted.groupBy(*keys, "column_no", "value").agg(
        F.sum("weight").alias("weight")
    )
    return checkpoint(counts.select(*keys, column_name(columns), "value", "weight"))


def values_at_ranks(
    counts: DataFrame, keys: Sequence[str], bucket: Column, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's size ``n`` and the ``value`` at each rank, or null if the rank is out of range.

    Args:
        counts: Rows of non-null ``keys``, a ``value`` and its ``weight``.
        bucket: A monotonically non-decreasing expression of ``value``.
        ranks: One-based ranks as expressions of ``n``, keyed by output column name.
    """

    def sum_preceding_weight(window: Window) -> Column:
        return F.sum("weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("weight")

    contains_rank = {
        name: expr(f"{name} > below AND {name} <= below + weight") for name in ranks
    }
    bucketed = counts.select(*keys, bucket.alias("bucket"), "value", "weight")
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "bucket")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "below": sum_preceding_weight(group_window.orderBy("bucket")),
                "n": F.sum("weight").over(group_window),
            }
        )
        .withColumns(dict(ranks))
        .filter(any_of(contains_rank.values()))
        .drop("weight")
    )
    return (
        bucketed.join(broadcast_if_small(target_buckets), [*keys, "bucket"])
        .withColumn(
            "below",
            col("below")
            + sum_preceding_weight(
                Window.partitionBy(*keys, "bucket").orderBy("value")
            ),
        )
        .groupBy(*keys, "n")
        .agg(
            *(
                F.max(when(condition, col("value"))).alias(name)
                for name, condition in contains_rank.items()
            )
        )
    )


def compute_quartiles(
    counts: DataFrame,
    keys: Sequence[str],
    transform: Callable[[str], Column] = col,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute ``n`` and the linearly interpolated ``q1``, ``q2`` and ``q3`` per group and column of `value_counts`.

    Pass ``transform`` to get the quartiles of a monotonically increasing function of the values
    instead; it is called with the name of a value column.
    """
    series_keys = [*keys, "column_name"]
    if (
        counts.groupBy(*series_keys)
        .count()
        .filter(col("count") > max_values_per_task)
        .isEmpty()
    ):
        percentiles = percentile(
            transform("value"), list(QUARTILES.values()), col("weight")
        ).alias("found")
        exprs = (f"found[{index}] AS {name}" for index, name in enumerate(QUARTILES))
        return (
            counts.groupBy(*series_keys)
            .agg(F.sum("weight").alias("n"), percentiles)
            .selectExpr(*series_keys, "n", *exprs)
        )
    return _quartiles_by_selection(counts, series_keys, transform)


def _quartiles_by_selection(
    counts: DataFrame, keys: Sequence[str], transform: Callable[[str], Column]
) -> DataFrame:
    value = col("value")
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    ranks = {
        f"{name}_{rounding}": expr(f"{rounding}((n - 1) * {fraction}D) + 1")
        for name, fraction in QUARTILES.items()
        for rounding in ("floor", "ceil")
    }
    rank_values = values_at_ranks(counts, keys, bucket, ranks).withColumns(
        {name: transform(name) for name in ranks}
    )
    interpolated = (
        f"{name}_floor + ({name}_ceil - {name}_floor) * ((n - 1) * {fraction}D % 1) AS {name}"
        for name, fraction in QUARTILES.items()
    )
    return rank_values.selectExpr(*keys, "n", *interpolated)
