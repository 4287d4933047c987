"""Optimizer controls: size-based join hints and a predicate pushdown barrier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DatetimeType,
    NumericType,
    StringType,
    StructField,
)

from splitline.sources.scratch import checkpoint_with_aggregate

MAX_BROADCAST_BYTES = 16 << 20


def broadcast_if_small(summary_df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate that will be joined back to its source, and add a join hint based on its size.

    A small aggregate is broadcast to avoid shuffling the source by a potentially skewed key. A large one
    uses a sort-merge join, where adaptive query execution splits skewed partitions.
    """
    return _apply_join_hint(
        *checkpoint_with_aggregate(summary_df, _estimate_total_bytes(summary_df))
    )


def with_join_hint(stored: DataFrame) -> DataFrame:
    """Like `broadcast_if_small`, for a DataFrame that is already materialized and cheap to scan twice."""
    return _apply_join_hint(
        stored, stored.agg(_estimate_total_bytes(stored)).first()[0]
    )


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters read instead of recomputing.

    Predicate pushdown inlines a projection's expressions into the filter, which would parse the
    same text many times. The optimizer can't push a filter on a generator's output below the generator.
    """
    return df.withColumn(name, explode(array(value)))


def _apply_join_hint(stored: DataFrame, n_bytes: int | None) -> DataFrame:
    return (
        broadcast(stored)
        if (n_bytes or 0) <= MAX_BROADCAST_BYTES
        else stored.hint("merge")
    )


def _estimate_total_bytes(df: DataFrame) -> Column:
    return F.sum(
        sum(map(_variable_length_bytes, df.schema), lit(8 * (len(df.columns) + 1)))
    )


def _variable_length_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, NumericType | BooleanType | DatetimeType):
        return 0
    value = col(field.name)
    is_string_or_binary = isinstance(field.dataType, StringType | BinaryType)
    return coalesce(
        octet_length(value if is_string_or_binary else value.cast("string")), lit(0)
    ).cast("long")
