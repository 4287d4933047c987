"""Row numbers, running totals and latest-row deduplication for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from splitline.operators.hints import broadcast_if_small
from splitline.sources.scratch import checkpoint


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **amounts: Column,
) -> DataFrame:
    """For each amount, add its inclusive running total as ``<name>`` and its group total as ``<name>_total``.

    A window over ``keys`` would sort each group in a single task. Instead, the rows are range-partitioned
    by the sort order, each partition is summed independently, and only the partition totals are combined
    to compute the offsets. ``keys`` must not be null, and ``order_by`` must be unique within a group.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            "_range",
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )

    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        f"_own_{name}": F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    # The window leaves the rows sorted for a sort-merge join. Without the hint, Spark may underestimate their size
    # and broadcast them.
    joined = partitioned.withColumns(local_sums).join(
        offsets.hint("merge"), [*keys, "_range"]
    )
    return joined.withColumns(
        {name: col(name) + col(f"_own_{name}") for name in amounts}
    ).drop("_range", *local_sums)


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the one-based row number within each group as ``place`` and the group size as ``place_total``.

    Works like `with_running_totals`, but rows are numbered as each partition is sorted, so they are shuffled only once.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    id_columns = {"_range": spark_partition_id(), "_no": monotonically_increasing_id()}
    partitioned = checkpoint(sorted_df.withColumns(id_columns))
    sizes = partitioned.groupBy(*keys, "_range").agg(
        count("*").alias("_size"), F.max("_no").alias("_last")
    )
    group_window = Window.partitionBy(*keys)
    offset = F.sum("_size").over(group_window.orderBy("_range")) - col("_last")
    offsets = sizes.select(
        *keys,
        "_range",
        offset.alias("place"),
        F.sum("_size").over(group_window).alias("place_total"),
    )
    joined = partitioned.join(broadcast_if_small(offsets), [*keys, "_range"])
    return joined.withColumn("place", col("place") + col("_no")).drop("_range", "_no")


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` for each key, plus any ``aggregates`` over all the key's rows.

    This uses an aggregation rather than a window, so every task reduces a key to one row before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("newest")
    # Spark uses a sort-based aggregation here, which is fastest if the first key rarely ties. The keys are reversed
    # because the last one is the most granular.
    grouped = df.groupBy(*reversed(keys)).agg(
        latest, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return grouped.select(*keys, "newest.*", *aggregates)
