"""Overall, gender and age class rankings for every runner at every split."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    min_by,
    posexplode,
    struct,
)

from splitline.course import TIME_COLUMNS
from splitline.functions.sql_text import sql_array
from splitline.operators.hints import broadcast_if_small
from splitline.sources.schemas import RUNNER_KEY
from splitline.sources.scratch import checkpoint

# Maps each rank column to the label columns that partition its ranking.
_RANK_PARTITION_KEYS = {
    "place": (),
    "gender_place": ("gender",),
    "class_place": ("gender", "age_cat"),
}
_SPLIT_KEY = ["edition_id", "split_no"]


def compute_standings(runners: DataFrame) -> DataFrame:
    """Compute the three ranks, ``n_ranked`` and ``places_gained`` per runner and split with a positive ``split_time``.

    Runners are deduplicated, keeping the smallest row_id. Tied times share a rank and leave a gap, as in SQL ``RANK``.
    ``places_gained`` is relative to the runner's previous ranked split. A null gender or age class forms its own group.

    To avoid sorting an edition in one task, runners are counted per time and the counts are accumulated over
    one-minute buckets.
    """
    row = struct(
        struct("gender", "age_cat").alias("labels"),
        sql_array(TIME_COLUMNS).alias("times"),
    )
    split_times = (
        checkpoint(runners.groupBy(*RUNNER_KEY).agg(min_by(row, "row_id").alias("row")))
        .select(
            *RUNNER_KEY,
            "row.labels",
            posexplode("row.times").alias("position", "split_time"),
        )
        .filter("split_time > 0")
        .withColumn("split_no", col("position") + 1)
    )
    join_keys = ["split_time", *_SPLIT_KEY, "labels"]
    # Spark's size estimates ignore the explode to ten rows per runner, so without the hint it may broadcast either side.
    ranked = split_times.join(
        _places(checkpoint(split_times.groupBy(*join_keys).count())).hint("merge"),
        join_keys,
    )
    previous_place = lag("place").over(
        Window.partitionBy("idp", "edition_id").orderBy("split_no")
    )
    places_gained = (previous_place - col("place")).alias("places_gained")
    return ranked.select(
        *RUNNER_KEY,
        "split_no",
        "split_time",
        *_RANK_PARTITION_KEYS,
        "n_ranked",
        places_gained,
    )


def _places(counts: DataFrame) -> DataFrame:
    """Compute the ranks of each group of runners with the same labels and split time, using the ``count`` column.

    A rank is one plus the number of runners in the same ranking who are in an earlier minute bucket or are faster
    within the same bucket.
    """

    def count_preceding(name: str, partition_by: list[str], order_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by, *_RANK_PARTITION_KEYS[name])
            .orderBy(order_by)
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum("count").over(window), lit(0))

    counts = counts.withColumn("minute", expr("split_time DIV 60"))
    bucket_keys = ["minute", *_SPLIT_KEY, "labels"]
    minute_counts = counts.groupBy(*bucket_keys).agg(F.sum("count").alias("count"))
    offsets = minute_counts.select("*", "labels.*").select(
        *bucket_keys,
        *(
            count_preceding(name, _SPLIT_KEY, "minute").alias(name)
            for name in _RANK_PARTITION_KEYS
        ),
        F.sum("count").over(Window.partitionBy(*_SPLIT_KEY)).alias("n_ranked"),
    )
    ranks = (
        (
            col(name) + count_preceding(name, ["minute", *_SPLIT_KEY], "split_time") + 1
        ).alias(name)
        for name in _RANK_PARTITION_KEYS
    )
    with_offsets = counts.join(broadcast_if_small(offsets), bucket_keys).select(
        "*", "labels.*"
    )
    return with_offsets.select(*_SPLIT_KEY, "labels", "split_time", *ranks, "n_ranked")
