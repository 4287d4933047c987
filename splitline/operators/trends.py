"""Runner counts by category, and mean time, pace and speed at each split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, inline, lag, row_number, try_divide

from splitline.course import FINISH, MEASURE_COLUMNS, SPLITS, Split
from splitline.functions.categories import runner_type
from splitline.functions.sql_text import sql_array

CATEGORIES = ("gender", "age_cat", "runner_type")
_MEASURES = tuple(MEASURE_COLUMNS)


def compute_split_means(runners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_times`` and the mean time, pace and speed per group and split.

    ``segment_time`` is the increase in mean time since the previous split.
    """
    return _means_from_totals(_aggregate_totals(runners, keys), keys)


def compute_segment_means(runners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like `compute_split_means`, but for times only."""
    return _means_from_totals(
        _aggregate_totals(runners, keys, ["time"]), keys, ["time"]
    )


def compute_split_means_by_category(
    runners: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like `compute_split_means`, but broken down separately by gender, age class and runner type.

    Runners are aggregated once by all three categories, and those totals are then rolled up for each category.
    """
    pre_aggregated = _aggregate_totals(_with_runner_type(runners), [*keys, *CATEGORIES])
    total_columns = [
        name
        for name in pre_aggregated.columns
        if name not in (*keys, *CATEGORIES, "split_no")
    ]
    group_keys = [*keys, "category", "category_value"]
    rolled_up = (
        pre_aggregated.unpivot(
            [*keys, "split_no", *total_columns],
            list(CATEGORIES),
            "category",
            "category_value",
        )
        .groupBy(*group_keys, "split_no")
        .agg(*(F.sum(name).alias(name) for name in total_columns))
    )
    return _means_from_totals(rolled_up, group_keys)


def count_by_category(
    runners: DataFrame, keys: Sequence[str], categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Count runners per category value, with ``place`` ranking the values by descending frequency."""
    if unknown := set(categories) - set(CATEGORIES):
        raise ValueError(
            f"unknown categories {sorted(unknown)}; choose from {list(CATEGORIES)}"
        )
    rank_window = Window.partitionBy(*keys, "category").orderBy(
        desc("n_runners"), "category_value"
    )
    return (
        _with_runner_type(runners)
        .unpivot(list(keys), list(categories), "category", "category_value")
        .groupBy(*keys, "category", "category_value")
        .agg(count("*").alias("n_runners"))
        .withColumn("place", row_number().over(rank_window))
    )


def _with_runner_type(runners: DataFrame) -> DataFrame:
    return runners.withColumn("runner_type", runner_type(col(FINISH.time)))


def _aggregate_totals(
    runners: DataFrame, keys: Sequence[str], measures: Sequence[str] = _MEASURES
) -> DataFrame:
    """Compute sums and counts per group and split, aggregating in wide format and unpivoting only the result."""

    def build_totals_sql(split: Split) -> str:
        agg_exprs = (
            f"sum(double({split.key}_{measure})) AS sum_{measure}, count({split.key}_{measure}) AS n_{measure}s"
            for measure in measures
        )
        return f"struct({split.number} AS split_no, {', '.join(agg_exprs)})"

    grouped = runners.groupBy(*keys).agg(
        sql_array(map(build_totals_sql, SPLITS)).alias("splits")
    )
    return grouped.select(*keys, inline("splits"))


def _means_from_totals(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[str] = _MEASURES
) -> DataFrame:
    means = {
        f"mean_{measure}": try_divide(f"sum_{measure}", f"n_{measure}s")
        for measure in measures
    }
    previous_mean = lag("mean_time", 1, 0.0).over(
        Window.partitionBy(*keys).orderBy("split_no")
    )
    segment_time = (col("mean_time") - previous_mean).alias("segment_time")
    other_means = (name for name in means if name != "mean_time")
    return totals.withColumns(means).select(
        *keys, "split_no", "n_times", "mean_time", segment_time, *other_means
    )
