"""Per-edition pace scaling and categorical encoding, shared by all imputers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode, sqrt

from splitline.course import PACE_COLUMNS
from splitline.functions.sql_text import sql_array
from splitline.operators import quantiles
from splitline.operators.hints import broadcast_if_small

IMPUTER_INPUTS = ("edition_id", "row_id", "gender", "age_cat", *PACE_COLUMNS)

# Maps the `quantiles.value_counts` of the paces to a ``centre`` and a ``scale`` per edition_id and column_name.
PaceScaler = Callable[[DataFrame], DataFrame]

_SERIES_KEY = ("edition_id", "column_name")
_CATEGORY_LISTS = {"gender": "genders", "age_cat": "age_classes"}


def robust_scaling(counts: DataFrame) -> DataFrame:
    """The default `PaceScaler`, using the median and the interquartile range."""
    return quantiles.compute_quartiles(counts, ["edition_id"]).selectExpr(
        *_SERIES_KEY, "q2 AS centre", "q3 - q1 AS scale"
    )


def standard_scaling(counts: DataFrame) -> DataFrame:
    """A `PaceScaler` using the mean and population standard deviation. Paces are integers, so the sums are exact."""
    decimal_value = "CAST(value AS decimal(10, 0))"
    n, total, sum_squares = (
        expr(f"sum(weight{f' * {decimal_value}' * power})") for power in range(3)
    )
    stddev = sqrt((n * sum_squares - total * total).cast("double")) / n
    return counts.groupBy(*_SERIES_KEY).agg(
        (total.cast("double") / n).alias("centre"), stddev.alias("scale")
    )


def min_max_scaling(counts: DataFrame) -> DataFrame:
    """A `PaceScaler` that scales paces to the range [0, 1]."""
    return counts.groupBy(*_SERIES_KEY).agg(
        F.min("value").alias("centre"), expr("max(value) - min(value) AS scale")
    )


def fit_editions(runners: DataFrame, scaler: PaceScaler = robust_scaling) -> DataFrame:
    """Fit the encoding parameters and return one materialized row per edition, ready to join to the runners.

    ``centres`` and ``scales`` hold the scaler's output for each split; both are null if the split has no paces.
    A scale that is not positive and finite defaults to 1. ``genders`` and ``age_classes`` are in order of first
    appearance.
    """
    scaler_stats = scaler(quantiles.value_counts(runners, ["edition_id"], PACE_COLUMNS))

    def collect_per_split(statistic: str) -> Column:
        split_exprs = (
            f"max(IF(column_name = '{name}', {statistic}, NULL))"
            for name in PACE_COLUMNS
        )
        return sql_array(split_exprs)

    def collect_category_values(category: str) -> Column:
        return expr(
            f"sort_array(collect_list(IF(category = '{category}', struct(first_row, value), NULL))).value"
        )

    scaling = scaler_stats.groupBy("edition_id").agg(
        collect_per_split("double(centre)").alias("centres"),
        collect_per_split(
            "IF(scale > 0 AND scale < double('inf'), double(scale), 1D)"
        ).alias("scales"),
    )
    categories = (
        runners.unpivot(
            ["edition_id", "row_id"], list(_CATEGORY_LISTS), "category", "value"
        )
        .groupBy("edition_id", "category", "value")
        .agg(F.min("row_id").alias("first_row"))
        .groupBy("edition_id")
        .agg(
            *(
                collect_category_values(category).alias(name)
                for category, name in _CATEGORY_LISTS.items()
            )
        )
    )
    return broadcast_if_small(categories.join(scaling, "edition_id", "left"))


def encode(runners: DataFrame, encoding: DataFrame) -> DataFrame:
    """Scale the paces and one-hot encode gender and age class into ``indicators``."""
    scaled = (
        f"({name} - centres[{i}]) / scales[{i}] AS {name}"
        for i, name in enumerate(PACE_COLUMNS)
    )
    one_hot = (
        f"transform({values}, value -> int(value <=> {column}))"
        for column, values in _CATEGORY_LISTS.items()
    )
    return runners.join(encoding, "edition_id").selectExpr(
        "row_id", "edition_id", *scaled, f"concat({', '.join(one_hot)}) AS indicators"
    )


def decode(encoded: DataFrame, encoding: DataFrame) -> DataFrame:
    """Invert `encode`, restoring gender, age class and the unscaled paces."""
    return encoded.join(encoding, "edition_id").selectExpr(
        "row_id",
        "edition_id",
        "genders[array_position(indicators, 1) - 1] AS gender",
        "age_classes[size(age_classes) - array_position(reverse(indicators), 1)] AS age_cat",
        *(
            f"{name} * scales[{i}] + centres[{i}] AS {name}"
            for i, name in enumerate(PACE_COLUMNS)
        ),
    )


def build_pace_profiles(runners: DataFrame) -> DataFrame:
    """Build each runner's imputation features. ``known`` is a bitmask with bit i set if ``paces[i]`` is not null."""
    known_mask = " + ".join(
        f"IF({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(PACE_COLUMNS)
    )
    return runners.select(
        "edition_id",
        "row_id",
        "gender",
        "age_cat",
        sql_array(PACE_COLUMNS).alias("paces"),
        expr(known_mask).alias("known"),
    )


def has_missing_pace() -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in PACE_COLUMNS))


def median_fills(runners: DataFrame, encoding: DataFrame) -> DataFrame:
    """Baseline imputer: fill each missing pace with the edition's centre for that split (the median by default)."""
    return (
        build_pace_profiles(runners.filter(has_missing_pace()))
        .join(encoding, "edition_id")
        .select(
            "edition_id",
            "row_id",
            "paces",
            posexplode("centres").alias("position", "pace"),
        )
        .filter("paces[position] IS NULL AND pace IS NOT NULL")
        .selectExpr("edition_id", "row_id", "position + 1 AS split_no", "pace")
    )
