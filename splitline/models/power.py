"""The Yeo-Johnson power transform (Yeo and Johnson, Biometrika 2000), fitted by maximum likelihood."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from splitline.functions.sql_text import sql_double_literal, sql_lookup_by_column_name
from splitline.models.scaling import filter_by_column_name

POWER_RANGE = (-2.0, 2.0)

# The log-likelihood is concave in the power, so each pass can narrow the grid search to the best point's neighbours.
_GRID_POINTS = 33
_PASSES = 2


@dataclass(frozen=True)
class SkewLimits:
    """Skewness bounds within which a column is not transformed."""

    least_skewness: float = -0.1
    greatest_skewness: float = 0.1

    def __post_init__(self):
        if self.least_skewness > self.greatest_skewness:
            raise ValueError("the least skewness must not exceed the greatest")

    def exclude(self, skewness: float | None) -> bool:
        return (
            skewness is not None
            and not self.least_skewness <= skewness <= self.greatest_skewness
        )


@dataclass(frozen=True)
class PowerTransform:
    """A Yeo-Johnson transform with one fitted power (lambda) per transformed column."""

    powers: dict[str, float]

    @classmethod
    def fit(cls, counts: DataFrame, stats: Mapping[str, Row]) -> "PowerTransform":
        """Fit all columns of a `scaling.describe_columns` result in shared passes. Constant columns get power 1."""
        non_constant_stats = {
            name: row for name, row in stats.items() if row.least < row.greatest
        }
        powers = dict.fromkeys(stats, 1.0)
        ranges = dict.fromkeys(non_constant_stats, POWER_RANGE)
        for _ in range(_PASSES if non_constant_stats else 0):
            for name, likelihoods in _log_likelihoods(
                counts, non_constant_stats, ranges
            ).items():
                powers[name], ranges[name] = _interpolate_peak(
                    np.linspace(*ranges[name], _GRID_POINTS), likelihoods
                )
        return cls(dict(sorted(powers.items())))

    @classmethod
    def fit_skewed(
        cls, counts: DataFrame, stats: Mapping[str, Row], limits: SkewLimits
    ) -> "PowerTransform":
        """Fit only the columns whose skewness is outside ``limits``."""
        return cls.fit(
            counts,
            {name: row for name, row in stats.items() if limits.exclude(row.skewness)},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.expr(_yeo_johnson(name, sql_double_literal(p)))
                for name, p in self.powers.items()
            }
        )

    def inverse(self, df: DataFrame) -> DataFrame:
        """Apply the inverse transform. Values outside the forward transform's range become null."""
        return df.withColumns(
            {
                name: F.expr(_inverse_yeo_johnson(name, sql_double_literal(p)))
                for name, p in self.powers.items()
            }
        )

    def of_long_form(self, value_col: str) -> Column:
        """Transform a long-format value column, looking up each row's power by ``column_name``."""
        expr = f"transform(array({sql_lookup_by_column_name(self.powers)}), power -> {_yeo_johnson(value_col, 'power')})[0]"
        return coalesce(F.expr(expr), value_col)


def _box_cox(log_value: str, power: str) -> str:
    return f"IF({power} = 0, {log_value}, expm1({power} * {log_value}) / {power})"


def _inverse_box_cox(value: str, power: str) -> str:
    return f"expm1(IF({power} = 0, {value}, log1p({power} * {value}) / {power}))"


def _yeo_johnson(value: str, power: str) -> str:
    negative_branch = _box_cox(f"log1p(-double({value}))", f"(2 - {power})")
    return f"IF({value} >= 0, {_box_cox(f'log1p({value})', power)}, -{negative_branch})"


def _inverse_yeo_johnson(value: str, power: str) -> str:
    negative_branch = _inverse_box_cox(f"-{value}", f"(2 - {power})")
    return f"IF({value} >= 0, {_inverse_box_cox(value, power)}, -{negative_branch})"


def _log_likelihoods(
    counts: DataFrame,
    stats: Mapping[str, Row],
    ranges: Mapping[str, tuple[float, float]],
) -> dict[str, np.ndarray]:
    """Compute each column's mean log-likelihood, up to a constant, on a uniform grid over its power range.

    Negative powers compress large values so much that their variance would be lost to rounding
    error. Columns whose values all have the same sign are therefore transformed relative to their
    mean (``origin``), which only scales the variance by a known factor.
    """
    origins = {
        name: (
            math.copysign(math.log1p(abs(row.mean)), row.mean)
            if row.least >= 0 or row.greatest < 0
            else 0.0
        )
        for name, row in stats.items()
    }
    starts = {name: low for name, (low, _) in ranges.items()}
    steps = {
        name: (high - low) / (_GRID_POINTS - 1) for name, (low, high) in ranges.items()
    }

    def weighted_mean(expr: str) -> str:
        return f"(sum(weight * {expr}) / sum(weight))"

    # Using a signed logarithm reduces both branches of the transform to one formula in ``rate``.
    log_variance = f"ln({weighted_mean('bent * bent')} - pow({weighted_mean('bent')}, 2)) + 2 * max(rate * origin)"
    grid_df = (
        filter_by_column_name(counts, list(ranges))
        .selectExpr(
            "column_name",
            "weight",
            "signum(value) * log1p(abs(value)) AS logarithm",
            f"{sql_lookup_by_column_name(origins)} AS origin",
            f"{sql_lookup_by_column_name(starts)} AS start",
            f"{sql_lookup_by_column_name(steps)} AS step",
        )
        .selectExpr("*", f"explode(sequence(0, {_GRID_POINTS - 1})) AS point")
        .selectExpr(
            "*",
            "start + point * step AS power",
            "start + point * step - IF(logarithm < 0, 2, 0) AS rate",
        )
        .withColumn("bent", F.expr(_box_cox("(logarithm - origin)", "rate")))
        .groupBy("column_name", "point")
        .agg(
            F.expr(f"{weighted_mean('(power - 1) * logarithm')} - ({log_variance}) / 2")
        )
    )
    likelihoods = {name: np.full(_GRID_POINTS, -np.inf) for name in ranges}
    for name, grid_idx, likelihood in grid_df.collect():
        if likelihood is not None and math.isfinite(likelihood):
            likelihoods[name][grid_idx] = likelihood
    return likelihoods


def _interpolate_peak(
    grid: np.ndarray, likelihoods: np.ndarray
) -> tuple[float, tuple[float, float]]:
    """Locate the maximum by three-point parabolic interpolation, and return it with its bracketing interval."""
    best_idx = int(likelihoods.argmax())
    low = float(grid[max(best_idx - 1, 0)])
    high = float(grid[min(best_idx + 1, len(grid) - 1)])
    centre_idx = min(max(best_idx, 1), len(grid) - 2)
    left, centre, right = likelihoods[centre_idx - 1 : centre_idx + 2].tolist()
    curvature = left - 2 * centre + right
    if not (math.isfinite(curvature) and curvature < 0):
        return float(grid[best_idx]), (low, high)
    vertex = grid[centre_idx] + (grid[1] - grid[0]) * (left - right) / (2 * curvature)
    return min(max(float(vertex), low), high), (low, high)
