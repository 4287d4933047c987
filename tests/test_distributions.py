"""Tests for ranks, quantiles and density estimates against NumPy reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import cbrt, col, desc

from splitline.course import SPLIT_COLUMNS
from splitline.operators import distributions, quantiles
from splitline.operators.correlations import pairwise_correlations
from splitline.operators.ranking import with_running_totals
from splitline.plans import evaluation, reports
from splitline.sources.tables import nullify_non_finite
from tests.support.compare import read_table


def assert_close_to_exact_density(curve, values, points=200):
    curve = curve.sort_values("point_no")
    values = values.dropna().to_numpy(float)
    grid = np.linspace(values.min(), values.max(), points)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    exact_density = (
        np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1)
        / bandwidth
        / math.sqrt(math.tau)
    )
    np.testing.assert_allclose(curve["x"], grid, atol=1e-9)
    np.testing.assert_allclose(curve["bandwidth"], bandwidth)
    np.testing.assert_allclose(
        curve["density"], exact_density, atol=0.002 * exact_density.max()
    )


def test_running_totals_span_range_partitions_of_skewed_group(spark):
    df = spark.range(5000).selectExpr(
        "IF(id % 3 = 0, -1, id % 50) AS grp", "hash(id) % 7 AS tied", "id"
    )
    result = with_running_totals(
        df, ["grp"], [desc("tied"), "id"], so_far=col("id")
    ).toPandas()
    groups = result.sort_values(["tied", "id"], ascending=[False, True]).groupby("grp")[
        "id"
    ]
    assert result["so_far"].equals(groups.cumsum().sort_index())
    assert result["so_far_total"].equals(groups.transform("sum").sort_index())


@pytest.mark.parametrize("max_values_per_task", [10, 10_000])
def test_quartiles_are_exact_for_any_distribution(spark, max_values_per_task):
    rng = np.random.default_rng(2)
    samples = {
        "one": [3.0],
        "two": [-1.0, 1e300],
        "crowded": 1 + rng.random(501) * 1e-9,
        "tied": rng.integers(-2, 3, 1000) * 1.0,
        "wild": rng.standard_cauchy(998),
    }
    pdf = pd.concat(
        pd.DataFrame({"grp": name, "x": values}) for name, values in samples.items()
    )
    df = spark.createDataFrame(pdf)
    counts_df = quantiles.value_counts(df, ["grp"], ["x"])
    actual = quantiles.compute_quartiles(
        counts_df, ["grp"], cbrt, max_values_per_task
    ).collect()
    assert len(actual) == len(samples)
    for row in actual:
        expected = np.quantile(np.cbrt(samples[row.grp]), [0.25, 0.5, 0.75])
        assert (row.n, row.q1, row.q2, row.q3) == pytest.approx(
            (len(samples[row.grp]), *expected), rel=1e-14
        )


def test_correlations_are_numerically_stable_with_large_offsets_and_outliers(spark):
    rng = np.random.default_rng(6)
    signal = rng.normal(size=500)
    pdf = pd.DataFrame(
        {"far": 1e9 + signal, "wild": signal + rng.normal(size=500), "flat": 0.1}
    )
    pdf.loc[0] = [np.nan, 1e13, 5.0]
    actual = pairwise_correlations(
        nullify_non_finite(spark.createDataFrame(pdf)), list(pdf)
    ).collect()
    assert {
        (row.column_a, row.column_b): (row.n, row.correlation) for row in actual
    } == {
        ("far", "wild"): (
            499,
            pytest.approx(np.corrcoef(signal[1:], pdf["wild"][1:])[0, 1]),
        ),
        ("far", "flat"): (499, None),
        ("wild", "flat"): (500, pytest.approx(1)),
    }


def test_split_densities(spark, damaged_dir):
    runners = pd.DataFrame(read_table(damaged_dir, "filled_runners")).groupby("imputer")
    curves = (
        reports.split_density_curves(spark, damaged_dir)
        .toPandas()
        .groupby(["imputer", "column_name"])
    )
    assert len(curves) == len(runners) * len(SPLIT_COLUMNS)
    for (imputer, name), curve in curves:
        assert_close_to_exact_density(curve, runners.get_group(imputer)[name])


def test_prediction_densities(spark, sample_dir):
    scores = (
        pd.DataFrame(read_table(sample_dir, "finish_scores"))
        .dropna()
        .groupby(["model_name", "fold"])
    )
    points = evaluation.finish_prediction_density(spark, sample_dir).toPandas()
    curves = points.groupby(["model_name", "fold", "series"])
    assert len(curves) == 2 * len(scores)
    for (*group_key, series), curve in curves:
        column = "y_true" if series == "actual" else "y_pred"
        assert_close_to_exact_density(curve, scores.get_group(tuple(group_key))[column])


def test_density_handles_coarse_grid_and_skips_constant_columns(spark):
    pdf = pd.DataFrame(
        {
            "x": [-1e4, *np.random.default_rng(4).normal(300, 5, 20_000), 1e4],
            "constant": 1.0,
        }
    )
    curves = distributions.estimate_kernel_densities(
        spark.createDataFrame(pdf), [], ["x", "constant"], points=50
    ).toPandas()
    assert_close_to_exact_density(curves, pdf["x"], points=50)


def test_approx_quartiles_have_rank_error_within_half_a_percent(spark, large_dir):
    runners = pd.merge(
        *(
            pd.DataFrame(read_table(large_dir, name))
            for name in ("typed_runners", "editions")
        )
    )
    actual = reports.approx_split_quartiles(spark, large_dir).collect()
    has_values = runners.groupby("race")[list(SPLIT_COLUMNS)].count() > 0
    assert len(actual) == has_values.to_numpy().sum() + len(SPLIT_COLUMNS)
    for row in actual:
        values = np.sort(
            (runners[runners["race"] == row.race] if row.race else runners)[
                row.column_name
            ].dropna()
        )
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            min_rank, max_rank = np.clip(
                [
                    math.floor((quantile - 0.005) * row.n),
                    math.ceil((quantile + 0.005) * row.n) + 1,
                ],
                1,
                row.n,
            )
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_reports_filter_by_measure_or_category_and_reject_unknown_values(
    spark, tiny_dir
):
    names = {
        row.column_name
        for row in reports.feature_skewness(spark, tiny_dir, measure="pace").collect()
    }
    assert names == {name for name in SPLIT_COLUMNS if name.endswith("_pace")}
    by_gender_df = reports.non_finishers_by_category(spark, tiny_dir, ["gender"])
    assert {row.category for row in by_gender_df.collect()} == {"gender"}
    with pytest.raises(ValueError, match="unknown measure"):
        reports.split_histograms(spark, tiny_dir, measure="cadence")
    with pytest.raises(ValueError, match="unknown categories"):
        reports.runner_distribution(spark, tiny_dir, ["club"])
