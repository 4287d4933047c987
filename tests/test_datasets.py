"""Tests for power transforms, folds and model matrices against NumPy reference implementations."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from splitline.course import DNF_COLUMNS, PACE_COLUMNS, SPLIT_COLUMNS, WEATHER_COLUMNS
from splitline.models.matrices import ColumnTransform, TargetTransform
from splitline.models.power import PowerTransform
from splitline.models.scaling import Scaler, describe_columns
from splitline.operators.folds import Folds
from splitline.operators.quantiles import value_counts
from splitline.plans import datasets
from splitline.plans.publishing_sql import MODEL_ROWS
from splitline.sources.output import OutputStore
from splitline.sources.tables import RaceTables
from tests.support import numeric
from tests.support.builders import make_typed_runner
from tests.support.compare import assert_same_rows, to_pandas_by_row_id, run_sql
from tests.support.matrices import expected_features, expected_fold_sizes

NUMERIC_COLUMNS = (*SPLIT_COLUMNS, *WEATHER_COLUMNS, *DNF_COLUMNS)


@pytest.fixture(scope="module")
def model_rows(sample_dir):
    return run_sql(MODEL_ROWS, sample_dir).to_pandas().set_index("row_id").sort_index()


def feature_names(spark, folder):
    return [
        row.name for row in spark.read.parquet(folder).orderBy("position").collect()
    ]


def test_fitted_powers_maximise_likelihood_for_any_sign_and_magnitude(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "positive": rng.lognormal(3, 1, 400),
            "negative": -rng.lognormal(0, 0.3, 400) ** 0.5,
            "mixed": rng.gamma(2, 2, 400) - 3,
            "narrow": 1013 + rng.normal(0, 8, 400) + rng.gamma(1, 1, 400),
            "at_the_limit": 100 - rng.gamma(1, 5, 400),
            "mostly_zero": rng.gamma(1, 9, 400) * (rng.random(400) < 0.3),
        }
    )
    df = spark.createDataFrame(pdf)
    counts_df = value_counts(df, [], list(pdf))
    fitted = PowerTransform.fit(counts_df, describe_columns(counts_df))
    expected = {
        name: numeric.fit_yeo_johnson_power(pdf[name].to_numpy()) for name in pdf
    }
    assert fitted.powers == pytest.approx(expected, abs=3e-4)
    assert_same_rows(fitted.inverse(fitted.transform(df)), df, tolerance=1e-7)


@pytest.mark.parametrize("power", [0.0, 2.0])
def test_power_transform_handles_logarithmic_cases(spark, power):
    values = np.array([-3.0, 0.0, 5.0])
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    transformed = PowerTransform({"x": power}).transform(df).toPandas()["x"]
    np.testing.assert_allclose(
        transformed, numeric.yeo_johnson(values, power).astype(float)
    )


def test_skewed_columns_are_transformed(spark, sample_dir, model_rows, out):
    summary = datasets.yeo_johnson_skewed(spark, sample_dir, out).collect()
    output_pdf = to_pandas_by_row_id(spark.read.parquet(f"{out}/unskewed_model_rows"))
    assert [row.column_name for row in summary] == list(NUMERIC_COLUMNS)
    assert list(output_pdf) == list(model_rows)
    for row in summary:
        values = model_rows[row.column_name].to_numpy(float)
        assert row.skewness == pytest.approx(numeric.skewness(values))
        assert (
            row.transformed == (abs(row.skewness) > 0.1) == (row.yj_lambda is not None)
        )
        if row.transformed:
            assert row.yj_lambda == pytest.approx(
                numeric.fit_yeo_johnson_power(values), abs=1e-3
            )
            values = numeric.yeo_johnson(values, row.yj_lambda)
        assert row.skewness_after == pytest.approx(numeric.skewness(values), abs=1e-6)
        np.testing.assert_allclose(output_pdf[row.column_name], values.astype(float))


def test_target_is_standardised_and_invertible(spark, sample_dir, model_rows):
    result = to_pandas_by_row_id(datasets.yeo_johnson_target(spark, sample_dir))
    [power] = set(result["yj_lambda"])
    times = model_rows["k_finish_time"].to_numpy(float)
    transformed = numeric.yeo_johnson(times, power)
    assert power == pytest.approx(numeric.fit_yeo_johnson_power(times), abs=1e-3)
    np.testing.assert_allclose(
        result["target"],
        ((transformed - transformed.mean()) / transformed.std()).astype(float),
        atol=1e-6,
    )
    assert result["restored"].tolist() == times.tolist()


def test_constant_finish_times_produce_zero_target(spark, make_tables):
    data_dir = make_tables(
        filled_runners=[
            make_typed_runner(row_id, imputer="iter") for row_id in range(3)
        ]
    )
    assert {
        tuple(row[1:]) for row in datasets.yeo_johnson_target(spark, data_dir).collect()
    } == {(12658, 1, 0, 12658)}


def test_classification_matrix(spark, sample_dir, model_rows, out):
    matrix = to_pandas_by_row_id(
        datasets.classification_dataset(spark, sample_dir, out)
    )
    expected = expected_features(
        model_rows, (*WEATHER_COLUMNS, *DNF_COLUMNS), 10, correct_skew=True
    )
    assert feature_names(spark, f"{out}/classification/feature_names") == list(expected)
    np.testing.assert_allclose(
        np.stack(matrix["features"]), expected, rtol=1e-3, atol=1e-3
    )
    assert matrix["label"].tolist() == (model_rows["race_state"] == "Started").tolist()
    for _, group in matrix.groupby("label"):
        assert group["fold"].value_counts().to_dict() == expected_fold_sizes(len(group))
    assert (
        OutputStore(spark, out)
        .models.load("classification_columns", ColumnTransform)
        .power.powers
    )


def test_regression_matrix(spark, sample_dir, model_rows, out):
    df = datasets.regression_dataset(spark, sample_dir, out, last_split=4)
    matrix = to_pandas_by_row_id(
        OutputStore(spark, out)
        .models.load("regression_target", TargetTransform)
        .in_seconds(df, "target")
    )
    expected = expected_features(model_rows, WEATHER_COLUMNS, 4, correct_skew=False)
    assert feature_names(spark, f"{out}/regression/feature_names") == list(expected)
    np.testing.assert_allclose(np.stack(matrix["features"]), expected, atol=1e-9)
    assert matrix["target"].tolist() == model_rows["k_finish_time"].tolist()
    assert matrix["fold"].value_counts().to_dict() == expected_fold_sizes(len(matrix))


def test_fit_on_train_standardises_train_fold(spark, tiny_dir):
    matrix = (
        datasets.regression_dataset(spark, tiny_dir, fit_on="train")
        .where("fold = 'train'")
        .toPandas()
    )
    assert (matrix["target"].mean(), matrix["target"].std(ddof=0)) == pytest.approx(
        (0, 1), abs=1e-9
    )


def test_invalid_arguments_are_rejected(spark, tiny_dir):
    with pytest.raises(ValueError, match="last_split"):
        datasets.regression_dataset(spark, tiny_dir, last_split=10)
    with pytest.raises(ValueError, match="unknown mode"):
        datasets.transform_columns(spark, tiny_dir, mode="ranking")
    with pytest.raises(ValueError, match="shares"):
        datasets.random_split(spark, tiny_dir, test_share=1.2)


@pytest.mark.parametrize("n", [1, 2, 15, 200_000])
def test_folds_have_exact_sizes(spark, n):
    folds_df = Folds().assign(spark.range(n).toDF("row_id"))
    assert dict(folds_df.groupBy("fold").count().collect()) == expected_fold_sizes(n)


def test_folds_depend_on_seed_but_not_row_order(spark):
    df = spark.range(3000).toDF("row_id")
    folds = to_pandas_by_row_id(Folds().assign(df))["fold"]
    assert folds.equals(
        to_pandas_by_row_id(Folds().assign(df.orderBy(desc("row_id")).repartition(5)))[
            "fold"
        ]
    )
    assert (
        folds == to_pandas_by_row_id(Folds(seed=18).assign(df))["fold"]
    ).mean() == pytest.approx(0.44, abs=0.04)
    assert abs(np.corrcoef(folds.index, folds == "test")[0, 1]) < 0.06


def test_split_jobs_cover_all_iter_imputer_rows(spark, sample_dir):
    stratified = datasets.stratified_split(spark, sample_dir).toPandas()
    unstratified = datasets.random_split(spark, sample_dir).toPandas()
    n_rows = (
        RaceTables(spark, sample_dir)
        .read("filled_runners")
        .where("imputer = 'iter'")
        .count()
    )
    assert unstratified["fold"].value_counts().to_dict() == expected_fold_sizes(n_rows)
    assert len(stratified) == n_rows
    for _, group in stratified.groupby("label"):
        assert group["fold"].value_counts().to_dict() == expected_fold_sizes(len(group))


def test_saved_scaler_is_invertible(spark, sample_dir, out):
    scaled_df = datasets.apply_saved_scaler(spark, sample_dir, out, name="paces")
    original_df = (
        RaceTables(spark, sample_dir)
        .read("filled_runners")
        .select("row_id", "imputer", *PACE_COLUMNS)
    )
    assert_same_rows(
        OutputStore(spark, out).models.load("paces", Scaler).inverse(scaled_df),
        original_df.to(scaled_df.schema),
    )


def test_over_ten_thousand_categories_are_encoded(spark, make_tables):
    runners = [
        make_typed_runner(row_id, imputer="iter", age_cat=f"class {row_id:05d}")
        for row_id in range(10_001)
    ]
    encoded_df = datasets.transform_columns(spark, make_tables(filled_runners=runners))
    for row in encoded_df.where("row_id IN (0, 7777, 10000)").collect():
        assert np.flatnonzero(row.indicators).tolist() == [row.row_id, 10_001, 10_002]
