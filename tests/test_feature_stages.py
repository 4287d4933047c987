"""Test categorical encoding, sparse features and custom Spark ML pipeline stages."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression

from splitline.course import DNF_COLUMNS, WEATHER_COLUMNS
from splitline.models import stages
from splitline.models.categories import CategoryTable, FeatureLayout
from splitline.operators import hints
from splitline.plans import datasets
from splitline.plans.publishing_sql import MODEL_ROWS
from splitline.sources.output import OutputStore
from splitline.sources.selection import Selection
from tests.support.compare import to_pandas_by_row_id, run_sql
from tests.support.matrices import expected_features


@pytest.fixture(scope="module")
def model_rows(tiny_dir):
    return run_sql(MODEL_ROWS, tiny_dir).to_pandas().set_index("row_id").sort_index()


def to_dense_matrix(vectors):
    return np.stack([vector.toArray() for vector in vectors])


def test_unseen_null_and_dropped_categories_encode_as_zeros(spark, out):
    df = spark.sql(
        "VALUES (0.1D, 'b', 'M'), (NULL, 'é', 'W'), (1D / 3, NULL, 'b'), (0D, 'Z', 'M') t(x, age, sex)"
    )
    fitted = FeatureLayout(
        ["x"], CategoryTable.fit(df.limit(3), ["age", "sex"]).without("sex", "M"), ["x"]
    )
    OutputStore(spark, out).models.save("layout", fitted)
    layout = OutputStore(spark, out).models.load("layout", FeatureLayout)
    assert sorted(layout.names().collect()) == list(
        enumerate(["x", "age_b", "age_é", "sex_W", "sex_b", "x"])
    )

    expected = [
        [0.1, 1, 0, 0, 0, 0.1],
        [None, 0, 1, 1, 0, None],
        [1 / 3, 0, 0, 0, 1, 1 / 3],
        [0] * 6,
    ]
    assert [row.features for row in layout.with_features(df).collect()] == expected
    vectors = [row.features for row in layout.with_features(df, sparse=True).collect()]
    np.testing.assert_array_equal(to_dense_matrix(vectors), np.array(expected, float))


def test_high_cardinality_categories_are_not_collected_or_inlined(spark, monkeypatch):
    df = spark.range(200_000).selectExpr(
        "id", "lpad(id, 6, '0') AS club", "string(id % 2) AS sex"
    )
    collect_sizes = []
    collect = type(df).collect
    monkeypatch.setattr(hints, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collect_sizes.append(len(rows := collect(self))) or rows,
    )
    encoded_df = FeatureLayout(
        [], CategoryTable.fit(df, ["club", "sex"]), ["id"]
    ).with_features(df, sparse=True)
    for row in encoded_df.where("id IN (0, 77777, 199999)").collect():
        assert row.features == SparseVector(
            200_003, [row.id, 200_000 + row.id % 2, 200_002], [1, 1, row.id]
        )
    assert max(collect_sizes) == 3


def test_sparse_features_match_dense_reference(spark, tiny_dir, model_rows):
    actual = to_pandas_by_row_id(
        datasets.regression_dataset(spark, tiny_dir, sparse=True)
    )
    expected = expected_features(model_rows, WEATHER_COLUMNS, 9, correct_skew=False)
    np.testing.assert_allclose(to_dense_matrix(actual["features"]), expected, atol=1e-9)


def test_reloaded_pipeline_reproduces_classification_features(
    spark, tiny_dir, model_rows, out
):
    actual = to_pandas_by_row_id(
        datasets.apply_saved_pipeline(spark, tiny_dir, out, last_split=4)
    )
    expected = expected_features(
        model_rows, (*WEATHER_COLUMNS, *DNF_COLUMNS), 4, correct_skew=True
    )
    np.testing.assert_allclose(
        np.stack(actual["features"]), expected, rtol=1e-3, atol=1e-3
    )
    assembler = (
        OutputStore(spark, out)
        .models.load("dropout_features", PipelineModel)
        .stages[-1]
    )
    assert [name for _, name in sorted(assembler.fitted.names().collect())] == list(
        expected
    )


def test_custom_stages_fit_save_and_load_with_spark_ml_estimator(
    spark, tiny_dir, tmp_path
):
    df = Selection().model_rows(spark, tiny_dir).checkpoint()
    regression = LinearRegression(labelCol="target", regParam=0.01)
    Pipeline(stages=[*stages.regression_pipeline(5).getStages(), regression]).save(
        str(tmp_path / "unfitted")
    )
    fitted = Pipeline.load(str(tmp_path / "unfitted")).fit(df)
    fitted.save(str(tmp_path / "fitted"))
    reloaded = PipelineModel.load(str(tmp_path / "fitted"))

    before, after = (
        to_pandas_by_row_id(model.transform(df)) for model in (fitted, reloaded)
    )
    np.testing.assert_array_equal(
        to_dense_matrix(after["features"]), to_dense_matrix(before["features"])
    )
    predictions_df = reloaded.stages[0].fitted.in_seconds(
        reloaded.transform(df), "prediction"
    )
    assert (
        predictions_df.selectExpr("median(abs(prediction - k_finish_time))").first()[0]
        < 600
    )


def test_param_overrides_apply_to_single_fit(spark):
    df = spark.sql("VALUES (1), (2), (9) AS t(x)")
    scaler = stages.ExactScaler(inputCols=["x"])
    assert scaler.fit(df, {scaler.robust: False}).fitted.centres == {"x": 4}
    assert scaler.fit(df).fitted.centres == {"x": 2}
