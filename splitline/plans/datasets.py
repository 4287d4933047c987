"""Jobs that scale, transform and split runners into datasets for modelling."""

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from splitline.course import FINISH, PACE_COLUMNS, SPLIT_COLUMNS
from splitline.functions.categories import dropout_label
from splitline.functions.sql_text import sql_lookup_by_column_name
from splitline.models import matrices
from splitline.models.matrices import (
    EDITION_FEATURES,
    ColumnTransform,
    FeatureMatrix,
    TargetTransform,
)
from splitline.models.power import PowerTransform, SkewLimits
from splitline.models.scaling import Scaler, describe_columns
from splitline.models.stages import classification_pipeline
from splitline.operators.folds import Folds
from splitline.operators.quantiles import value_counts
from splitline.session import run_concurrently
from splitline.sources.output import OutputStore
from splitline.sources.scratch import staged
from splitline.sources.selection import Selection


def apply_saved_scaler(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "pace_scaler",
    selection: Selection = Selection(),
) -> DataFrame:
    """Fit and save a robust pace scaler on one imputer's runners, then reload it and scale all runners."""
    imputed_df = replace(selection, imputer=None).completed(spark, data_dir)
    models = OutputStore(spark, output_dir).models
    counts = value_counts(
        selection.of_one_imputer().completed(spark, data_dir), [], PACE_COLUMNS
    )
    models.save(name, Scaler.robust(counts, PACE_COLUMNS))
    return models.load(name, Scaler).transform(
        imputed_df.select("row_id", "imputer", *PACE_COLUMNS)
    )


def apply_saved_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "dropout_features",
    last_split: int = 10,
    skew: SkewLimits = SkewLimits(),
    selection: Selection = Selection(),
) -> DataFrame:
    """Fit and save the Spark ML pipeline for dropout features, then reload it and encode all runners."""
    df = staged(selection.model_rows(spark, data_dir))
    models = OutputStore(spark, output_dir).models
    models.save(name, classification_pipeline(last_split, skew).fit(df))
    encoded_df = models.load(name, PipelineModel).transform(df)
    return encoded_df.select(
        "row_id",
        dropout_label().alias("label"),
        vector_to_array("features").alias("features"),
    )


def yeo_johnson_skewed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    skew: SkewLimits = SkewLimits(),
    selection: Selection = Selection(),
) -> DataFrame:
    """Write the model rows with skewed features power-transformed, and return skewness before and after."""
    df = selection.model_rows(spark, data_dir)
    columns = (*SPLIT_COLUMNS, *EDITION_FEATURES["classification"])
    counts = value_counts(df, [], columns)
    stats_before = describe_columns(counts)
    power_transform = PowerTransform.fit_skewed(counts, stats_before, skew)
    stats_after, _ = run_concurrently(
        spark,
        [
            lambda: describe_columns(
                counts.withColumn("value", power_transform.of_long_form("value"))
            ),
            lambda: OutputStore(spark, output_dir).write(
                power_transform.transform(df), "unskewed_model_rows"
            ),
        ],
    )
    skewness_before_sql, skewness_after_sql = (
        sql_lookup_by_column_name({name: row.skewness for name, row in stats.items()})
        for stats in (stats_before, stats_after)
    )
    lambda_sql = sql_lookup_by_column_name(power_transform.powers)
    return (
        spark.range(1, numPartitions=1)
        .select(explode(lit(list(columns))).alias("column_name"))
        .selectExpr(
            "column_name",
            f"{skewness_before_sql} AS skewness",
            f"{lambda_sql} IS NOT NULL AS transformed",
            f"{lambda_sql} AS yj_lambda",
            f"{skewness_after_sql} AS skewness_after",
        )
    )


def yeo_johnson_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Fit and save the finish-time target transform, and return the normalised and inverse-transformed values."""
    df = selection.model_rows(spark, data_dir).select("row_id", FINISH.time)
    transform = TargetTransform.fit(df)
    OutputStore(spark, output_dir).models.save("finish_target", transform)
    yj_lambda = lit(transform.power.powers.get("target")).cast("double")
    targets_df = transform.with_target(df.withColumn("yj_lambda", yj_lambda))
    return transform.in_seconds(
        targets_df.withColumn("restored", col("target")), "restored"
    )


def transform_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "classification",
    selection: Selection = Selection(),
) -> DataFrame:
    """Scale the numeric columns of the model rows and one-hot encode the categorical columns.

    In "regression" mode, the dropout rates are excluded.
    """
    df = selection.model_rows(spark, data_dir)
    transform = ColumnTransform.fit(df, mode)
    OutputStore(spark, output_dir).write(
        transform.categories.names(), "indicator_names"
    )
    encoded_df = transform.categories.with_positions(df).withColumn(
        "indicators", transform.categories.indicators()
    )
    return transform.scale(encoded_df).selectExpr(
        "row_id", *transform.scaler.centres, "indicators"
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    validation_share: float = 0.25,
    seed: int = 17,
    selection: Selection = Selection(),
) -> DataFrame:
    """Assign runners to train, validation and test folds, stratified by dropout label."""
    labelled_df = (
        selection.of_one_imputer()
        .completed(spark, data_dir)
        .select("row_id", dropout_label().alias("label"))
    )
    return Folds(test_share, validation_share, seed).assign(
        labelled_df, stratify_by="label"
    )


def random_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    validation_share: float = 0.25,
    seed: int = 17,
    selection: Selection = Selection(),
) -> DataFrame:
    """Randomly assign runners to train, validation and test folds of exact sizes."""
    runners_df = (
        selection.of_one_imputer()
        .completed(spark, data_dir)
        .select("row_id", "edition_id")
    )
    return Folds(test_share, validation_share, seed).assign(runners_df)


def classification_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_split: int = 10,
    test_share: float = 0.2,
    validation_share: float = 0.25,
    seed: int = 17,
    fit_on: str = "all",
    skew: SkewLimits = SkewLimits(),
    selection: Selection = Selection(),
    sparse: bool = False,
) -> DataFrame:
    """Write the folds, feature names and fitted transforms for dropout classification."""
    df = selection.model_rows(spark, data_dir)
    folds = Folds(test_share, validation_share, seed)
    matrix = matrices.classification_matrix(df, last_split, folds, fit_on, skew, sparse)
    return write_matrix(matrix, "classification", OutputStore(spark, output_dir))


def regression_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_split: int = 9,
    test_share: float = 0.2,
    validation_share: float = 0.25,
    seed: int = 17,
    fit_on: str = "all",
    selection: Selection = Selection(),
    sparse: bool = False,
) -> DataFrame:
    """Write the folds, feature names and fitted transforms for predicting finish time from earlier splits."""
    folds = Folds(test_share, validation_share, seed)
    matrix = matrices.regression_matrix(
        selection.model_rows(spark, data_dir), last_split, folds, fit_on, sparse
    )
    return write_matrix(matrix, "regression", OutputStore(spark, output_dir))


def write_matrix(matrix: FeatureMatrix, name: str, output: OutputStore) -> DataFrame:
    """Write a feature matrix with its feature names and fitted transforms, and return the written rows."""
    run_concurrently(
        output.spark,
        [
            lambda: output.write(matrix.rows, f"{name}/folds", ["fold"]),
            lambda: output.write(matrix.feature_names, f"{name}/feature_names"),
        ],
    )
    output.models.save(f"{name}_columns", matrix.columns)
    if matrix.target:
        output.models.save(f"{name}_target", matrix.target)
    return output.read(f"{name}/folds", matrix.rows.schema)
