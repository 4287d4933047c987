"""Jobs that evaluate stored predictions, per model and fold."""

from pyspark.sql import DataFrame, SparkSession

from splitline.operators import distributions, evaluation
from splitline.sources.tables import RaceTables

_GROUP_KEY = ["model_name", "fold"]
_SERIES_LABELS = {"y_true": "actual", "y_pred": "predicted"}


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = evaluation.DECISION_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix of actual versus predicted dropouts."""
    return evaluation.confusion_matrix(
        _read_dropout_scores(spark, data_dir), _GROUP_KEY, threshold
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dropout model's precision and recall at every score threshold."""
    return evaluation.precision_recall_curve(
        _read_dropout_scores(spark, data_dir), _GROUP_KEY
    )


def dropout_model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dropout models by average precision, ROC AUC and best F1."""
    return evaluation.compute_ranking_metrics(
        _read_dropout_scores(spark, data_dir), _GROUP_KEY
    )


def finish_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the residual of each predicted finish time, with the prediction range for plotting the zero line."""
    residuals_df = evaluation.with_residuals(
        _read_finish_scores(spark, data_dir), _GROUP_KEY
    )
    return residuals_df.select(
        "row_id", *_GROUP_KEY, "y_pred", "residual", "pred_min", "pred_max"
    )


def finish_scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Take a systematic sample of actual versus predicted finish times, fastest to slowest, for a scatter plot."""
    return evaluation.systematic_sample(
        _read_finish_scores(spark, data_dir), _GROUP_KEY, size
    )


def finish_prediction_histograms(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Build histograms of actual and predicted finish times."""
    times_df = _read_finish_scores(spark, data_dir).withColumnsRenamed(_SERIES_LABELS)
    histograms_df = distributions.compute_histograms(
        times_df, _GROUP_KEY, list(_SERIES_LABELS.values()), bins
    )
    return histograms_df.withColumnRenamed("column_name", "series")


def finish_prediction_density(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Compute kernel density estimates to overlay on the histograms of actual and predicted finish times."""
    times_df = _read_finish_scores(spark, data_dir).withColumnsRenamed(_SERIES_LABELS)
    densities_df = distributions.estimate_kernel_densities(
        times_df, _GROUP_KEY, list(_SERIES_LABELS.values()), points
    )
    return densities_df.withColumnRenamed("column_name", "series")


def finish_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare finish-time models by their error metrics, overall and for each runner type."""
    return evaluation.compute_regression_metrics_by_runner_type(
        _read_finish_scores(spark, data_dir), _GROUP_KEY
    )


def _read_dropout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        RaceTables(spark, data_dir)
        .read("dropout_scores")
        .filter("label IN (0, 1) AND score IS NOT NULL")
    )


def _read_finish_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        RaceTables(spark, data_dir)
        .read("finish_scores")
        .dropna(subset=list(_SERIES_LABELS))
    )
