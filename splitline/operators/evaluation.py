"""Evaluation metrics for predictions. ``keys`` are the grouping columns, typically model and fold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    rint,
)

from splitline.functions.categories import runner_type
from splitline.operators.hints import broadcast_if_small
from splitline.operators.ranking import with_running_totals, with_row_numbers

DECISION_THRESHOLD = 0.5


def confusion_matrix(
    scores: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute the 2x2 confusion matrix of ``label`` against ``score > threshold``, including empty cells."""
    cells = ", ".join(
        f"""struct({actual} AS actual, {predicted} AS predicted,
                   count_if(label = {actual} AND flag = {predicted}) AS n_rows)"""
        for actual in (0, 1)
        for predicted in (0, 1)
    )
    return (
        scores.withColumn("flag", (col("score") > threshold).cast("int"))
        .groupBy(*keys)
        .agg(count("*").alias("n_all"), expr(f"array({cells}) AS cells"))
        .select(*keys, "n_all", inline("cells"))
        .selectExpr(
            *keys, "actual", "predicted", "n_rows", "100D * n_rows / n_all AS pct"
        )
    )


def precision_recall_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision and recall at every distinct score, plus an endpoint with no predicted positives."""
    point = """struct(point_total - point + 1 AS point_no, score AS threshold, hits / flagged AS precision_at,
                      coalesce(try_divide(hits, hits_total), 1D) AS recall_at)"""
    endpoint = "struct(point_total + 1 AS point_no, double(NULL) AS threshold, 1D AS precision_at, 0D AS recall_at)"
    points = f"inline(IF(point = 1, array({point}, {endpoint}), array({point})))"
    return _count_by_threshold(scores, keys).selectExpr(*keys, points)


def compute_ranking_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute average precision, ROC AUC, and the best F1 with its threshold; null unless both classes are present."""
    # Each negative (finisher) is outranked by the positives (dropouts) with a higher score. Ties count as half.
    concordant_pairs = "sum((n_rows - n_positive) * (hits - n_positive / 2))"
    summary = (
        _count_by_threshold(scores, keys)
        .groupBy(*keys, "flagged_total", "hits_total")
        .agg(
            expr("sum(hits / flagged * n_positive) AS precision_sum"),
            expr(f"{concordant_pairs} AS won_pairs"),
            expr("max(struct(2 * hits / (flagged + hits_total) AS f1, score)) AS best"),
        )
    )
    metrics = {
        "average_precision": "precision_sum / hits_total",
        "roc_area": "won_pairs / hits_total / (flagged_total - hits_total)",
        "best_f1": "best.f1",
        "best_threshold": "best.score",
    }
    return summary.selectExpr(
        *keys,
        "flagged_total AS n_rows",
        "hits_total AS n_positive",
        *(
            f"IF(hits_total NOT IN (0, flagged_total), {sql}, NULL) AS {name}"
            for name, sql in metrics.items()
        ),
    )


def with_residuals(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each prediction's ``residual`` and its group's ``pred_min`` and ``pred_max``."""
    ranges = predictions.groupBy(*keys).agg(
        F.min("y_pred").alias("pred_min"), F.max("y_pred").alias("pred_max")
    )
    return predictions.withColumn("residual", expr("y_true - y_pred")).join(
        broadcast_if_small(ranges), list(keys)
    )


def systematic_sample(
    predictions: DataFrame, keys: Sequence[str], size: int = 100
) -> DataFrame:
    """Sample ``size`` rows per group at evenly spaced ``y_true`` ranks, and add the group's full ``y_true`` range."""
    ranges = predictions.groupBy(*keys).agg(
        F.min("y_true").alias("line_min"), F.max("y_true").alias("line_max")
    )
    ranked_df = with_row_numbers(
        predictions.select("row_id", *keys, "y_true", "y_pred"),
        keys,
        ["y_true", "row_id"],
    )
    sample = ranked_df.filter(
        f"{size} * place DIV place_total > {size} * (place - 1) DIV place_total"
    )
    return sample.join(ranges, list(keys)).select(
        "row_id", *keys, "y_true", "y_pred", "line_min", "line_max"
    )


def compute_regression_metrics(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute bias, MAE, RMSE and R-squared of ``y_pred`` against ``y_true``."""
    return (
        predictions.withColumn("residual", expr("y_true - y_pred"))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            avg("residual").alias("bias"),
            avg(F.abs("residual")).alias("mae"),
            expr("sqrt(avg(residual * residual)) AS rmse"),
            expr(
                "IF(min(y_true) < max(y_true), 1 - avg(residual * residual) / var_pop(y_true), NULL) AS r2"
            ),
        )
    )


def compute_regression_metrics_by_runner_type(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply `compute_regression_metrics` per runner type and overall ("all")."""
    groups = explode(array(runner_type(rint("y_true")), lit("all")))
    return compute_regression_metrics(
        predictions.withColumn("runner_type", groups), [*keys, "runner_type"]
    )


def _count_by_threshold(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank distinct scores in descending order, with cumulative counts of predicted positives and true positives."""
    score_counts = scores.groupBy(*keys, "score").agg(
        count("*").alias("n_rows"), F.sum("label").alias("n_positive")
    )
    return with_running_totals(
        score_counts,
        keys,
        [desc("score")],
        point=lit(1),
        flagged=col("n_rows"),
        hits=col("n_positive"),
    )
