"""DuckDB SQL equivalents of the evaluation jobs."""

from splitline.plans.shared_sql import histograms, runner_type

_VALID_DROPOUT_SCORES = (
    "(SELECT * FROM dropout_scores WHERE label IN (0, 1) AND isfinite(score))"
)
_VALID_FINISH_SCORES = (
    "(SELECT * FROM finish_scores WHERE isfinite(y_true) AND isfinite(y_pred))"
)
_MODEL_FOLD_PARTITION = "PARTITION BY model_name, fold"

_THRESHOLDS = f"""thresholds AS (
    SELECT DISTINCT model_name, fold, score, count(*) OVER above AS flagged, sum(label) OVER above AS hits,
           sum(label) OVER ({_MODEL_FOLD_PARTITION}, score) AS gained, sum(label) OVER ({_MODEL_FOLD_PARTITION}) AS positives
    FROM {_VALID_DROPOUT_SCORES} WINDOW above AS ({_MODEL_FOLD_PARTITION} ORDER BY score DESC))"""

CONFUSION_MATRIX = f"""
SELECT model_name, fold, actual, predicted,
       count(*) FILTER (label = actual AND (score > 0.5)::INT = predicted) AS n_rows,
       100 * n_rows / count(*) AS pct
FROM {_VALID_DROPOUT_SCORES}, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
GROUP BY model_name, fold, actual, predicted"""

PRECISION_RECALL_CURVE = f"""
WITH {_THRESHOLDS}
SELECT model_name, fold, row_number() OVER ({_MODEL_FOLD_PARTITION} ORDER BY score) AS point_no, score AS threshold,
       hits / flagged AS precision_at, if(positives = 0, 1, hits / positives) AS recall_at
FROM thresholds
UNION ALL SELECT model_name, fold, count(*) + 1, NULL, 1, 0 FROM thresholds GROUP BY model_name, fold"""

RANKING_QUALITY = f"""
WITH {_THRESHOLDS},
curves AS (
    SELECT model_name, fold, sum(hits / flagged * gained / positives) AS average_precision,
           max(2 * hits / (flagged + positives)) AS best_f1,
           first(score ORDER BY 2 * hits / (flagged + positives) DESC, score DESC) AS best_threshold
    FROM thresholds GROUP BY ALL HAVING max(positives) NOT IN (0, max(flagged))),
ranks AS (
    SELECT *, rank() OVER ({_MODEL_FOLD_PARTITION} ORDER BY score) + (count(*) OVER ({_MODEL_FOLD_PARTITION}, score) - 1) / 2 AS mid_rank
    FROM {_VALID_DROPOUT_SCORES}),
areas AS (
    SELECT model_name, fold, count(*) AS n_rows, sum(label)::BIGINT AS n_positive,
           (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * (n_rows - n_positive), 0) AS roc_area
    FROM ranks GROUP BY model_name, fold)
SELECT model_name, fold, n_rows, n_positive, average_precision, roc_area, best_f1, best_threshold
FROM areas LEFT JOIN curves USING (model_name, fold)"""

RESIDUALS = f"""
SELECT row_id, model_name, fold, y_pred, y_true - y_pred AS residual,
       min(y_pred) OVER ({_MODEL_FOLD_PARTITION}) AS pred_min, max(y_pred) OVER ({_MODEL_FOLD_PARTITION}) AS pred_max
FROM {_VALID_FINISH_SCORES}"""

SCATTER_SAMPLE = f"""
WITH ranked AS (
    SELECT *, row_number() OVER ({_MODEL_FOLD_PARTITION} ORDER BY y_true, row_id) AS r, count(*) OVER ({_MODEL_FOLD_PARTITION}) AS n,
           min(y_true) OVER ({_MODEL_FOLD_PARTITION}) AS line_min, max(y_true) OVER ({_MODEL_FOLD_PARTITION}) AS line_max
    FROM {_VALID_FINISH_SCORES})
SELECT row_id, model_name, fold, y_true, y_pred, line_min, line_max
FROM ranked WHERE 100 * r // n > 100 * (r - 1) // n"""

FORECAST_HISTOGRAMS = histograms(
    f"(SELECT *, unnest(['actual', 'predicted']) AS series, unnest([y_true, y_pred]) AS value FROM {_VALID_FINISH_SCORES})",
    "model_name, fold, series",
    10,
)

FORECAST_ERRORS = f"""
WITH typed AS (
    SELECT *, y_true - y_pred AS residual, unnest(['all', {runner_type("round_even(y_true, 0)")}]) AS runner_type
    FROM {_VALID_FINISH_SCORES})
SELECT model_name, fold, runner_type, count(*) AS n_rows, avg(residual) AS bias, avg(abs(residual)) AS mae,
       sqrt(avg(residual ** 2)) AS rmse,
       if(count(DISTINCT y_true) > 1, 1 - avg(residual ** 2) / var_pop(y_true), NULL) AS r2
FROM typed GROUP BY ALL"""
