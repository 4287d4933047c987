"""Dropout odds ratios from a ridge logistic regression with standard errors.

Spark ML leaves the intercept unpenalised and gives no standard errors for a penalised fit, so this module implements
Newton's method. Rows with identical features are pre-aggregated, and each iteration is one job over those counts.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count

from splitline.functions.sql_text import sql_array
from splitline.models.scaling import OneHot, Scaler
from splitline.operators.quantiles import value_counts
from splitline.sources.scratch import checkpoint
from splitline.tasks import to_matrix, register_module_by_value, sum_over_tasks

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-9


class Effect(NamedTuple):
    term: str
    odds_ratio: float
    std_error: float
    n_rows: int


class _Objective(NamedTuple):
    """The penalised log-likelihood, its gradient and its negative Hessian at given coefficients."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


def compute_odds_ratios(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> list[Effect]:
    """Estimate each term's odds ratio for ``label`` 1, with an L2 penalty of half the sum of squared coefficients.

    Ratios are per standard deviation for numeric terms, and relative to the first category for categorical ones.
    The input must not contain nulls. Returns an empty list for empty input.
    """
    agg_df = checkpoint(
        df.groupBy(*numeric, *categorical).agg(
            count("*").alias("n"), F.sum("label").alias("hits")
        )
    )
    n_rows = agg_df.agg(F.sum("n")).first()[0]
    if not n_rows:
        return []
    scaler = Scaler.standard(value_counts(agg_df, [], numeric, weight="n"), numeric)
    one_hot = OneHot(
        {
            column: values[1:]
            for column, values in OneHot.fit(agg_df, categorical).categories.items()
        }
    )
    terms = concat(
        sql_array(["1D", *numeric]), one_hot.indicators().cast("array<double>")
    )
    design_df = scaler.transform(agg_df).select(terms.alias("terms"), "n", "hits")

    names = [
        "intercept",
        *numeric,
        *(
            f"{column}={v}"
            for column, values in one_hot.categories.items()
            for v in values
        ),
    ]
    coefficients, information = _maximise_likelihood(design_df, len(names))
    std_errors = np.sqrt(np.diag(np.linalg.inv(information)))
    return [
        Effect(*effect, n_rows)
        for effect in zip(names, np.exp(coefficients).tolist(), std_errors.tolist())
    ]


def _maximise_likelihood(
    design_df: DataFrame, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    def evaluate_objective(beta: np.ndarray) -> _Objective:
        [value], gradient, information = np.split(
            sum_over_tasks(design_df, partial(_sums, beta)), [1, 1 + n_terms]
        )
        return _Objective(
            value - beta @ beta / 2,
            gradient - beta,
            information.reshape(n_terms, -1) + np.eye(n_terms),
        )

    coefficients, step_size = np.zeros(n_terms), 1.0
    best = evaluate_objective(coefficients)
    for _ in range(_MAX_ITERATIONS):
        step = step_size * np.linalg.solve(best.information, best.gradient)
        if np.abs(step).max() < _TOLERANCE:
            return coefficients + step, best.information
        candidate = evaluate_objective(coefficients + step)
        # Allow a tolerance: near the maximum, the improvement is smaller than floating-point summation error.
        if candidate.value >= best.value - _TOLERANCE * abs(best.value):
            coefficients = coefficients + step
            best = candidate
            step_size = 1.0
        else:
            step_size /= 2
    raise ArithmeticError(f"the odds ratios did not settle in {_MAX_ITERATIONS} steps")


def _sums(coefficients: np.ndarray, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    totals = np.zeros(1 + len(coefficients) + len(coefficients) ** 2)
    for batch in batches:
        terms = to_matrix(batch["terms"])
        n = np.asarray(batch["n"])
        n_pos = np.asarray(batch["hits"])
        log_odds = terms @ coefficients
        softplus = np.logaddexp(0, log_odds)
        prob = np.exp(log_odds - softplus)
        information = terms.T * (n * prob * np.exp(-softplus)) @ terms
        totals += np.concatenate(
            [
                [n_pos @ log_odds - n @ softplus],
                (n_pos - n * prob) @ terms,
                information.ravel(),
            ]
        )
    return totals


register_module_by_value(__name__)
