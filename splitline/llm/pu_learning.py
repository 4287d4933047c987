"""Positive-unlabelled (PU) learning of a linear classifier, trained on the full dataset.

Input rows have ``features`` (the first is a constant 1 for the intercept), ``is_positive`` and ``is_unlabelled``;
both flags may be true. Each Newton step runs one Spark job, whose result size depends only on the model size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, floor

from splitline.functions.sql_text import sql_double_literal
from splitline.tasks import to_matrix, sum_over_tasks

_MAX_PASSES = 300
_TOLERANCE = 1e-6
_SCORE_BINS = 1000


class TaylorExpansion(NamedTuple):
    """Value, gradient and Hessian of a mean loss at a given weight vector."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


class LogisticLosses(NamedTuple):
    """Mean logistic losses, by subset of rows and target label."""

    positive_as_positive: TaylorExpansion
    positive_as_negative: TaylorExpansion
    unlabelled_as_negative: TaylorExpansion


def predict_probability(weights: np.ndarray) -> Column:
    margin = " + ".join(
        f"{sql_double_literal(weight)} * features[{i}]"
        for i, weight in enumerate(weights)
    )
    return expr(f"1 / (1 + exp(-({margin})))")


def estimate_prior(df: DataFrame, n_features: int, penalty: float) -> float:
    """Estimate the fraction of positives among the unlabelled rows using best bin estimation (Garg et al., 2021).

    A classifier is trained to separate positive from unlabelled rows. Above a high score threshold, nearly all
    unlabelled rows are also positive, so the ratio of the two sets' tail fractions estimates the class prior.
    The threshold is chosen to minimize the upper confidence bound of that ratio.
    """

    def compute_balanced_loss(
        losses: LogisticLosses, ridge: TaylorExpansion, _: np.ndarray
    ) -> TaylorExpansion:
        return _weighted_sum(
            (0.5, losses.positive_as_positive),
            (0.5, losses.unlabelled_as_negative),
            (1, ridge),
        )

    weights = _minimize_loss(df, np.zeros(n_features), compute_balanced_loss, penalty)
    bins = df.groupBy(floor(predict_probability(weights) * _SCORE_BINS))
    counts = bins.agg(count_if("is_positive"), count_if("is_unlabelled")).collect()
    positive, unlabelled = np.cumsum(
        np.array(sorted(counts, reverse=True))[:, 1:], axis=0
    ).T
    error_margin = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * total))
        for total in (positive[-1], unlabelled[-1])
    )
    positive, unlabelled = (
        positive[positive > 0] / positive[-1],
        unlabelled[positive > 0] / unlabelled[-1],
    )
    best_bin = np.argmin((unlabelled + error_margin) / positive)
    return float(np.clip(unlabelled[best_bin] / positive[best_bin], 0.01, 0.99))


def fit(
    df: DataFrame,
    n_features: int,
    prior: float,
    penalty: float,
    prior_weights: np.ndarray | float = 0,
) -> np.ndarray:
    """Return the weights that minimize the non-negative PU risk (Kiryo et al., 2017).

    The unbiased estimate of the negative-class risk is the risk on unlabelled rows minus the contribution of the
    positives, and is clipped at zero. The L2 penalty shrinks the weights towards ``prior_weights``, and any weight
    with a negative prior value is constrained to be non-positive. Raises `ArithmeticError` if the optimizer
    does not converge.
    """

    def compute_risk(
        losses: LogisticLosses, ridge: TaylorExpansion, max_step: np.ndarray
    ) -> TaylorExpansion:
        positive_risk = _weighted_sum((prior, losses.positive_as_positive), (1, ridge))
        negative_risk = _weighted_sum(
            (1, losses.unlabelled_as_negative), (-prior, losses.positive_as_negative)
        )

        # The risk is the maximum of two convex functions, with and without the negative-class term. Bisect for the
        # convex combination whose Newton step brings that term to zero, or as close to zero as possible.
        low, high = 0.0, 1.0
        for _ in range(30):
            combined_risk = _weighted_sum(
                (1, positive_risk), (mid := (low + high) / 2, negative_risk)
            )
            stays_above_zero = (
                negative_risk.value
                + negative_risk.gradient @ _newton_step(combined_risk, max_step)
                > 0
            )
            low, high = (mid, high) if stays_above_zero else (low, mid)
        return combined_risk._replace(
            value=positive_risk.value + max(negative_risk.value, 0)
        )

    initial_weights = np.zeros(n_features) + prior_weights
    initial_weights[0] = math.log(prior / (1 - prior))
    return _minimize_loss(df, initial_weights, compute_risk, penalty, prior_weights)


def _weighted_sum(*terms: tuple[float, TaylorExpansion]) -> TaylorExpansion:
    return TaylorExpansion(
        *(sum(factor * term[i] for factor, term in terms) for i in range(3))
    )


def _newton_step(at: TaylorExpansion, max_step: np.ndarray) -> np.ndarray:
    """Return the step that minimizes the quadratic approximation, subject to ``step <= max_step``.

    Uses an active-set method: a weight that reaches its bound is fixed there, and freed again if updates to the
    other weights make its gradient positive.
    """
    step = np.zeros(len(max_step))
    is_active = np.zeros(len(max_step), bool)
    for _ in range(10 * len(max_step)):
        free = np.flatnonzero(~is_active)
        direction = np.zeros(len(max_step))
        direction[free] = -np.linalg.solve(
            at.hessian[np.ix_(free, free)], (at.gradient + at.hessian @ step)[free]
        )
        step_ratios = np.divide(
            max_step - step,
            direction,
            out=np.full(len(max_step), np.inf),
            where=direction > 0,
        )
        step += min(step_ratios.min(), 1) * direction
        active_gradient = (at.gradient + at.hessian @ step) * is_active
        if step_ratios.min() < 1:
            is_active[step_ratios.argmin()] = True
        elif active_gradient.max() > _TOLERANCE**2:
            is_active[active_gradient.argmax()] = False
        else:
            break
    return step


def _minimize_loss(
    df: DataFrame,
    weights: np.ndarray,
    objective: Callable[[LogisticLosses, TaylorExpansion, np.ndarray], TaylorExpansion],
    penalty: float,
    prior_weights: np.ndarray | float = 0,
) -> np.ndarray:
    upper_bounds = np.where(np.less(prior_weights, 0), 0, np.inf)

    def evaluate(at: np.ndarray) -> TaylorExpansion:
        delta = at - prior_weights
        ridge = TaylorExpansion(
            penalty * delta @ delta / 2, penalty * delta, penalty * np.eye(len(at))
        )
        return objective(_compute_mean_losses(df, at), ridge, upper_bounds - at)

    best = evaluate(weights)
    step = _newton_step(best, upper_bounds - weights)
    for _ in range(_MAX_PASSES):
        trial = evaluate(weights + step)
        improvement = best.value - trial.value
        if improvement > 0:
            weights, best, step = (
                weights + step,
                trial,
                _newton_step(trial, upper_bounds - weights - step),
            )
        else:
            step = step / 4
        if abs(improvement) < _TOLERANCE:
            return weights
    raise ArithmeticError(f"the classifier did not settle in {_MAX_PASSES} passes")


def _compute_mean_losses(df: DataFrame, weights: np.ndarray) -> LogisticLosses:
    totals = sum_over_tasks(df, partial(_sum_losses, weights=weights))
    n = len(weights)
    means = (total[1:] / total[0] for total in totals.reshape(3, -1))
    return LogisticLosses(
        *(
            TaylorExpansion(mean[0], mean[1 : 1 + n], mean[1 + n :].reshape(n, n))
            for mean in means
        )
    )


def _sum_losses(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> np.ndarray:
    """Return the row count and the summed loss, gradient and Hessian for each field of `LogisticLosses`."""
    totals = np.zeros((3, 2 + len(weights) + len(weights) ** 2))
    for batch in batches:
        features = to_matrix(batch["features"])
        for total, (mask_col, sign) in zip(
            totals, (("is_positive", -1), ("is_positive", 1), ("is_unlabelled", 1))
        ):
            x = sign * features[batch[mask_col].to_numpy(zero_copy_only=False)]
            loss = np.logaddexp(0, x @ weights)
            sigmoid = -np.expm1(-loss)
            total += np.concatenate(
                [
                    [len(x), loss.sum()],
                    sigmoid @ x,
                    (x.T * (sigmoid * (1 - sigmoid)) @ x).ravel(),
                ]
            )
    return totals.ravel()
