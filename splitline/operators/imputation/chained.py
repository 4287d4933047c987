"""Imputation by chained ridge regressions, using two scans regardless of the number of sweeps.

A naive implementation would rescan the runners for every regression, because each depends on the
previous one's predictions. But a prediction is linear in the runner's observed paces, with weights
shared across a *cohort*: the runners with the same edition, gender, age category and set of
missing splits. So one scan aggregates each cohort's sums and cross-products of observed paces, the
sweeps update only the cohort weights, and a second scan applies the final weights.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from splitline.course import SPLITS
from splitline.operators.hints import broadcast_if_small
from splitline.operators.imputation.encoding import (
    has_missing_pace,
    build_pace_profiles,
)
from splitline.tasks import (
    factorize,
    to_list_array,
    to_matrix,
    register_module_by_value,
)

_COHORT_KEY = ["edition_id", "gender", "age_cat", "known"]
# The regression terms are the constant 1 followed by the observed paces, so term i corresponds to split i.
_N_TERMS = len(SPLITS) + 1
# Shape and rate of the nearly flat gamma priors on the noise and coefficient precisions.
_PRIOR = 1e-6
# A perfect fit would drive the penalty to 0, where the one-hot indicators make the normal equations singular.
_MIN_PENALTY = 1e-6
_EVIDENCE_STEPS, _EVIDENCE_TOLERANCE = 300, 1e-7


def chained_fills(
    runners: DataFrame,
    encoding: DataFrame,
    sweeps: int = 10,
    penalty: float = 1.0,
    tune: bool = False,
) -> DataFrame:
    """Initialize missing paces to the split means, then regress each split on the others, gender and age category.

    Each sweep visits the splits from fewest to most missing values. ``penalty`` is the L2 penalty on the
    coefficients of the scaled paces and one-hot indicators; the intercept is not penalised. With ``tune``,
    each regression starts from that penalty and adjusts it to maximise the Bayesian evidence.
    """
    if penalty <= 0:
        raise ValueError(
            "the penalty must be positive, because the indicators add up to the intercept"
        )
    terms = [
        "1D",
        *(f"coalesce(double(paces[{index}]), 0D)" for index in range(len(SPLITS))),
    ]
    products = ", ".join(
        f"sum(t{a} * t{b})"
        for a, b in combinations_with_replacement(range(_N_TERMS), 2)
    )
    weights = (
        build_pace_profiles(runners)
        .selectExpr(
            *_COHORT_KEY, *(f"{term} AS t{index}" for index, term in enumerate(terms))
        )
        .groupBy(*_COHORT_KEY)
        .agg(expr(f"array({products}) AS products"))
        .join(
            encoding.filter("centres IS NOT NULL").select(
                "edition_id", "centres", "scales"
            ),
            "edition_id",
        )
        .repartition(runners.sparkSession.sparkContext.defaultParallelism, "edition_id")
        .groupBy("edition_id")
        .applyInArrow(
            lambda cohorts: _fit_edition(cohorts, sweeps, penalty, tune),
            "edition_id bigint, gender string, age_cat string, known int, split_no int, weights array<double>",
        )
    )
    prediction = " + ".join(
        f"weights[{index}] * {term}" for index, term in enumerate(terms)
    )
    return (
        build_pace_profiles(runners.filter(has_missing_pace()))
        .join(broadcast_if_small(weights), _COHORT_KEY)
        .selectExpr("edition_id", "row_id", "split_no", f"{prediction} AS pace")
    )


def _fit_edition(
    cohorts: pa.Table, sweeps: int, penalty: float, tune: bool
) -> pa.Table:
    """Fit the term weights that predict the pace in s/km for each cohort and missing split."""
    products = np.zeros((len(cohorts), _N_TERMS, _N_TERMS))
    a, b = np.triu_indices(_N_TERMS)
    products[:, a, b] = products[:, b, a] = to_matrix(cohorts["products"])
    cohort_sizes = products[:, 0, 0]
    observed = (cohorts["known"].to_numpy()[:, None] * 2 + 1) >> np.arange(
        _N_TERMS
    ) & 1 == 1
    centres, scales = (
        np.r_[np.nan, to_matrix(cohorts[name][:1])[0]] for name in ("centres", "scales")
    )
    genders = factorize(cohorts["gender"])
    ages = factorize(cohorts["age_cat"])

    # transforms[c, i] maps the terms of a runner in cohort c to the scaled pace at split i.
    transforms = np.zeros_like(products)
    transforms[:, 0, 0] = 1
    n_observed = cohort_sizes @ observed
    for split in np.flatnonzero(n_observed)[1:]:
        mean = products[:, 0, split].sum() / n_observed[split]
        transforms[:, split, 0] = (
            np.where(observed[:, split], 0, mean) - centres[split]
        ) / scales[split]
        transforms[observed[:, split], split, split] = 1 / scales[split]

    to_impute = ~observed & (n_observed > 0)
    imputation_order = [
        split
        for split in np.argsort(-n_observed, kind="stable")
        if to_impute[:, split].any()
    ]
    for split in imputation_order * sweeps:
        train_mask = observed[:, split]
        missing_mask = to_impute[:, split]
        moments = (
            transforms[train_mask]
            @ products[train_mask]
            @ transforms[train_mask].transpose(0, 2, 1)
        )
        ridge = _Ridge(moments, split, genders, ages, train_mask)
        term_coefs, gender_coefs, age_coefs = ridge.coefficients(
            ridge.most_evident_penalty(penalty) if tune else penalty
        )
        transforms[missing_mask, split] = term_coefs @ transforms[missing_mask]
        transforms[missing_mask, split, 0] += (
            gender_coefs[genders[missing_mask]] + age_coefs[ages[missing_mask]]
        )

    cohort, split = np.nonzero(to_impute)
    weights = transforms[cohort, split] * scales[split, None]
    weights[:, 0] += centres[split]
    result = cohorts.select(_COHORT_KEY).take(cohort)
    return result.append_column("split_no", pa.array(split, pa.int32())).append_column(
        "weights", to_list_array(weights)
    )


class _Ridge:
    """Ridge regression of one term on the others, gender and age category, fitted from the training cohorts' moments.

    Age categories are mutually exclusive, so their block of the normal equations is diagonal and is
    eliminated first. The cost then grows only linearly with the number of categories.
    """

    def __init__(
        self,
        moments: np.ndarray,
        target: int,
        genders: np.ndarray,
        ages: np.ndarray,
        train_mask: np.ndarray,
    ):
        gender_one_hot = np.eye(genders.max() + 1)[genders[train_mask]]
        sums = np.hstack([moments[:, 0], gender_one_hot * moments[:, 0, :1]])
        self._gram = np.zeros((sums.shape[1], sums.shape[1]))
        self._gram[:_N_TERMS, :_N_TERMS] = moments.sum(axis=0)
        self._gram[_N_TERMS:] = gender_one_hot.T @ sums
        self._gram[:, _N_TERMS:] = self._gram[_N_TERMS:].T
        self._age_sums = np.zeros((ages.max() + 1, len(self._gram)))
        np.add.at(self._age_sums, ages[train_mask], sums)
        self._target, self._inputs = target, np.delete(
            np.arange(len(self._gram)), target
        )

    def coefficients(self, penalty: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the term, gender and age category coefficients."""
        coefs, age_coefs, *_ = self._solve(penalty)
        return coefs[:_N_TERMS], coefs[_N_TERMS:], age_coefs

    def most_evident_penalty(self, penalty: float) -> float:
        """Return the penalty that maximises the evidence: the ratio of coefficient precision to noise precision.

        Uses MacKay's updates ("Bayesian interpolation", 1992). If the evidence is too flat for them to
        converge within the iteration limit, the choice hardly matters and the last estimate is returned.
        """
        n_rows = self._gram[0, 0]
        for _ in range(_EVIDENCE_STEPS):
            coefs, age_coefs, loss, normal_matrix, shrunk_means = self._solve(penalty)
            inverse = np.linalg.inv(normal_matrix)
            age_variances = 1 / (self._age_sums[:, 0] + penalty) + (
                shrunk_means @ inverse * shrunk_means
            ).sum(axis=1)
            effective_dof = np.sum(
                1 - penalty * np.r_[inverse.diagonal()[1:], age_variances]
            ).clip(0, n_rows - 1)
            squared_norm = coefs[1:] @ coefs[1:] + age_coefs @ age_coefs
            coef_precision = (effective_dof + 2 * _PRIOR) / (squared_norm + 2 * _PRIOR)
            noise_precision = (n_rows - effective_dof + 2 * _PRIOR) / (
                max(loss - penalty * squared_norm, 0) + 2 * _PRIOR
            )
            previous_penalty = penalty
            penalty = max(coef_precision / noise_precision, _MIN_PENALTY)
            if (
                abs(penalty - previous_penalty)
                <= _EVIDENCE_TOLERANCE * previous_penalty
            ):
                break
        return penalty

    def _solve(
        self, penalty: float
    ) -> tuple[np.ndarray, np.ndarray, float, np.ndarray, np.ndarray]:
        """Return the coefficients, age coefficients, penalised loss, reduced normal matrix and shrunk per-age means."""
        inputs, target = self._inputs, self._target
        shrunk_means = self._age_sums / (self._age_sums[:, :1] + penalty)
        gram = self._gram - self._age_sums.T @ shrunk_means
        normal_matrix = gram[np.ix_(inputs, inputs)] + np.diag(
            np.where(inputs == 0, 0.0, penalty)
        )
        coefs = np.zeros(len(gram))
        coefs[inputs] = np.linalg.solve(normal_matrix, gram[inputs, target])
        age_coefs = shrunk_means[:, target] - shrunk_means @ coefs
        loss = gram[target, target] - gram[target] @ coefs
        return coefs, age_coefs, loss, normal_matrix, shrunk_means[:, inputs]


register_module_by_value(__name__)
