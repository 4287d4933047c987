"""Row-by-row NumPy reference implementations of the numerical methods."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd

from splitline.course import PACE_COLUMNS


def robust(paces: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
    return paces.quantile(0.5), paces.quantile(0.75) - paces.quantile(0.25)


class EditionMatrix:
    """One edition's runners in ``row_id`` order."""

    def __init__(self, rows: list[dict], scaler=robust):
        pdf = pd.DataFrame(rows)
        self.ids = pdf["row_id"].to_numpy()
        self.paces = pdf[list(PACE_COLUMNS)].to_numpy(float)
        self.stored = ~np.isnan(self.paces)
        self.splits = np.flatnonzero(self.stored.any(axis=0))
        self.centres, spreads = np.array(scaler(pd.DataFrame(self.paces)))
        self.scales = np.where(spreads == 0, 1, spreads)
        self.indicators = pd.get_dummies(pdf[["gender", "age_cat"]]).to_numpy(float)

    def gaps(self) -> Iterator[tuple[int, int]]:
        return (
            (row, split)
            for split in self.splits
            for row in np.flatnonzero(~self.stored[:, split])
        )

    def fill(self, row: int, split: int, pace: float) -> dict:
        return {
            "row_id": int(self.ids[row]),
            "split_no": int(split) + 1,
            "pace": float(pace),
        }

    def distances(self, row: int) -> np.ndarray:
        squared_diffs = ((self.paces - self.paces[row]) / self.scales) ** 2
        total = np.nansum(squared_diffs, axis=1) + (
            (self.indicators - self.indicators[row]) ** 2
        ).sum(axis=1)
        return np.round(
            total / ((~np.isnan(squared_diffs)).sum(axis=1) + self.indicators.shape[1]),
            9,
        )

    def nearest(self, row: int, split: int, count: int = 5) -> np.ndarray:
        order = np.argsort(self.distances(row), kind="stable")
        return order[self.stored[order, split]][:count]


def iter_edition_matrices(
    runners: list[dict], scaler=robust
) -> Iterator[EditionMatrix]:
    sorted_runners = sorted(runners, key=lambda row: (row["edition_id"], row["row_id"]))
    return (
        EditionMatrix(list(rows), scaler)
        for _, rows in groupby(sorted_runners, lambda row: row["edition_id"])
    )


def resample_runners(runners: list[dict], count: int, edition_id: int) -> list[dict]:
    """Build a synthetic edition by sampling ``count`` runners with replacement and applying per-runner and per-pace noise."""
    rng = np.random.default_rng(edition_id)
    resampled = []
    for row_no, index in enumerate(rng.integers(len(runners), size=count)):
        row, factors = runners[index], rng.normal(1, 0.03) * rng.normal(
            1, 0.015, len(PACE_COLUMNS)
        )
        paces = {
            name: row[name] and round(row[name] * factor)
            for name, factor in zip(PACE_COLUMNS, factors.tolist())
        }
        resampled.append(
            row
            | paces
            | {"row_id": (edition_id << 32) + row_no, "edition_id": edition_id}
        )
    return resampled


def median_fills(runners: list[dict]) -> Iterator[dict]:
    for edition in iter_edition_matrices(runners):
        yield from (
            edition.fill(row, split, edition.centres[split])
            for row, split in edition.gaps()
        )


def neighbour_fills(
    runners: list[dict], count: int = 5, scaler=robust
) -> Iterator[dict]:
    for edition in iter_edition_matrices(runners, scaler):
        for row, split in edition.gaps():
            donors = edition.nearest(row, split, count)
            donor_fields = {
                "n_donors": len(donors),
                "donor_ids": sorted(edition.ids[donors].tolist()),
            }
            yield edition.fill(
                row, split, edition.paces[donors, split].mean()
            ) | donor_fields


def most_evident_penalty(inputs: np.ndarray, target: np.ndarray) -> float:
    """Estimate the Bayesian ridge penalty using the SVD of the centred inputs and MacKay's evidence updates."""
    inputs = inputs - inputs.mean(axis=0)
    target = target - target.mean()
    penalty = 1.0
    u, s, vt = np.linalg.svd(inputs, full_matrices=False)
    for _ in range(300):
        weights = vt.T @ (s / (s**2 + penalty) * (u.T @ target))
        effective_dof = np.sum(s**2 / (s**2 + penalty))
        weight_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(target) - effective_dof + 2e-6) / (
            np.sum((target - inputs @ weights) ** 2) + 2e-6
        )
        previous_penalty = penalty
        penalty = max(weight_precision / noise_precision, 1e-6)
        if abs(penalty / previous_penalty - 1) < 1e-10:
            break
    return penalty


def chained_fills(
    runners: list[dict], scaler=robust, choose_penalty=lambda inputs, target: 1.0
) -> Iterator[dict]:
    for edition in iter_edition_matrices(runners, scaler):
        scaled = (edition.paces - edition.centres) / edition.scales
        for split in edition.splits:
            scaled[~edition.stored[:, split], split] = np.nanmean(scaled[:, split])
        incomplete_splits = [
            split for split in edition.splits if not edition.stored[:, split].all()
        ]
        for split in (
            sorted(incomplete_splits, key=lambda split: -edition.stored[:, split].sum())
            * 10
        ):
            other_paces = scaled[:, edition.splits[edition.splits != split]]
            inputs = np.column_stack(
                [np.ones(len(scaled)), other_paces, edition.indicators]
            )
            observed = edition.stored[:, split]
            penalty_rows = np.eye(inputs.shape[1])[1:] * np.sqrt(
                choose_penalty(inputs[observed, 1:], scaled[observed, split])
            )
            padded_target = np.concatenate(
                [scaled[observed, split], np.zeros(len(penalty_rows))]
            )
            scaled[~observed, split] = (
                inputs[~observed]
                @ np.linalg.lstsq(
                    np.vstack([inputs[observed], penalty_rows]), padded_target
                )[0]
            )
        paces = scaled * edition.scales + edition.centres
        yield from (
            edition.fill(row, split, paces[row, split]) for row, split in edition.gaps()
        )


def yeo_johnson(values: np.ndarray, power: float) -> np.ndarray:
    """Apply the Yeo-Johnson transform, using extended precision so the naive formula is accurate enough."""
    shifted_abs = np.abs(np.asarray(values, np.longdouble)) + 1
    positive_branch = (
        np.log(shifted_abs) if power == 0 else (shifted_abs**power - 1) / power
    )
    negative_branch = (
        np.log(shifted_abs)
        if power == 2
        else (shifted_abs ** (2 - power) - 1) / (2 - power)
    )
    return np.where(values >= 0, positive_branch, -negative_branch)


def fit_yeo_johnson_power(values: np.ndarray) -> float:
    def log_likelihood(power: float) -> float:
        jacobian = (power - 1) * np.mean(np.sign(values) * np.log1p(np.abs(values)))
        return jacobian - np.log(yeo_johnson(values, power).var()) / 2

    low, high = -2.0, 2.0
    while high - low > 1e-4:
        left = low + (high - low) / 3
        right = high - (high - low) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    return (low + high) / 2


def skewness(values: np.ndarray) -> float:
    n = len(values)
    deviations = values - values.mean()
    if values.min() == values.max():
        return 0.0
    return float(
        np.mean(deviations**3)
        / np.mean(deviations**2) ** 1.5
        * np.sqrt(n * (n - 1))
        / (n - 2)
    )


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (len(labels) - n_positive)
    )
