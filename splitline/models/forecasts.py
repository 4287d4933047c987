"""Mid-race forecasts of finish time and dropout risk.

Both are generalised linear models fitted with Spark ML. The main features are the ratios of each
segment's pace to the runner's average pace so far, as these best predict the rest of the race.
A fitted model is a native column expression, so scoring needs no Python UDF or shuffle.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from splitline.course import (
    COURSE_KM,
    FINISH,
    SPLITS,
    WEATHER_COLUMNS,
    get_columns_through_split,
)
from splitline.functions.categories import dropout_label
from splitline.functions.conditions import lookup_value
from splitline.functions.sql_text import sql_array, sql_double_literal
from splitline.models.scaling import OneHot
from splitline.operators.folds import TRAIN, VALIDATION
from splitline.session import run_concurrently

CATEGORY_COLUMNS = ("gender", "age_cat")
PENALTIES = (1e-4, 1e-2, 1e-1)

# Clamp paces to plausible ranges so that timing errors cannot produce non-finite forecasts.
_PACE_RANGE = (120, 1800)
_PACE_RATIO_RANGE = (0.25, 4)


def _clamp(expr: str, bounds: tuple[float, float]) -> str:
    return f"least(greatest({expr}, {bounds[0]}D), {bounds[1]}D)"


@dataclass(frozen=True)
class ForecastFeatures:
    """The features available for a runner at split number ``horizon``."""

    horizon: int
    uses_weather: bool
    one_hot: OneHot

    def __post_init__(self):
        if not 1 <= self.horizon < FINISH.number:
            raise ValueError(
                f"the horizon must be a split before the finish, not {self.horizon}"
            )

    @property
    def km_run(self) -> float:
        return sum(split.segment_km for split in SPLITS[: self.horizon])

    @property
    def time_run(self) -> str:
        return SPLITS[self.horizon - 1].time

    @property
    def mean_pace(self) -> str:
        return _clamp(f"{self.time_run} / {self.km_run}D", _PACE_RANGE)

    def are_present(self) -> Column:
        columns = (
            *self.one_hot.categories,
            *self._weather,
            *get_columns_through_split(self.horizon),
        )
        return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))

    def numeric_features(self) -> tuple[str, ...]:
        """Return SQL expressions for the numeric features, which precede the one-hot indicators."""
        ratios = (
            _clamp(f"{split.pace} / {self.mean_pace}", _PACE_RATIO_RANGE)
            for split in SPLITS[: self.horizon]
        )
        return (
            f"ln({self.mean_pace})",
            *(f"ln({ratio})" for ratio in ratios),
            *self._weather,
        )

    def features(self) -> Column:
        return concat(
            sql_array(self.numeric_features()),
            self.one_hot.indicators().cast("array<double>"),
        )

    @property
    def _weather(self) -> tuple[str, ...]:
        return WEATHER_COLUMNS if self.uses_weather else ()


@dataclass(frozen=True)
class ForecastModel(ABC):
    """Base class for forecast models. Empty ``coefficients`` give an intercept-only model."""

    family: ClassVar[str]

    inputs: ForecastFeatures
    penalty: float
    intercept: float
    coefficients: list[float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        horizons: Sequence[int],
        penalties: Sequence[float] = PENALTIES,
        uses_weather: bool = True,
    ) -> list[Self]:
        """Fit one model per horizon on the "train" ``fold``, selecting the penalty by "validation" loss."""
        train_df = df.filter(col("fold") == TRAIN)
        one_hot = OneHot.fit(train_df, CATEGORY_COLUMNS)
        all_inputs = [
            ForecastFeatures(horizon, uses_weather, one_hot) for horizon in horizons
        ]
        fallback_intercept = cls._constant_for(train_df)
        if fallback_intercept is not None:
            return [cls(inputs, 0.0, fallback_intercept, []) for inputs in all_inputs]

        jobs = [
            partial(cls._fit_one, train_df, inputs, penalty)
            for inputs in all_inputs
            for penalty in penalties
        ]
        candidates = run_concurrently(df.sparkSession, jobs)
        if len(penalties) == 1:
            return candidates
        validation_df = df.filter(col("fold") == VALIDATION)
        losses = validation_df.agg(*(avg(model.loss()) for model in candidates)).first()
        ranked = [
            model
            for _, model in sorted(
                zip(losses, candidates), key=lambda pair: pair[0] or 0.0
            )
        ]
        return [
            next(model for model in ranked if model.inputs == inputs)
            for inputs in all_inputs
        ]

    @abstractmethod
    def prediction(self) -> Column:
        """Return the per-row prediction, which is null if any input is null."""

    @abstractmethod
    def loss(self) -> Column:
        """Return the per-row loss for labelled data."""

    @classmethod
    @abstractmethod
    def _response(cls, inputs: ForecastFeatures) -> Column:
        """Return the response variable of the linear model."""

    @classmethod
    @abstractmethod
    def _constant_for(cls, train_df: DataFrame) -> float | None:
        """Return a fallback intercept if the training data is insufficient to fit a model, otherwise None."""

    @classmethod
    def _fit_one(
        cls, train_df: DataFrame, inputs: ForecastFeatures, penalty: float
    ) -> Self:
        features = array_to_vector(inputs.features()).alias("features")
        label = cls._response(inputs).alias("label")
        estimator = GeneralizedLinearRegression(
            family=cls.family, regParam=penalty, tol=1e-4
        )
        model = estimator.fit(train_df.select(features, label))
        return cls(
            inputs, penalty, model.intercept, model.coefficients.toArray().tolist()
        )

    def _linear_predictor(self) -> Column:
        if not self.coefficients:
            return lit(self.intercept)
        weights = iter(self.coefficients)
        terms = [
            f"{sql_double_literal(next(weights))} * {feature}"
            for feature in self.inputs.numeric_features()
        ]
        predictor = F.expr(" + ".join([sql_double_literal(self.intercept), *terms]))
        for column, values in self.inputs.one_hot.categories.items():
            predictor += lookup_value(
                col(column),
                {value: next(weights) for value in values},
                otherwise=lit(0.0),
            )
        return predictor


class FinishTimeModel(ForecastModel):
    """Predicts finish time by modelling the ratio of a runner's remaining pace to their pace so far."""

    family = "gaussian"

    def prediction(self) -> Column:
        low, high = _PACE_RATIO_RANGE
        pace_ratio = least(greatest(exp(self._linear_predictor()), lit(low)), lit(high))
        finish_seconds = col(self.inputs.time_run) + pace_ratio * F.expr(
            self._rest_at_even_pace(self.inputs)
        )
        return when(self.inputs.are_present(), finish_seconds)

    def loss(self) -> Column:
        return F.abs(self.prediction() - col(FINISH.time))

    @classmethod
    def _response(cls, inputs: ForecastFeatures) -> Column:
        pace_ratio = f"(double({FINISH.time}) - {inputs.time_run}) / {cls._rest_at_even_pace(inputs)}"
        return F.expr(f"ln({_clamp(pace_ratio, _PACE_RATIO_RANGE)})")

    @classmethod
    def _constant_for(cls, train_df: DataFrame) -> float | None:
        return 0.0 if train_df.isEmpty() else None

    @staticmethod
    def _rest_at_even_pace(inputs: ForecastFeatures) -> str:
        return f"({COURSE_KM - inputs.km_run}D * {inputs.mean_pace})"


class DropoutModel(ForecastModel):
    """Predicts the probability that a runner won't finish."""

    family = "binomial"

    def prediction(self) -> Column:
        return when(self.inputs.are_present(), 1 / (1 + exp(-self._linear_predictor())))

    def loss(self) -> Column:
        return log1p(exp((1 - 2 * dropout_label()) * self._linear_predictor()))

    @classmethod
    def _response(cls, inputs: ForecastFeatures) -> Column:
        return dropout_label().cast("double")

    @classmethod
    def _constant_for(cls, train_df: DataFrame) -> float | None:
        n_finishers, n_dropouts = train_df.agg(
            *(count_if(dropout_label() == label) for label in (0, 1))
        ).first()
        return (
            None
            if n_finishers and n_dropouts
            else math.log((n_dropouts + 1) / (n_finishers + 1))
        )
