"""Spark ML stages for the fitted transforms, so they can be used in a `Pipeline`, tuned, saved and loaded."""

from collections.abc import Sequence
from typing import ClassVar

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame

from splitline.course import FINISH, get_columns_through_split
from splitline.models import matrices
from splitline.models.categories import CategoryTable, FeatureLayout
from splitline.models.matrices import (
    CATEGORY_COLUMNS,
    REFERENCE_CATEGORY,
    TargetTransform,
)
from splitline.models.power import PowerTransform, SkewLimits
from splitline.models.scaling import Scaler, describe_columns
from splitline.operators.quantiles import value_counts
from splitline.sources.model_store import ModelStore


def _param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Estimator(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Base estimator that accepts its params as keyword arguments."""

    defaults: ClassVar[dict] = {}

    def __init__(self, **params):
        super().__init__()
        self._setDefault(**self.defaults)
        self._set(**params)


class _Model(Model, MLReadable, MLWritable):
    """Wraps a ``fitted`` transform of type ``kind``, persisted with `ModelStore` in the stage's directory."""

    kind: ClassVar[type]

    def __init__(self, fitted=None):
        super().__init__()
        self.fitted = fitted

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(dataset)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        ModelStore(self.sparkSession, path).save("fitted", self.instance.fitted)


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> _Model:
        model = super().load(path)
        model.fitted = ModelStore(self.sparkSession, path).load("fitted", model.kind)
        return model


class SkewCorrectorModel(_Model):
    kind = PowerTransform


class SkewCorrector(_Estimator, HasInputCols):
    """Applies a Yeo-Johnson transform in place to the ``inputCols`` whose skewness is outside ``limits``."""

    limits = _param(
        "limits",
        "the least and the greatest skewness that is left alone",
        TypeConverters.toListFloat,
    )
    defaults = {"limits": [SkewLimits.least_skewness, SkewLimits.greatest_skewness]}

    def _fit(self, dataset: DataFrame) -> SkewCorrectorModel:
        counts = value_counts(dataset, [], self.getInputCols())
        limits = SkewLimits(*self.getOrDefault(self.limits))
        return SkewCorrectorModel(
            PowerTransform.fit_skewed(counts, describe_columns(counts), limits)
        )


class ExactScalerModel(_Model):
    kind = Scaler


class ExactScaler(_Estimator, HasInputCols):
    """Scales ``inputCols`` in place using exact quartiles if ``robust``, otherwise the mean and population stddev."""

    robust = _param(
        "robust",
        "whether to use the median and the interquartile range",
        TypeConverters.toBoolean,
    )
    defaults = {"robust": True}

    def _fit(self, dataset: DataFrame) -> ExactScalerModel:
        fit = Scaler.robust if self.getOrDefault(self.robust) else Scaler.standard
        columns = self.getInputCols()
        return ExactScalerModel(fit(value_counts(dataset, [], columns), columns))


class FinishTargetModel(_Model):
    kind = TargetTransform

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.with_target(dataset)


class FinishTarget(_Estimator):
    """Adds the normalised finish time as ``target``. The model's ``fitted.in_seconds`` is the inverse transform."""

    def _fit(self, dataset: DataFrame) -> FinishTargetModel:
        return FinishTargetModel(TargetTransform.fit(dataset))


class FeatureAssemblerModel(_Model):
    kind = FeatureLayout

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.with_features(dataset, sparse=True)


class FeatureAssembler(_Estimator, HasInputCols):
    """Adds a sparse ``features`` vector: the ``before`` columns, one-hot encoded ``inputCols``, then ``after``."""

    before = _param(
        "before",
        "numeric columns that precede the indicators",
        TypeConverters.toListString,
    )
    after = _param(
        "after",
        "numeric columns that follow the indicators",
        TypeConverters.toListString,
    )
    without = _param(
        "without",
        "pairs of a column and a value that get no indicator",
        TypeConverters.toList,
    )
    defaults = {"before": [], "after": [], "without": []}

    def _fit(self, dataset: DataFrame) -> FeatureAssemblerModel:
        categories = CategoryTable.fit(dataset, self.getInputCols())
        for column, value in self.getOrDefault(self.without):
            categories = categories.without(column, value)
        before, after = map(self.getOrDefault, (self.before, self.after))
        return FeatureAssemblerModel(FeatureLayout(before, categories, after))


def classification_pipeline(
    last_split: int | None = None, skew: SkewLimits = SkewLimits()
) -> Pipeline:
    """Build a pipeline that transforms model input rows into the features of `matrices.classification_matrix`."""
    edition_cols = matrices.EDITION_FEATURES["classification"]
    split_cols = get_columns_through_split(
        matrices.validate_last_split(last_split, FINISH.number)
    )
    corrector = SkewCorrector(
        inputCols=[*edition_cols, *split_cols],
        limits=[skew.least_skewness, skew.greatest_skewness],
    )
    return Pipeline(
        stages=[corrector, *_build_feature_stages(edition_cols, split_cols)]
    )


def regression_pipeline(last_split: int | None = None) -> Pipeline:
    """Build a pipeline that transforms model input rows into the target and features of `matrices.regression_matrix`."""
    split_cols = get_columns_through_split(
        matrices.validate_last_split(last_split, FINISH.number - 1)
    )
    return Pipeline(
        stages=[
            FinishTarget(),
            *_build_feature_stages(matrices.EDITION_FEATURES["regression"], split_cols),
        ]
    )


def _build_feature_stages(
    edition_cols: Sequence[str], split_cols: Sequence[str]
) -> list[Estimator]:
    return [
        ExactScaler(inputCols=split_cols),
        ExactScaler(inputCols=edition_cols, robust=False),
        FeatureAssembler(
            before=edition_cols,
            inputCols=CATEGORY_COLUMNS,
            after=split_cols,
            without=[REFERENCE_CATEGORY],
        ),
    ]
