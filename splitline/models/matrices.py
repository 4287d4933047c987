"""Build feature matrices from model rows for training classifiers and regressors."""

from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from splitline.course import (
    DNF_COLUMNS,
    FINISH,
    SPLIT_COLUMNS,
    WEATHER_COLUMNS,
    get_columns_through_split,
)
from splitline.functions.categories import dropout_label
from splitline.models.categories import CategoryTable, FeatureLayout
from splitline.models.power import PowerTransform, SkewLimits
from splitline.models.scaling import Scaler, describe_columns
from splitline.operators.folds import TRAIN, Folds
from splitline.operators.quantiles import value_counts
from splitline.session import run_concurrently
from splitline.sources.scratch import checkpoint

# Edition-level feature columns for each model type.
EDITION_FEATURES = {
    "classification": (*WEATHER_COLUMNS, *DNF_COLUMNS),
    "regression": WEATHER_COLUMNS,
}
CATEGORY_COLUMNS = ("age_cat", "gender", "runner_type")
# With two genders, the indicators are perfectly collinear, so the one for men is dropped.
REFERENCE_CATEGORY = ("gender", "M")

FitOn = Literal["all", "train"]


@dataclass(frozen=True)
class ColumnTransform:
    """Optional skew correction, scaling (robust for splits, standard for edition features) and one-hot encoding."""

    power: PowerTransform
    scaler: Scaler
    categories: CategoryTable

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        mode: str = "classification",
        skew: SkewLimits | None = None,
    ) -> "ColumnTransform":
        """Fit the transforms for ``mode``, power-transforming columns outside the ``skew`` limits if given.

        The input is scanned twice: once for split value counts, and once for counts by edition and category.
        """
        if mode not in EDITION_FEATURES:
            raise ValueError(
                f"unknown mode {mode!r}; choose from {list(EDITION_FEATURES)}"
            )

        def fit_power(counts: DataFrame) -> PowerTransform:
            return (
                PowerTransform.fit_skewed(counts, describe_columns(counts), skew)
                if skew
                else PowerTransform({})
            )

        def fit_splits() -> tuple[PowerTransform, Scaler]:
            power = fit_power(counts := value_counts(rows, [], SPLIT_COLUMNS))
            return power, Scaler.robust(
                counts, SPLIT_COLUMNS, through=power.of_long_form
            )

        def fit_editions(cohorts: DataFrame) -> tuple[PowerTransform, Scaler]:
            power = fit_power(
                counts := value_counts(
                    cohorts, [], columns := EDITION_FEATURES[mode], weight="count"
                )
            )
            return power, Scaler.standard(
                counts.withColumn("value", power.of_long_form("value")), columns
            )

        def fit_editions_and_categories() -> ColumnTransform:
            cohorts = checkpoint(
                rows.groupBy(*EDITION_FEATURES[mode], *CATEGORY_COLUMNS).count()
            )
            jobs = [
                partial(fit_editions, cohorts),
                partial(CategoryTable.fit, cohorts, CATEGORY_COLUMNS),
            ]
            numeric_transforms, categories = run_concurrently(rows.sparkSession, jobs)
            return cls(*numeric_transforms, categories)

        (power, scaler), non_split = run_concurrently(
            rows.sparkSession, [fit_splits, fit_editions_and_categories]
        )
        return cls(
            PowerTransform(power.powers | non_split.power.powers),
            scaler | non_split.scaler,
            non_split.categories,
        )

    def scale(self, rows: DataFrame) -> DataFrame:
        """Replace the numeric columns with their power-transformed and scaled values."""
        return self.scaler.transform(self.power.transform(rows))


@dataclass(frozen=True)
class TargetTransform:
    """Transforms finish times to roughly standard normal, and converts predictions back to seconds."""

    power: PowerTransform
    scaler: Scaler

    @classmethod
    def fit(cls, rows: DataFrame) -> "TargetTransform":
        counts = value_counts(
            rows.select(col(FINISH.time).alias("target")), [], ["target"]
        )
        power = PowerTransform.fit(counts, describe_columns(counts))
        return cls(
            power,
            Scaler.standard(
                counts.withColumn("value", power.of_long_form("value")), ["target"]
            ),
        )

    def with_target(self, rows: DataFrame) -> DataFrame:
        """Add ``target``, the transformed finish time."""
        return self.scaler.transform(
            self.power.transform(rows.withColumn("target", col(FINISH.time)))
        )

    def in_seconds(self, rows: DataFrame, column: str) -> DataFrame:
        """Inverse-transform ``column`` from the target scale to seconds, rounded to the millisecond."""
        target_df = rows.select(struct("*").alias("given"), col(column).alias("target"))
        seconds = F.round("target", 3).alias(column)
        restored_df = self.power.inverse(self.scaler.inverse(target_df))
        return restored_df.select(
            [seconds if name == column else f"given.{name}" for name in rows.columns]
        )


class FeatureMatrix(NamedTuple):
    """Features and their fitted transforms. ``rows`` has ``row_id``, the label or target, ``fold`` and ``features``."""

    rows: DataFrame
    feature_names: DataFrame
    columns: ColumnTransform
    target: TargetTransform | None = None


def classification_matrix(
    rows: DataFrame,
    last_split: int | None = None,
    folds: Folds = Folds(),
    fit_on: FitOn = "all",
    skew: SkewLimits = SkewLimits(),
    sparse: bool = False,
) -> FeatureMatrix:
    """Build features up to ``last_split`` (None for all), with ``label`` 1 for dropouts and stratified folds.

    ``fit_on="train"`` prevents leakage from the held-out folds into the transforms. ``sparse`` returns
    Spark ML vectors instead of arrays.
    """
    last_split = validate_last_split(last_split, FINISH.number)
    folds_df = _with_folds(rows.withColumn("label", dropout_label()), folds, "label")
    preprocessor = ColumnTransform.fit(
        _select_fit_rows(folds_df, fit_on), "classification", skew
    )
    return _assemble_matrix(
        folds_df, "label", preprocessor, "classification", last_split, sparse
    )


def regression_matrix(
    rows: DataFrame,
    last_split: int | None = None,
    folds: Folds = Folds(),
    fit_on: FitOn = "all",
    sparse: bool = False,
) -> FeatureMatrix:
    """Build features up to ``last_split`` (None for all before the finish), with finish time as ``target``."""
    last_split = validate_last_split(last_split, FINISH.number - 1)
    folds_df = _with_folds(rows, folds)
    fit_df = _select_fit_rows(folds_df, fit_on)
    preprocessor, target = run_concurrently(
        rows.sparkSession,
        [
            lambda: ColumnTransform.fit(fit_df, "regression"),
            lambda: TargetTransform.fit(fit_df),
        ],
    )
    matrix = _assemble_matrix(
        target.with_target(folds_df),
        "target",
        preprocessor,
        "regression",
        last_split,
        sparse,
    )
    return matrix._replace(target=target)


def validate_last_split(last_split: int | None, max_split: int) -> int:
    """Validate and return the last split number a model may use, defaulting to ``max_split``."""
    if last_split is not None and not 1 <= last_split <= max_split:
        raise ValueError(
            f"last_split must be between 1 and {max_split}, not {last_split}"
        )
    return last_split or max_split


def _with_folds(rows: DataFrame, folds: Folds, *stratify_by: str) -> DataFrame:
    """Add ``fold``. Filtering model rows reads every column, so row IDs are checkpointed for reuse across passes."""
    return rows.withColumn(
        "fold",
        folds.column(checkpoint(rows.select("row_id", *stratify_by)), *stratify_by),
    )


def _select_fit_rows(folds_df: DataFrame, fit_on: FitOn) -> DataFrame:
    if fit_on not in ("all", TRAIN):
        raise ValueError(f"fit_on must be 'all' or 'train', not {fit_on!r}")
    return folds_df if fit_on == "all" else folds_df.filter(col("fold") == TRAIN)


def _assemble_matrix(
    rows: DataFrame,
    label_col: str,
    preprocessor: ColumnTransform,
    mode: str,
    last_split: int,
    sparse: bool,
) -> FeatureMatrix:
    categories = preprocessor.categories.without(*REFERENCE_CATEGORY)
    layout = FeatureLayout(
        list(EDITION_FEATURES[mode]),
        categories,
        list(get_columns_through_split(last_split)),
    )
    matrix_df = layout.with_features(preprocessor.scale(rows), sparse).select(
        "row_id", label_col, "fold", "features"
    )
    return FeatureMatrix(matrix_df, layout.names(), preprocessor)
