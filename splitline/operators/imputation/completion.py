"""Configure imputers and merge imputed paces back into runner records."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    lit,
    transform,
    when,
)

from splitline.course import SPLIT_COLUMNS, SPLITS
from splitline.functions import cells
from splitline.functions.sql_text import sql_array
from splitline.operators import split_arrays
from splitline.operators.hints import with_pushdown_barrier
from splitline.operators.imputation.chained import chained_fills
from splitline.operators.imputation.encoding import (
    PaceScaler,
    fit_editions,
    has_missing_pace,
    median_fills,
    robust_scaling,
)
from splitline.operators.imputation.neighbours import nearest_donor_fills
from splitline.operators.validation import is_missing

_IMPUTERS = {"median": median_fills, "knn": nearest_donor_fills, "iter": chained_fills}
METHODS = tuple(_IMPUTERS)

# Takes the runners and their `fit_editions` result, and returns the imputed paces.
Imputer = Callable[[DataFrame, DataFrame], DataFrame]

_ROW_KEY = ["row_id", "edition_id"]


@dataclass(frozen=True)
class ImputerSettings:
    """Imputer configuration: the "knn" neighbour count, the "iter" sweeps and ridge penalty, and their pace scaler.

    With ``tune_penalty``, each regression selects its penalty by Bayesian evidence. A custom ``knn_imputer`` or
    ``iter_imputer`` overrides the corresponding built-in imputer.
    """

    neighbours: int = 5
    sweeps: int = 10
    penalty: float = 1.0
    tune_penalty: bool = False
    scaler: PaceScaler | None = None
    knn_imputer: Imputer | None = None
    iter_imputer: Imputer | None = None

    def encoding(self, runners: DataFrame) -> DataFrame:
        return fit_editions(runners, self.scaler or robust_scaling)

    def fills(self, method: str, runners: DataFrame, encoding: DataFrame) -> DataFrame:
        """Return the paces imputed by ``method``, which must be one of `METHODS`."""
        custom_imputer, options = self._of(method)
        return (custom_imputer or _IMPUTERS[method])(runners, encoding, **options)

    def bearing_on(self, method: str) -> tuple:
        """Return the settings that affect the output of ``method``."""
        return self.scaler, *self._of(method)

    def _of(self, method: str) -> tuple[Imputer | None, dict]:
        iter_options = {
            "sweeps": self.sweeps,
            "penalty": float(self.penalty),
            "tune": self.tune_penalty,
        }
        custom_imputer, options = {
            "median": (None, {}),
            "knn": (self.knn_imputer, {"neighbours": self.neighbours}),
            "iter": (self.iter_imputer, iter_options),
        }[method]
        return custom_imputer, {} if custom_imputer else options


def apply_fills(runners: DataFrame, fills: DataFrame) -> DataFrame:
    """Fill null paces with imputed values, and derive the time and speed of each fully missing split from its pace.

    Times accumulate across splits unrounded and are rounded at the end. Existing values are never
    overwritten, and runners with no missing pace pass through without a shuffle.
    """
    pace_aggs = (f"max(IF(split_no = {split.number}, pace, NULL))" for split in SPLITS)
    fills_by_runner = fills.groupBy(*_ROW_KEY).agg(sql_array(pace_aggs).alias("fills"))
    splits = sql_array(
        f"""struct({is_missing(split)} AS is_missing, {split.segment_km}D AS km, double({split.time}) AS time,
                   coalesce({split.pace}, fills[{split.number - 1}]) AS pace, {split.speed} AS speed)"""
        for split in SPLITS
    )

    def append_split_time(times: Column, split: Column) -> Column:
        imputed_time = element_at(times, -1) + split["pace"] * split["km"]
        return concat(
            times,
            array(when(split["is_missing"], imputed_time).otherwise(split["time"])),
        )

    times = F.slice(
        aggregate("splits", array(lit(0.0)), append_split_time), 2, len(SPLITS)
    )
    array_columns = {
        "times": transform(times, cells.whole_seconds),
        "paces": transform("splits.pace", cells.whole_seconds),
        "speeds": transform(
            "splits",
            lambda split: when(
                split["is_missing"], cells.pace_to_speed(split["pace"])
            ).otherwise(split["speed"]),
        ),
    }
    flagged_df = with_pushdown_barrier(runners, "has_gap", has_missing_pace())
    imputed_df = (
        flagged_df.filter("has_gap")
        .join(fills_by_runner, _ROW_KEY, "left")
        .withColumn("splits", splits)
        .withColumns(array_columns)
        .selectExpr(
            *(name for name in runners.columns if name not in SPLIT_COLUMNS),
            *split_arrays.UNPACK_EXPRS,
        )
    )
    return flagged_df.filter("NOT has_gap").drop("has_gap").unionByName(imputed_df)
