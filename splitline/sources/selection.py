"""Selects the imputed runner records used as input to a report, dataset or model."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from splitline.course import IMPUTERS
from splitline.operators import features
from splitline.sources import schemas
from splitline.sources.output import OutputStore
from splitline.sources.study import EXTENDED, Study
from splitline.sources.tables import RaceTables

DEFAULT_IMPUTER = "iter"


@dataclass(frozen=True)
class Selection:
    """Selects runners from the ``filled_runners`` input table, or from the study in ``study_dir`` (read-only).

    If ``imputer`` is not set, reports cover all imputers and models use `DEFAULT_IMPUTER`.
    """

    study_dir: str | None = None
    imputer: str | None = None
    races: Sequence[str] | None = None
    years: Sequence[int] | None = None

    def __post_init__(self):
        Study.check_names(EXTENDED, self.imputer)

    def of_one_imputer(self) -> "Selection":
        return replace(self, imputer=self.imputer or DEFAULT_IMPUTER)

    def completed(self, spark: SparkSession, data_dir: str) -> DataFrame:
        if self.study_dir:
            return self._published(spark).selectExpr(*schemas.FILLED_RUNNERS.names)
        runners_df = RaceTables(spark, data_dir, self.races, self.years).read(
            "filled_runners"
        )
        return (
            runners_df.filter(col("imputer") == self.imputer)
            if self.imputer
            else runners_df
        )

    def model_rows(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the input for all models: one imputer's extended runner records, excluding rows with nulls."""
        selection = self.of_one_imputer()
        if self.study_dir:
            return selection._published(spark).selectExpr(
                *schemas.EXTENDED_RUNNERS.names
            )
        tables = RaceTables(spark, data_dir)
        weather_df = features.edition_weather(tables.weather, tables.editions)
        return features.extend(
            selection.completed(spark, data_dir), weather_df
        ).dropna()

    def _published(self, spark: SparkSession) -> DataFrame:
        imputers = [self.imputer] if self.imputer else IMPUTERS
        return Study(OutputStore(spark, self.study_dir)).published(
            imputers, self.races, self.years
        )
