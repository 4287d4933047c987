"""Jobs that enrich completed runners with features, publish them, and load them for a study."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from splitline.operators import features
from splitline.sources.output import BY_RACE_AND_YEAR, OutputStore
from splitline.sources.scratch import checkpoint
from splitline.sources.study import COMPLETED, EXTENDED, Study
from splitline.sources.tables import RaceTables, filter_by_editions

log = logging.getLogger(__name__)


def extend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add race-day weather, runner type and the edition's dropout percentages to every completed runner.

    Editions without weather data are logged as errors and excluded from the result.
    """
    tables = RaceTables(spark, data_dir)
    completed = tables.read("filled_runners")
    weather = features.edition_weather(tables.weather, tables.editions)
    for edition in (
        tables.read("editions")
        .join(tables.weather, list(BY_RACE_AND_YEAR), "left_anti")
        .collect()
    ):
        log.error(
            "no weather for %s %d; its runners are left out",
            edition.race,
            edition.race_year,
        )
    return features.extend(completed, weather)


def publish_extended_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Publish each edition's two extended datasets together, unless either is missing or contains nulls."""
    tables = RaceTables(spark, data_dir, races, years)
    return publish(
        tables.read("filled_runners"), tables, OutputStore(spark, output_dir)
    )


def load_paired_editions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    imputer: str | None = None,
    warn: bool = False,
) -> DataFrame:
    """Write completed runners partitioned by race, year and imputer, and load the editions that have both datasets."""
    Study.check_names(COMPLETED, imputer)
    tables = RaceTables(spark, data_dir, races, years)
    study = Study(OutputStore(spark, output_dir))
    study.write_completed(
        tables.with_race(tables.read("filled_runners")), tables.selected
    )
    return study.load(COMPLETED, tables.selected, imputer, warn)


def load_extended_races(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    imputer: str = "iter",
) -> DataFrame:
    """Publish the extended runners and load one imputer's rows, the standard input for a study."""
    Study.check_names(EXTENDED, imputer)
    tables = RaceTables(spark, data_dir, races, years)
    output = OutputStore(spark, output_dir)
    publish(tables.read("filled_runners"), tables, output)
    return Study(output).load(EXTENDED, tables.selected, imputer)


def export_completed_runners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Export completed runners as CSV for other tools, and read them back with their schema.

    The output is partitioned by race, year and imputer.
    """
    tables = RaceTables(spark, data_dir, races, years)
    study = Study(OutputStore(spark, output_dir), file_format="csv")
    study.write_completed(
        tables.with_race(tables.read("filled_runners")), tables.selected
    )
    return study.read(COMPLETED, tables.selected)


def publish(completed: DataFrame, tables: RaceTables, output: OutputStore) -> DataFrame:
    """Publish the selected editions that pass validation, and return the status of each non-empty edition."""
    selected_runners = filter_by_editions(
        completed.drop(*BY_RACE_AND_YEAR), tables.selected
    )
    weather = features.edition_weather(tables.weather, tables.editions)
    status = checkpoint(features.publication_status(selected_runners, weather))
    status_by_id = dict(status.select("edition_id", "status").collect())
    publishable = [
        edition
        for edition in tables.selected
        if status_by_id.get(edition.edition_id) == features.PUBLISHED
    ]
    extended = features.extend(
        filter_by_editions(selected_runners, publishable), weather
    )
    Study(output).publish(tables.with_race(extended), tables.selected, publishable)
    return status
