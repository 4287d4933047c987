"""Reads input tables from a data directory, optionally filtered by race and year."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, spark_partition_id
from pyspark.sql.types import DoubleType

from splitline.sources import files, schemas

log = logging.getLogger(__name__)

MAX_BROADCAST_FILE_BYTES = 8 << 20
# Typical minimum and maximum on-disk bytes that Spark assigns to one scan task.
_BYTES_PER_SCAN_TASK = (4 << 20, 128 << 20)


class Edition(NamedTuple):
    """One race in one year."""

    edition_id: int
    race: str
    race_year: int


def get_edition_ids(editions: Iterable[Edition]) -> set[int]:
    return {edition.edition_id for edition in editions}


def filter_by_editions(df: DataFrame, editions: Iterable[Edition]) -> DataFrame:
    """Filter to the given editions using a predicate that can be pushed down to the scan."""
    ids = ", ".join(str(edition.edition_id) for edition in editions)
    return df.filter(f"edition_id IN ({ids})" if ids else "false")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null so that missing values have a single representation."""
    double_columns = {
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    }
    if not double_columns:
        return df
    return df.selectExpr(
        *(
            (
                f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}"
                if name in double_columns
                else name
            )
            for name in df.columns
        )
    )


class RaceTables:
    """Reads ``<folder>/<table>.parquet`` (a file or a directory) with its declared schema.

    ``given`` maps table names to DataFrames that override the stored tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        races: Sequence[str] | None = None,
        years: Sequence[int] | None = None,
        edition_ids: Sequence[int] | None = None,
        given: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._folder = folder
        self._given = dict(given or {})
        self._selection = {
            column: list(values)
            for column, values in (
                ("race", races),
                ("race_year", years),
                ("edition_id", edition_ids),
            )
            if values is not None
        }

    @cached_property
    def editions(self) -> DataFrame:
        """Settings of the selected editions."""
        return self._for_lookup(self._selected_settings, "editions")

    @cached_property
    def weather(self) -> DataFrame:
        return self._for_lookup(self._scan("race_weather"), "race_weather")

    @cached_property
    def selected(self) -> list[Edition]:
        """The selected editions. Safe to collect: the manually maintained table does not grow with runner count."""
        editions = sorted(
            Edition(*row)
            for row in self._selected_settings.select(*Edition._fields).collect()
        )
        for race in set(self._selection.get("race", ())) - {
            edition.race for edition in editions
        }:
            log.warning("no edition of the race %r is selected", race)
        return editions

    @cached_property
    def all_edition_ids(self) -> list[int]:
        """IDs of all editions, regardless of the selection."""
        return [
            edition_id
            for (edition_id,) in self._scan("editions").select("edition_id").collect()
        ]

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def narrowed_to(self, editions: Sequence[Edition]) -> "RaceTables":
        """Return these tables filtered to a subset of the selected editions."""
        if list(editions) == self.selected:
            return self
        return RaceTables(
            self.spark,
            self._folder,
            edition_ids=sorted(get_edition_ids(editions)),
            given=self._given,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, filtered to the selected editions if a selection is set."""
        df = self._scan(name)
        return filter_by_editions(df, self.selected) if self._selection else df

    def read_for_parsing(self, name: str) -> DataFrame:
        """Like `read`, for text that is expensive to parse relative to its size on disk.

        A table too small to produce scan tasks for over half the cores is repartitioned across all
        of them. Larger tables are not shuffled.
        """
        df, path = self.read(name), self.path(name)
        if name in self._given:
            return df
        cores = self.spark.sparkContext.defaultParallelism
        min_bytes, max_bytes = (cores * size // 2 for size in _BYTES_PER_SCAN_TASK)
        needs_repartition = files.is_smaller_than(self.spark, path, min_bytes) or (
            # Between the two thresholds, scan parallelism depends on the number of Parquet row groups.
            files.is_smaller_than(self.spark, path, max_bytes)
            and df.select(spark_partition_id()).distinct().count() <= cores // 2
        )
        return df.repartition(cores) if needs_repartition else df

    def with_race(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``race`` and ``race_year`` by joining on ``edition_id``. Use ``how="left"`` to keep unmatched rows."""
        editions_df = self.editions.select(*Edition._fields)
        return df.join(editions_df, "edition_id", how).selectExpr(
            *df.columns, "race", "race_year"
        )

    @cached_property
    def _selected_settings(self) -> DataFrame:
        editions_df = self._scan("editions")
        for column, values in self._selection.items():
            editions_df = editions_df.filter(col(column).isin(values))
        return editions_df

    def _for_lookup(self, df: DataFrame, name: str) -> DataFrame:
        """Add a broadcast hint to a lookup table if its size on disk is below the broadcast threshold."""
        is_small = files.is_smaller_than(
            self.spark, self.path(name), MAX_BROADCAST_FILE_BYTES
        )
        return broadcast(df) if is_small else df

    def _scan(self, name: str) -> DataFrame:
        if name in self._given:
            return nullify_non_finite(self._given[name].to(schemas.TABLES[name]))
        return nullify_non_finite(
            self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))
        )
