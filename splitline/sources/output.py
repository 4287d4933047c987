"""Storage for job output: tables partitioned by edition, summary reports and saved models."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from splitline.functions.conditions import any_of
from splitline.sources import files, schemas, scratch
from splitline.sources.model_store import ModelStore
from splitline.sources.tables import Edition

log = logging.getLogger(__name__)

BY_RACE_AND_YEAR = ("race", "race_year")
BY_EDITION_ID = ("edition_id",)

# Use standard quoting and no whitespace trimming so that strings round-trip through CSV.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    # Multiline CSV files are not splittable (one task reads each file), so cap their size.
    "maxRecordsPerFile": 1_000_000,
}
_FORMAT_OPTIONS = {
    "csv": _CSV_OPTIONS,
    "json": {"ignoreNullFields": False},
    "parquet": {},
}


class OutputStore:
    """Reads and writes output under ``folder``, which defaults to a new run directory on shared storage.

    Set ``clustered`` if the data to write is already clustered by edition in evenly sized partitions, as when it is
    read from a table partitioned by edition. Writes then skip the rebalance shuffle.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, clustered: bool = False
    ):
        self.spark, self._clustered = spark, clustered
        self.folder = str(folder).rstrip("/") if folder else scratch.new_run_dir(spark)
        self.models = ModelStore(spark, self.path("models"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def holds(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        """Overwrite an entire Parquet table."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*partition_by).parquet(self.path(name))

    def report(self, summary_df: DataFrame, name: str) -> None:
        """Write a run summary as JSON Lines under ``reports/``."""
        path = self.path(f"reports/{name}")
        summary_df.write.mode("overwrite").json(path, ignoreNullFields=False)
        log.info("wrote report %s", path)

    def report_editions(
        self, summary_df: DataFrame, name: str, edition_ids: Iterable[int]
    ) -> None:
        """Like `report`, for a job that may run on a subset of editions. Rows for other editions are preserved."""
        partition_specs = [{"edition_id": edition_id} for edition_id in edition_ids]
        self.replace_partitions(
            summary_df, f"reports/{name}", BY_EDITION_ID, partition_specs, "json"
        )

    def write_editions(
        self,
        df: DataFrame,
        name: str,
        editions: Iterable[Edition],
        partition_by: Sequence[str] = BY_RACE_AND_YEAR,
        file_format: str = "parquet",
    ) -> None:
        """Overwrite the given editions of a table with ``df``, leaving other editions unchanged."""
        partition_specs = [edition._asdict() for edition in editions]
        self.replace_partitions(df, name, partition_by, partition_specs, file_format)

    def replace_partitions(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str],
        partition_specs: Iterable[Mapping[str, object]] = (),
        file_format: str = "parquet",
        sort_by: Sequence[str] = (),
        widen: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``partition_specs``.

        Small partitions are written as one file each, and large ones are split across tasks. With
        ``sort_by``, each partition's rows are sorted across its files in file name order, nulls last.
        ``widen`` adds columns after the shuffle, so those columns are not shuffled.
        """
        path = self.path(name)
        target_partitions = {
            tuple(f"{column}={spec[column]}" for column in partition_by)
            for spec in partition_specs
        }
        files_before = {
            folder: files.list_entry_names(self.spark, folder)
            for folder in self._stored(path, target_partitions)
        }

        if sort_by:
            sort_keys = [
                col(column).asc_nulls_last() for column in (*partition_by, *sort_by)
            ]
            partitioned_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(
                *partition_by, *sort_keys[len(partition_by) :]
            )
        else:
            partitioned_df = (
                df if self._clustered else df.hint("rebalance", *partition_by)
            )
        writer = _build_overwrite_writer(widen(partitioned_df), file_format).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_by).save(path)

        for folder, file_names in files_before.items():
            if files.list_entry_names(self.spark, folder) == file_names:
                _build_overwrite_writer(
                    widen(df).drop(*partition_by).limit(0), file_format
                ).save(folder)

    def read(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        if not self.holds(name):
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.format(file_format).options(
            **_get_format_options(file_format)
        )
        return reader.schema(schema).load(self.path(name)).selectExpr(*schema.names)

    def read_editions(
        self,
        name: str,
        schema: StructType,
        editions: Sequence[Edition],
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read the given editions from a table partitioned by race and year, pruning all other partitions."""
        return self.read(name, schemas.with_race_and_year(schema), file_format).filter(
            edition_partition_filter(editions)
        )

    def _stored(self, folder: str, partitions: set[tuple[str, ...]]) -> list[str]:
        """Return the existing directories for ``partitions``, each a tuple of ``column=value`` path segments."""
        if () in partitions:
            return [folder]
        existing_dirs = []
        for name in files.list_entry_names(self.spark, folder) if partitions else ():
            subpartitions = {
                segments[1:] for segments in partitions if segments[0] == unquote(name)
            }
            existing_dirs += self._stored(f"{folder}/{name}", subpartitions)
        return existing_dirs


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def edition_partition_filter(editions: Sequence[Edition]) -> Column:
    """Build a predicate on ``race`` and ``race_year`` that Spark can use for partition pruning."""
    years_by_race = defaultdict(list)
    for edition in editions:
        years_by_race[edition.race].append(str(edition.race_year))
    predicates = (
        (col("race") == race) & expr(f"race_year IN ({', '.join(years_by_race[race])})")
        for race in years_by_race
    )
    return any_of([lit(False), *predicates])


def _get_format_options(file_format: str) -> dict:
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"unknown format {file_format!r}; choose from {list(_FORMAT_OPTIONS)}"
        )
    return _FORMAT_OPTIONS[file_format]


def _build_overwrite_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return (
        df.write.format(file_format)
        .options(**_get_format_options(file_format))
        .mode("overwrite")
    )
