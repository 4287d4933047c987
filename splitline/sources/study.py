"""Storage for the study datasets, partitioned by race, year and imputer."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from splitline.course import IMPUTERS
from splitline.sources import schemas
from splitline.sources.files import Journal
from splitline.sources.output import BY_RACE_AND_YEAR, OutputStore
from splitline.sources.progress import ProgressTracker
from splitline.sources.tables import Edition, get_edition_ids, filter_by_editions

log = logging.getLogger(__name__)

COMPLETED, EXTENDED = "completed", "extended"

_SCHEMAS = {COMPLETED: schemas.FILLED_RUNNERS, EXTENDED: schemas.EXTENDED_RUNNERS}
_PARTITION_COLUMNS = (*BY_RACE_AND_YEAR, "imputer")
_PUBLISHED = "published"


class Study:
    """Manages the completed and extended runner datasets in an output directory. CSV copies go under ``csv/``."""

    def __init__(self, output: OutputStore, file_format: str = "parquet"):
        self._output = (
            output
            if file_format == "parquet"
            else OutputStore(output.spark, output.path(file_format))
        )
        self._format = file_format
        self._progress = ProgressTracker(self._output)
        self._submitted = Journal(output.spark, self._output.path("_editions"))

    @staticmethod
    def check_names(dataset: str, imputer: str | None = None) -> None:
        """Raise a `ValueError` for an unknown dataset or imputer."""
        if dataset not in _SCHEMAS:
            raise ValueError(
                f"unknown data set {dataset!r}; choose from {list(_SCHEMAS)}"
            )
        if imputer not in (None, *IMPUTERS):
            raise ValueError(
                f"unknown imputer {imputer!r}; choose from {list(IMPUTERS)}"
            )

    def write_completed(
        self,
        df: DataFrame,
        editions: Sequence[Edition],
        imputers: Sequence[str] = IMPUTERS,
    ) -> None:
        """Overwrite the completed dataset's partitions for the given editions and imputers."""
        self._replace(df, COMPLETED, editions, imputers)

    def publish(
        self, df: DataFrame, editions: Sequence[Edition], accepted: Sequence[Edition]
    ) -> None:
        """Overwrite the extended dataset for ``editions`` with ``df``, which contains the ``accepted`` editions.

        Editions are unpublished before their files change and republished only after all writes
        finish. If the job fails at any point, `load` returns an edition for both imputers or neither.
        """
        self._progress.forget(_PUBLISHED, get_edition_ids(editions))
        self._replace(df, EXTENDED, editions, IMPUTERS)
        editions_by_id = {
            edition[0]: list(edition)
            for edition in (*(self._submitted.read() or ()), *editions)
        }
        self._submitted.write(sorted(editions_by_id.values()))
        self._progress.record(
            _PUBLISHED, dict.fromkeys(sorted(get_edition_ids(accepted)))
        )

    def withdraw_all_but(self, edition_ids: Sequence[int]) -> None:
        """Unpublish all editions except ``edition_ids``, without deleting their files."""
        self._progress.forget(
            _PUBLISHED, self._progress.finished(_PUBLISHED).keys() - edition_ids
        )

    def published(
        self,
        imputers: Sequence[str] = IMPUTERS,
        races: Sequence[str] | None = None,
        years: Sequence[int] | None = None,
        warn: bool = False,
    ) -> DataFrame:
        """Return the extended runner records for published editions. Requires only the study directory."""
        for imputer in imputers:
            self.check_names(EXTENDED, imputer)
        if (submitted := self._submitted.read()) is None:
            raise FileNotFoundError(
                f"no study has been published in {self._output.folder}"
            )
        selected_editions = [
            edition
            for edition in map(Edition._make, submitted)
            if (races is None or edition.race in races)
            and (years is None or edition.race_year in years)
        ]
        published_ids = self._progress.finished(_PUBLISHED)
        level = logging.WARNING if warn else logging.DEBUG
        for edition in selected_editions:
            if edition.edition_id not in published_ids:
                log.log(
                    level,
                    "skipping %s %d: it is not published",
                    edition.race,
                    edition.race_year,
                )
        return self.read(EXTENDED, selected_editions).filter(
            col("imputer").isin(list(imputers))
        )

    def begin(self) -> None:
        """Initialize the study metadata so that the study can be loaded even if no edition is ever published."""
        if self._submitted.version() == 0:
            self._submitted.write([])

    def read(self, dataset: str, editions: Sequence[Edition]) -> DataFrame:
        """Read the editions without requiring both imputers. The extended dataset omits unpublished editions."""
        self.check_names(dataset)
        if dataset == EXTENDED:
            published_ids = self._progress.finished(_PUBLISHED)
            editions = [
                edition for edition in editions if edition.edition_id in published_ids
            ]
        return filter_by_editions(
            self._output.read_editions(
                dataset, _SCHEMAS[dataset], editions, self._format
            ),
            editions,
        )

    def load(
        self,
        dataset: str,
        editions: Sequence[Edition],
        imputer: str | None = None,
        warn: bool = False,
    ) -> DataFrame:
        """Load the rows for one or both imputers, skipping editions that lack data for either imputer."""
        self.check_names(dataset, imputer)
        existing_keys = set(
            self.read(dataset, editions)
            .select("edition_id", "imputer")
            .distinct()
            .collect()
        )
        paired_editions = []
        for edition in editions:
            if missing_imputers := [
                name
                for name in IMPUTERS
                if (edition.edition_id, name) not in existing_keys
            ]:
                level = logging.WARNING if warn else logging.DEBUG
                log.log(
                    level,
                    "skipping %s %d: no %s set of %s",
                    edition.race,
                    edition.race_year,
                    dataset,
                    missing_imputers,
                )
            else:
                paired_editions.append(edition)
        return self.read(dataset, paired_editions).filter(
            col("imputer").isin([imputer] if imputer else list(IMPUTERS))
        )

    def _replace(
        self,
        df: DataFrame,
        dataset: str,
        editions: Sequence[Edition],
        imputers: Sequence[str],
    ) -> None:
        partition_specs = [
            edition._asdict() | {"imputer": imputer}
            for edition in editions
            for imputer in imputers
        ]
        columns = schemas.with_race_and_year(_SCHEMAS[dataset]).names
        output_df = df.filter(col("imputer").isin(*imputers)).selectExpr(*columns)
        self._output.replace_partitions(
            output_df, dataset, _PARTITION_COLUMNS, partition_specs, self._format
        )
