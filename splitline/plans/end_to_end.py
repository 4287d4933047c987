"""Multi-stage pipeline jobs.

Jobs that write output track each stage per edition with a fingerprint of its inputs and settings. A rerun with the
same output folder processes only incomplete or stale stages and leaves all other files untouched.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from splitline.course import IMPUTERS
from splitline.operators import cleaning, features, feeds, trends, validation
from splitline.operators.features import UNPAIRED
from splitline.operators.imputation.completion import ImputerSettings
from splitline.operators.ranking import get_latest_per_key
from splitline.plans.cleaning import write_clean_runners
from splitline.plans.crawl import (
    ENTRY_RECENCY,
    PAGE_RECENCY,
    write_result_feed,
    write_split_feed,
)
from splitline.plans.imputation import completion_stage_name, write_completed
from splitline.plans.publishing import publish
from splitline.session import run_concurrently
from splitline.sources import fingerprints, schemas
from splitline.sources.feed_folder import FeedFolder
from splitline.sources.output import BY_EDITION_ID, BY_RACE_AND_YEAR, OutputStore
from splitline.sources.progress import ProgressTracker, Stage
from splitline.sources.scratch import checkpoint, staged
from splitline.sources.study import COMPLETED, Study
from splitline.sources.tables import (
    Edition,
    RaceTables,
    get_edition_ids,
    filter_by_editions,
)

log = logging.getLogger(__name__)

_HASHES_TABLE = "runner_hashes"


def feeds_to_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute valid runners' mean segment times by gender from the two raw feeds."""
    tables = RaceTables(spark, data_dir)
    raw_df = feeds.assemble_runners(
        tables.read("result_rows"), tables.read_for_parsing("split_rows")
    )
    clean_df = cleaning.select_clean_runners(
        cleaning.standardise_and_flag_runners(tables.with_race(raw_df)), identity=[]
    )
    return trends.compute_segment_means(clean_df, ["gender"])


def pages_to_clean_runners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    redo: bool = False,
) -> DataFrame:
    """Build clean runners from saved pages, using each runner's most recently fetched entry and detail page.

    Stages already completed for the same pages and layouts are skipped, unless ``redo`` is set.
    """
    tables = RaceTables(spark, data_dir, races, years)
    output = OutputStore(spark, output_dir)

    def scrape_feed(
        write_feed: Callable,
        recency_order: Sequence[str],
        name: str,
        editions: list[Edition],
    ) -> None:
        feed_df = write_feed(tables.narrowed_to(editions), output)
        output.write_editions(
            get_latest_per_key(feed_df, schemas.RUNNER_KEY, recency_order),
            name,
            editions,
        )

    def assemble_runners(editions: list[Edition]) -> None:
        results, splits = (
            output.read_editions(
                name, schemas.without(schema, "scraped_at", "batch_no"), editions
            )
            for name, schema in (
                ("latest_results", schemas.RESULT_ROWS),
                ("latest_splits", schemas.SPLIT_ROWS),
            )
        )
        _write_raw_runners(results, splits, tables, editions, output)

    sources = map(tables.read, ("editions", "list_pages", "detail_pages"))
    layout_hashes, list_hashes, detail_hashes = run_concurrently(
        spark, [partial(fingerprints.of_rows, df) for df in sources]
    )
    scrape_lists = partial(
        scrape_feed, write_result_feed, ENTRY_RECENCY, "latest_results"
    )
    scrape_details = partial(
        scrape_feed, write_split_feed, PAGE_RECENCY, "latest_splits"
    )
    steps = [
        {
            "result_feed": Stage(scrape_lists, inputs=[layout_hashes, list_hashes]),
            "split_feed": Stage(scrape_details, inputs=[layout_hashes, detail_hashes]),
        },
        {
            "raw": Stage(
                assemble_runners,
                ["result_feed", "split_feed"],
                [feeds.allocate_row_id_offsets(tables.all_edition_ids)],
            )
        },
        {
            "clean": Stage(
                partial(_clean_editions, output, cleaning.MAX_SPEED_KMH), ["raw"]
            )
        },
    ]
    ProgressTracker(output).run_all(steps, tables.selected, redo)
    return output.read_editions("clean", schemas.TYPED_RUNNERS, tables.selected).drop(
        "row_id", *BY_RACE_AND_YEAR
    )


def clean_feed_folder(
    spark: SparkSession,
    data_dir: str,
    feed_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    file_format: str = "csv",
    max_speed: float = cleaning.MAX_SPEED_KMH,
) -> DataFrame:
    """Build clean runners, including bib numbers, from a folder of CSV or JSON result and split feed files.

    The files follow the `FeedFolder` layout, and the data folder only needs the ``editions`` table. The feeds are
    joined without deduplication, so duplicate keys fan out. Invalid records are quarantined with their file path
    and rejection reason. An edition missing either file is reported and produces no rows.
    """
    tables = RaceTables(spark, data_dir, races, years)
    output = OutputStore(spark, output_dir)
    folder = FeedFolder(spark, feed_dir, file_format)
    editions = tables.selected

    def load_feed(feed: str) -> DataFrame:
        records_df = staged(folder.read(feed, editions))
        invalid_df = records_df.filter("reason IS NOT NULL").select(
            "edition_id", "file_path", "written_at", "line", "reason"
        )
        output.write_editions(
            invalid_df, f"quarantine/{feed}_records", editions, BY_EDITION_ID
        )
        return records_df.filter("reason IS NULL")

    def report_missing_files() -> None:
        missing_files = [(*edition, feed) for edition, feed in folder.lacking(editions)]
        for _, race, year, feed in missing_files:
            log.warning("%s holds no %s file of %s %d", feed_dir, feed, race, year)
        report_df = spark.createDataFrame(
            missing_files, "edition_id long, race string, race_year int, feed string"
        )
        output.report_editions(
            report_df, "editions_without_file", get_edition_ids(editions)
        )

    results, splits, _ = run_concurrently(
        spark,
        [
            partial(load_feed, "result"),
            partial(load_feed, "split"),
            report_missing_files,
        ],
    )
    _write_raw_runners(results, splits, tables, editions, output)
    raw_df = output.read_editions("raw", schemas.RAW_RUNNERS, editions)
    return write_clean_runners(
        raw_df, editions, output, max_speed, also_keep=["run_no"]
    ).drop("row_id")


def rebuild_study_from_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    redo: bool = False,
    max_speed: float = cleaning.MAX_SPEED_KMH,
    settings: ImputerSettings = ImputerSettings(),
    editions_at_once: int | None = None,
) -> DataFrame:
    """Publish extended runners from the raw feeds, and return each edition's row counts per stage.

    The study in the output folder is updated incrementally as in `update_study`, or fully rebuilt if ``redo`` is set.
    """
    tables = RaceTables(spark, data_dir, races, years)
    output = OutputStore(spark, output_dir)
    _run_study_stages(
        tables,
        output,
        _stage_latest_hashes(tables),
        max_speed,
        settings,
        editions_at_once,
        redo,
    )
    return _summarise_editions(tables, output)


def update_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    max_speed: float = cleaning.MAX_SPEED_KMH,
    settings: ImputerSettings = ImputerSettings(),
    editions_at_once: int | None = None,
) -> DataFrame:
    """Incrementally update a study from the feeds, weather and settings, and return a summary of the changes.

    Each edition is reprocessed from the first affected stage: feed changes invalidate all stages, ``max_speed``
    cleaning onwards, an imputer's settings its own stage onwards, and weather only publishing. Redelivered rows
    and scrapes older than a runner's current one have no effect. An edition that no longer qualifies, or has been
    removed from ``editions``, is unpublished. Progress is recorded in batches of ``editions_at_once`` editions.

    The result has the columns of `rebuild_study_from_feeds`, plus each edition's ``n_changed`` (number of changed
    runners), ``redone`` (whether any stage was rerun) and ``status_before``.
    """
    tables = RaceTables(spark, data_dir, races, years)
    output = OutputStore(spark, output_dir)
    return update_study_from(tables, output, max_speed, settings, editions_at_once)


def update_study_from(
    tables: RaceTables,
    output: OutputStore,
    max_speed: float = cleaning.MAX_SPEED_KMH,
    settings: ImputerSettings = ImputerSettings(),
    editions_at_once: int | None = None,
) -> DataFrame:
    """Update a study as in `update_study`, using the given tables and output store."""
    hashes = _stage_latest_hashes(tables)
    change_counts = feeds.count_changes(
        output.read_editions(_HASHES_TABLE, hashes.schema, tables.selected), hashes
    )
    before_df = _with_publication_status(tables, output).join(
        change_counts, "edition_id", "left"
    )
    before_df = checkpoint(
        before_df.selectExpr(
            "edition_id", "coalesce(n_changed, 0) n_changed", "status AS status_before"
        )
    )

    processed_by_stage = _run_study_stages(
        tables, output, hashes, max_speed, settings, editions_at_once
    )
    was_reprocessed = (
        col("edition_id")
        .isin(sorted(get_edition_ids(chain(*processed_by_stage.values()))))
        .alias("redone")
    )
    before_df = before_df.select(
        "edition_id", "n_changed", was_reprocessed, "status_before"
    )
    return before_df.join(_summarise_editions(tables, output), "edition_id")


def _stage_latest_hashes(tables: RaceTables) -> DataFrame:
    return staged(
        feeds.compute_latest_hashes(
            tables.read("result_rows"), tables.read("split_rows")
        )
    )


def _run_study_stages(
    tables: RaceTables,
    output: OutputStore,
    hashes: DataFrame,
    max_speed: float,
    settings: ImputerSettings,
    editions_at_once: int | None,
    redo: bool = False,
) -> dict[str, list[Edition]]:
    def assemble_runners(editions: list[Edition]) -> None:
        results, splits = (
            filter_by_editions(tables.read(name), editions)
            for name in ("result_rows", "split_rows")
        )
        _write_raw_runners(
            feeds.latest_scrapes(results),
            feeds.latest_scrapes(splits),
            tables,
            editions,
            output,
        )

    def quarantine_unmatched(editions: list[Edition]) -> None:
        unmatched_df = feeds.find_unmatched_runners(
            filter_by_editions(hashes, editions)
        ).withColumn("stage", lit("raw"))
        output.write_editions(unmatched_df, "quarantine/raw", editions, BY_EDITION_ID)

    def validate_editions(editions: list[Edition]) -> None:
        checks_df = validation.check_editions(
            output.read_editions("clean", schemas.TYPED_RUNNERS, editions)
        )
        output.write_editions(tables.with_race(checks_df), "edition_checks", editions)

    def impute(imputer: str, editions: list[Edition]) -> None:
        clean_df = output.read_editions("clean", schemas.TYPED_RUNNERS, editions)
        renumbered_df = clean_df.withColumn(
            "row_id", col("row_id") + IMPUTERS.index(imputer)
        )
        write_completed(renumbered_df, imputer, settings, editions, _clustered(output))

    def publish_editions(editions: list[Edition]) -> None:
        status_df = publish(
            Study(output).read(COMPLETED, editions),
            tables.narrowed_to(editions),
            _clustered(output),
        )
        output.write_editions(
            tables.with_race(status_df), "publication_status", editions
        )

    def write_hashes(editions: list[Edition]) -> None:
        output.write_editions(
            tables.with_race(filter_by_editions(hashes, editions)),
            _HASHES_TABLE,
            editions,
        )

    sources = hashes, features.edition_weather(tables.weather, tables.editions)
    feed_hashes, weather_hashes = run_concurrently(
        tables.spark, [partial(fingerprints.of_rows, df) for df in sources]
    )
    imputation_stages = {
        completion_stage_name(imputer): Stage(
            partial(impute, imputer), ["clean"], settings=settings.bearing_on(imputer)
        )
        for imputer in IMPUTERS
    }
    steps = [
        {
            "raw": Stage(
                assemble_runners,
                inputs=[
                    feed_hashes,
                    feeds.allocate_row_id_offsets(tables.all_edition_ids),
                ],
            ),
            "unmatched": Stage(quarantine_unmatched, inputs=[feed_hashes]),
        },
        {
            "clean": Stage(
                partial(_clean_editions, output, max_speed),
                ["raw"],
                settings=float(max_speed),
            )
        },
        {"check": Stage(validate_editions, ["clean"]), **imputation_stages},
        {"extend": Stage(publish_editions, list(imputation_stages), [weather_hashes])},
        # Write the hashes last so that an interrupted update still reports the changed runners when rerun.
        {"hashes": Stage(write_hashes, inputs=[feed_hashes])},
    ]
    study = Study(output)
    progress = ProgressTracker(output, editions_at_once)
    study.begin()
    progress.forget(
        "extend", progress.finished("extend").keys() - tables.all_edition_ids
    )
    study.withdraw_all_but(tables.all_edition_ids)
    return progress.run_all(steps, tables.selected, redo)


def _write_raw_runners(
    results: DataFrame,
    splits: DataFrame,
    tables: RaceTables,
    editions: list[Edition],
    output: OutputStore,
) -> None:
    numbered_df = feeds.with_row_ids(
        feeds.join_feeds(results, splits), tables.all_edition_ids
    )
    _clustered(output).write_editions(
        tables.with_race(feeds.expand_splits(numbered_df)), "raw", editions
    )


def _clean_editions(
    output: OutputStore, max_speed: float, editions: list[Edition]
) -> None:
    raw_df = output.read_editions("raw", schemas.RAW_RUNNERS, editions)
    write_clean_runners(raw_df, editions, _clustered(output), max_speed)


def _clustered(output: OutputStore) -> OutputStore:
    """Return a store for pre-clustered rows: ID assignment sorts by edition, and later stages read per-edition files."""
    return OutputStore(output.spark, output.folder, clustered=True)


def _with_publication_status(tables: RaceTables, output: OutputStore) -> DataFrame:
    """Return every selected edition with its stored publication status."""
    status_df = output.read_editions(
        "publication_status", schemas.PUBLICATION_STATUS, tables.selected
    )
    return (
        tables.read("editions")
        .select("edition_id")
        .join(status_df, "edition_id", "left")
        .fillna({"status": UNPAIRED})
    )


def _summarise_editions(tables: RaceTables, output: OutputStore) -> DataFrame:
    """Count rows per edition from stored output, so that resumed and uninterrupted runs report the same totals."""

    def count_rows(name: str, schema: StructType, alias: str) -> DataFrame:
        return (
            output.read_editions(name, schema, tables.selected)
            .groupBy("edition_id")
            .agg(count("*").alias(alias))
        )

    counts = count_rows("raw", schemas.RAW_RUNNERS, "n_assembled"), count_rows(
        "clean", schemas.TYPED_RUNNERS, "n_clean"
    )
    joined_df = reduce(
        lambda left, right: left.join(right, "edition_id", "left"),
        counts,
        _with_publication_status(tables, output),
    )
    count_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("n_assembled", "n_clean", "knn_rows", "iter_rows")
    )
    return joined_df.selectExpr("edition_id", *count_exprs, "status")
