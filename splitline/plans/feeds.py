"""Jobs that export, ingest, upsert and join the two scraped feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from splitline.operators import feeds, result_files
from splitline.session import run_concurrently
from splitline.sources import schemas
from splitline.sources.feed_files import RESULT_FEED, SPLIT_FEED
from splitline.sources.merged_table import MergedTable
from splitline.sources.output import BY_EDITION_ID, BY_RACE_AND_YEAR, OutputStore
from splitline.sources.scratch import checkpoint, staged
from splitline.sources.tables import RaceTables


def export_result_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Write the result feed as CSV, JSON or Parquet using each race's schema, and return the rows read back."""
    tables = RaceTables(spark, data_dir, races, years)
    output = OutputStore(spark, output_dir)
    RESULT_FEED.write(
        tables.with_race(tables.read("result_rows")),
        tables.selected,
        output,
        file_format,
    )
    exported_df = RESULT_FEED.read(tables.selected, output, file_format)
    return exported_df.select(*BY_RACE_AND_YEAR, "idp", *schemas.RESULT_FIELDS)


def export_split_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Write the split feed as CSV, JSON or Parquet using each race's schema, and return the rows read back."""
    tables = RaceTables(spark, data_dir, races, years)
    output = OutputStore(spark, output_dir)
    SPLIT_FEED.write(
        tables.with_race(tables.read("split_rows")),
        tables.selected,
        output,
        file_format,
    )
    exported_df = SPLIT_FEED.read(tables.selected, output, file_format)
    return exported_df.select(*BY_RACE_AND_YEAR, "idp", *schemas.SPLIT_FIELDS)


def read_result_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load result CSV files with any column order into one table, and quarantine invalid lines."""
    files_df = RaceTables(spark, data_dir).read_for_parsing("result_files")
    output = OutputStore(spark, output_dir)
    records_df = staged(result_files.parse_records(files_df))
    valid_df = records_df.filter("reason IS NULL").select(
        "file_id", "edition_id", *result_files.RECORD_FIELDS
    )
    invalid_df = records_df.filter("reason IS NOT NULL").select(
        "file_id", "edition_id", "file_path", "line", "reason"
    )
    run_concurrently(
        spark,
        [
            lambda: output.write(
                valid_df.hint("rebalance", "edition_id"), "results", BY_EDITION_ID
            ),
            lambda: output.write(invalid_df, "quarantine/result_lines"),
        ],
    )
    return valid_df


def assemble_raw_runners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    edition_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Join the feeds, expand the splits, and write each edition's full raw table as CSV in bib order."""
    tables = RaceTables(spark, data_dir)
    output = OutputStore(spark, output_dir)
    edition_filter = (
        lit(True) if edition_ids is None else col("edition_id").isin(list(edition_ids))
    )
    results, splits = (
        tables.read(name).filter(edition_filter)
        for name in ("result_rows", "split_rows")
    )
    joined_df = feeds.join_feeds(results, splits)
    if edition_ids is None:
        feed_editions_df = (
            results.select("edition_id").union(splits.select("edition_id")).distinct()
        )
        edition_ids = (
            [row.edition_id for row in feed_editions_df.collect()]
            if output.holds("raw_csv")
            else []
        )
    partitions = [{"edition_id": edition_id} for edition_id in edition_ids]
    run_concurrently(
        spark,
        [
            lambda: output.replace_partitions(
                joined_df,
                "raw_csv",
                BY_EDITION_ID,
                partitions,
                "csv",
                sort_by=("run_no", "idp"),
                widen=feeds.expand_splits,
            ),
            lambda: output.report_editions(
                feeds.audit_join(results, splits), "feed_join", edition_ids
            ),
        ],
    )
    return feeds.expand_splits(joined_df)


def upsert_result_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the result feed's batches, oldest first, into a table of each runner's latest row.

    Batches that an earlier run merged into the same output folder are skipped.
    """
    results = RaceTables(spark, data_dir).read("result_rows")
    table = MergedTable(
        spark,
        OutputStore(spark, output_dir).path("current_results"),
        results.schema,
        feeds.latest_scrapes,
    )
    for (batch_no,) in sorted(results.select("batch_no").distinct().collect()):
        table.merge(f"delivery {batch_no}", results.filter(col("batch_no") == batch_no))
    return table.read()


def refresh_overwritten_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Sync a result table with feed files that get overwritten, deleting runners removed from the files.

    File versions are loaded in increments covering equal time intervals. An increment is identified by
    the versions it contains, and reloading a version is idempotent, even in a different increment.
    """
    files_df = RaceTables(spark, data_dir).read("result_files")
    table_path = OutputStore(spark, output_dir).path("current_file_contents")
    table = MergedTable(
        spark, table_path, result_files.CONTENTS_SCHEMA, result_files.keep_latest_writes
    )
    for increment_id, increment_df in result_files.split_into_increments(
        files_df, increments
    ):
        if increment_id not in table.applied():
            table.merge(
                increment_id, checkpoint(result_files.get_latest_contents(increment_df))
            )
    return table.read().filter("idp IS NOT NULL").drop("written_at")


def feed_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per edition, the unmatched runners dropped by the feed join and the rows added by duplicate keys."""
    tables = RaceTables(spark, data_dir)
    return feeds.audit_join(tables.read("result_rows"), tables.read("split_rows"))
