"""Jobs that parse and standardise raw runners, and validate both the raw and typed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from splitline.operators import cleaning, profiling, split_arrays, validation
from splitline.session import run_concurrently
from splitline.sources.output import BY_EDITION_ID, BY_RACE_AND_YEAR, OutputStore
from splitline.sources.scratch import staged
from splitline.sources.tables import Edition, RaceTables, get_edition_ids

CLEAN_ID_COLUMNS = ("row_id", "edition_id", *BY_RACE_AND_YEAR, "idp")


def clean_all_races(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    max_speed: float = cleaning.MAX_SPEED_KMH,
) -> DataFrame:
    """Clean the raw runners of all races into one standardised table, and quarantine rejected rows with a reason."""
    tables = RaceTables(spark, data_dir, races, years)
    raw = tables.with_race(tables.read_for_parsing("raw_runners"), how="left")
    return write_clean_runners(
        raw, tables.selected, OutputStore(spark, output_dir), max_speed
    )


def clean_reported_state_race(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Clean Aldmere, which reports each runner's race state and last split."""
    return clean_all_races(spark, data_dir, output_dir, ["aldmere"], years).drop(
        *BY_RACE_AND_YEAR
    )


def clean_coded_age_race(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Clean Brunhaven, which uses age class codes and reports no race state."""
    return clean_all_races(spark, data_dir, output_dir, ["brunhaven"], years).drop(
        *BY_RACE_AND_YEAR
    )


def clean_birth_year_race(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Clean Corvik, which reports two-digit birth years and allows minors to enter."""
    return clean_all_races(spark, data_dir, output_dir, ["corvik"], years).drop(
        *BY_RACE_AND_YEAR
    )


def clean_mile_race(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Clean Dunmarsh, which measures in miles and has extra timing mats at mile markers."""
    return clean_all_races(spark, data_dir, output_dir, ["dunmarsh"], years).drop(
        *BY_RACE_AND_YEAR
    )


def clean_fine_age_race(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Clean Eskerlyn, which has five-year age classes and youth classes."""
    return clean_all_races(spark, data_dir, output_dir, ["eskerlyn"], years).drop(
        *BY_RACE_AND_YEAR
    )


def clean_no_20k_race(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Clean Fenwarra, which measures in miles, has no 20 km timing mat and reports disqualifications."""
    return clean_all_races(spark, data_dir, output_dir, ["fenwarra"], years).drop(
        *BY_RACE_AND_YEAR
    )


def parse_split_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw runner's 30 split cells as numbers, and count the blank cells."""
    raw = RaceTables(spark, data_dir).read_for_parsing("raw_runners")
    parsed = split_arrays.with_parsed_splits(
        raw.withColumn("n_blank", split_arrays.blank_cell_count())
    )
    return parsed.selectExpr("row_id", "n_blank", *split_arrays.UNPACK_EXPRS)


def cleaning_funnel(
    spark: SparkSession, data_dir: str, max_speed: float = cleaning.MAX_SPEED_KMH
) -> DataFrame:
    """Count, per edition, the rows that each cleaning rule would drop and those that would be kept."""
    return cleaning.count_cleaning_outcomes(
        _load_flagged_runners(RaceTables(spark, data_dir), max_speed)
    )


def review_dropped_runners(
    spark: SparkSession, data_dir: str, max_speed: float = cleaning.MAX_SPEED_KMH
) -> DataFrame:
    """List the runners that cleaning would drop, with their raw values and the first rule that each fails."""
    return cleaning.select_rejected_runners(
        _load_flagged_runners(RaceTables(spark, data_dir), max_speed)
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of both feeds and the raw runners per edition: data type, row count and null count."""
    tables = RaceTables(spark, data_dir)
    results_profile, splits_profile, raw_profile = (
        profiling.profile_columns(tables.read(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("result_rows", "split_rows", "raw_runners")
    )
    return results_profile.union(splits_profile).union(raw_profile)


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each race's distinct raw age class, gender, race state and last split values, to find unmapped ones."""
    tables = RaceTables(spark, data_dir)
    return profiling.count_label_values(tables.with_race(tables.read("raw_runners")))


def bib_order_head_tail(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first and last ``count`` runners of each edition in bib order."""
    return profiling.first_and_last_by_bib(
        RaceTables(spark, data_dir).read("raw_runners"), count
    )


def finish_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw runners whose listed finish disagrees with their splits, or who would be misclassified as DNF."""
    return validation.find_finish_time_problems(
        RaceTables(spark, data_dir).read_for_parsing("raw_runners")
    )


def validate_clean_editions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each edition has the eight standard age classes and equal non-null counts across label columns.

    In strict mode, missing or extra age classes raise a `DataQualityError` that lists the classes found.
    """
    checks = validation.check_editions(
        RaceTables(spark, data_dir).read("typed_runners")
    )
    if strict:
        validation.require_standard_classes(checks)
    return checks


def missing_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each edition's wholly and partly missing splits."""
    return validation.count_missing_splits(
        RaceTables(spark, data_dir).read("typed_runners")
    )


def flag_invalid_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List splits whose time doesn't increase or differs from the pace-implied time by more than five seconds."""
    return validation.find_invalid_splits(
        RaceTables(spark, data_dir).read("typed_runners")
    )


def drop_invalid_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write runners with valid splits, quarantine the others, and return counts of both by race state.

    In strict mode an invalid runner raises a `DataQualityError` and nothing is written.
    """
    flagged = validation.with_validity(
        RaceTables(spark, data_dir).read("typed_runners")
    )
    drop_counts = validation.count_dropped_by_state(flagged)
    if strict:
        validation.require_no_dropped_runners(drop_counts, allow_nulls=True)
    output = OutputStore(spark, output_dir)
    run_concurrently(
        spark,
        [
            lambda: output.write(
                validation.select_valid_runners(flagged), "valid_runners"
            ),
            lambda: output.write(
                validation.select_invalid_runners(flagged), "quarantine/invalid_splits"
            ),
        ],
    )
    return drop_counts.drop("n_nulls_left")


def runner_segment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's segment durations in seconds."""
    return (
        RaceTables(spark, data_dir)
        .read("typed_runners")
        .selectExpr("row_id", *validation.segment_times())
    )


def write_clean_runners(
    raw: DataFrame,
    editions: Sequence[Edition],
    output: OutputStore,
    max_speed: float,
    also_keep: Sequence[str] = (),
) -> DataFrame:
    """Apply the cleaning rules once, write the clean, quarantine and funnel outputs, and return the clean rows."""
    flagged = staged(cleaning.standardise_and_flag_runners(raw, max_speed))
    clean = cleaning.select_clean_runners(flagged, (*CLEAN_ID_COLUMNS, *also_keep))
    rejected = cleaning.select_rejected_runners(flagged).withColumn(
        "stage", lit("clean")
    )
    run_concurrently(
        output.spark,
        [
            lambda: output.write_editions(clean, "clean", editions),
            lambda: output.write_editions(
                rejected, "quarantine/clean", editions, BY_EDITION_ID
            ),
            lambda: output.report_editions(
                cleaning.count_cleaning_outcomes(flagged),
                "cleaning_funnel",
                get_edition_ids(editions),
            ),
        ],
    )
    return clean


def _load_flagged_runners(tables: RaceTables, max_speed: float) -> DataFrame:
    return cleaning.standardise_and_flag_runners(
        tables.with_race(tables.read_for_parsing("raw_runners"), how="left"), max_speed
    )
