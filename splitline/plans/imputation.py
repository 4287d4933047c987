"""Jobs that repair splits and impute missing values in typed runners."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from splitline.course import SPLIT_BY_KEY, SPLITS
from splitline.operators import repairs, validation
from splitline.operators.imputation import comparison
from splitline.operators.imputation.chained import chained_fills
from splitline.operators.imputation.completion import ImputerSettings, apply_fills
from splitline.operators.imputation.encoding import IMPUTER_INPUTS, encode, fit_editions
from splitline.operators.imputation.neighbours import PROBES, nearest_donor_fills
from splitline.races import race_matches
from splitline.session import run_concurrently
from splitline.sources import fingerprints, schemas
from splitline.sources.output import BY_EDITION_ID, OutputStore
from splitline.sources.progress import ProgressTracker, Stage
from splitline.sources.scratch import checkpoint, staged
from splitline.sources.study import COMPLETED, Study
from splitline.sources.tables import (
    Edition,
    RaceTables,
    get_edition_ids,
    filter_by_editions,
)


def derive_missing_20k(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the 20 km split from the adjacent splits for races with no 20 km timing mat."""
    tables = RaceTables(spark, data_dir)
    repaired = repairs.derive_20k(
        tables.with_race(tables.read("typed_runners")).filter(
            race_matches(repairs.lacks_20k)
        )
    )
    split = SPLIT_BY_KEY["k_20"]
    counts = repaired.groupBy("edition_id").agg(
        count("*").alias("n_rows"),
        count_if(col("derived") & isnotnull(split.time)).alias("n_filled"),
    )
    OutputStore(spark, output_dir).report(counts, "derived_20k")
    return repaired.select("row_id", "derived", *split.columns)


def recompute_late_paces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the last three paces and speeds from split times for races that measure them from mile markers."""
    tables = RaceTables(spark, data_dir)
    runners = tables.with_race(tables.read("typed_runners")).filter(
        race_matches(repairs.has_late_paces)
    )
    late_split_columns = (
        column for split in SPLITS[-3:] for column in (split.pace, split.speed)
    )
    return repairs.recompute_paces(runners).select("row_id", *late_split_columns)


def prepare_for_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale paces and one-hot encode gender and age class per edition, saving the parameters needed to invert both."""
    runners = RaceTables(spark, data_dir).read("typed_runners")
    encoding = fit_editions(runners)
    OutputStore(spark, output_dir).write(encoding, "edition_encoding")
    return encode(runners, encoding)


def knn_impute_paces(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Impute each missing pace with the mean of the runner's nearest neighbours in the same edition."""
    runners = RaceTables(spark, data_dir).read("typed_runners")
    return nearest_donor_fills(runners, fit_editions(runners), neighbours).drop(
        "edition_id", "donor_ids"
    )


def approx_knn_impute(
    spark: SparkSession, data_dir: str, neighbours: int = 5, probes: int = PROBES
) -> DataFrame:
    """Impute missing paces from approximate nearest neighbours, at a cost linear in the number of runners.

    The search covers the runner's own block of similar runners and, for each missing pace, the ``probes`` best others.
    """
    runners = RaceTables(spark, data_dir).read("typed_runners")
    return nearest_donor_fills(
        runners, fit_editions(runners), neighbours, probes, exact=False
    ).drop("edition_id")


def iterative_impute_paces(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Impute missing paces by iteratively regressing each split on all the others."""
    runners = RaceTables(spark, data_dir).read("typed_runners")
    return chained_fills(runners, fit_editions(runners), sweeps).drop("edition_id")


def bayesian_impute_paces(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Impute missing paces by chained regression, tuning each model's regularisation by Bayesian evidence."""
    runners = RaceTables(spark, data_dir).read("typed_runners")
    return chained_fills(runners, fit_editions(runners), sweeps, tune=True).drop(
        "edition_id"
    )


def complete_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Impute missing splits from each edition's median paces, as a baseline for the KNN and iterative imputers.

    In strict mode an invalid split or a remaining null raises a `DataQualityError`.
    """
    runners = RaceTables(spark, data_dir).read("typed_runners")
    validated = _complete_and_validate(runners, "median", ImputerSettings(), strict)
    OutputStore(spark, output_dir).report(
        validation.count_dropped_by_state(validated), completion_stage_name("median")
    )
    return validation.select_valid_runners(validated)


def complete_runners_knn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    strict: bool = False,
    redo: bool = False,
    settings: ImputerSettings = ImputerSettings(),
    editions_at_once: int | None = None,
) -> DataFrame:
    """Repair splits, impute missing values from nearest neighbours, and write the "knn" dataset.

    Editions already written to the output directory from the same rows and settings are skipped unless ``redo``
    is set. Progress is recorded in batches of ``editions_at_once`` editions. In strict mode an invalid split or
    a remaining null raises a `DataQualityError`, even in a skipped edition.
    """
    tables = RaceTables(spark, data_dir, races, years)
    output = OutputStore(spark, output_dir)
    return _complete_runners(
        tables, output, "knn", settings, strict, redo, editions_at_once
    )


def complete_runners_iterative(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    strict: bool = False,
    redo: bool = False,
    settings: ImputerSettings = ImputerSettings(),
    editions_at_once: int | None = None,
) -> DataFrame:
    """Repair splits, impute missing values by chained regression, and write the "iter" dataset.

    Resuming and strict mode work as in `complete_runners_knn`.
    """
    tables = RaceTables(spark, data_dir, races, years)
    output = OutputStore(spark, output_dir)
    return _complete_runners(
        tables, output, "iter", settings, strict, redo, editions_at_once
    )


def compare_imputers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the finish times and runner types that the two imputers produce for dropouts."""
    return comparison.compare_imputed_finish_times(
        RaceTables(spark, data_dir).read("filled_runners")
    )


def imputation_holdout_error(
    spark: SparkSession, data_dir: str, settings: ImputerSettings = ImputerSettings()
) -> DataFrame:
    """Hold out known second-half paces and measure each imputer's error on them."""
    return comparison.compute_holdout_errors(
        RaceTables(spark, data_dir).read("typed_runners"), settings
    )


def completion_stage_name(imputer: str) -> str:
    """Return the stage name used for an imputer's progress records, quarantine and report."""
    return f"complete_{imputer}"


def write_completed(
    runners: DataFrame,
    imputer: str,
    settings: ImputerSettings,
    editions: Sequence[Edition],
    output: OutputStore,
    strict: bool = False,
) -> None:
    """Repair splits, apply one imputer, and write its dataset, quarantined rows and dropped-runner counts."""
    stage = completion_stage_name(imputer)
    validated = _complete_and_validate(
        repairs.repair_splits(runners), imputer, settings, strict
    )
    valid = validation.select_valid_runners(validated).withColumn(
        "imputer", lit(imputer)
    )
    invalid = validation.select_invalid_runners(validated).withColumn(
        "stage", lit(stage)
    )
    run_concurrently(
        output.spark,
        [
            lambda: Study(output).write_completed(valid, editions, [imputer]),
            lambda: output.write_editions(
                invalid, f"quarantine/{stage}", editions, BY_EDITION_ID
            ),
            lambda: output.report_editions(
                validation.count_dropped_by_state(validated),
                stage,
                get_edition_ids(editions),
            ),
        ],
    )


def _complete_runners(
    tables: RaceTables,
    output: OutputStore,
    imputer: str,
    settings: ImputerSettings,
    strict: bool,
    redo: bool,
    editions_at_once: int | None,
) -> DataFrame:
    def process_batch(editions: list[Edition]) -> None:
        runners = tables.with_race(
            filter_by_editions(tables.read("typed_runners"), editions)
        )
        write_completed(runners, imputer, settings, editions, output, strict)

    stage = completion_stage_name(imputer)
    input_fingerprints = [fingerprints.of_rows(tables.read("typed_runners"))]
    steps = [
        {
            stage: Stage(
                process_batch,
                inputs=input_fingerprints,
                settings=settings.bearing_on(imputer),
            )
        }
    ]
    ProgressTracker(output, editions_at_once).run_all(steps, tables.selected, redo)
    if strict:
        dropped_counts = output.read(
            f"reports/{stage}", schemas.LOSSES_BY_STATE, "json"
        )
        validation.require_no_dropped_runners(
            filter_by_editions(dropped_counts, tables.selected)
        )
    completed = (
        Study(output).read(COMPLETED, tables.selected).filter(col("imputer") == imputer)
    )
    return completed.selectExpr(*schemas.TYPED_RUNNERS.names)


def _complete_and_validate(
    runners: DataFrame, imputer: str, settings: ImputerSettings, strict: bool
) -> DataFrame:
    paces = checkpoint(runners.selectExpr(*IMPUTER_INPUTS))
    imputed_paces = settings.fills(imputer, paces, settings.encoding(paces))
    validated = staged(validation.with_validity(apply_fills(runners, imputed_paces)))
    if strict:
        validation.require_no_dropped_runners(
            validation.count_dropped_by_state(validated)
        )
    return validated
