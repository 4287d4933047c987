"""Jobs that build model matrices and reports from a published study."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from splitline.course import IMPUTERS, SPLIT_COLUMNS
from splitline.functions.categories import is_dropout
from splitline.models import matrices
from splitline.models.power import SkewLimits
from splitline.operators import cleaning, distributions, dropouts, trends
from splitline.operators.imputation.completion import ImputerSettings
from splitline.plans import end_to_end
from splitline.plans.datasets import write_matrix
from splitline.session import run_concurrently
from splitline.sources.output import BY_RACE_AND_YEAR, OutputStore
from splitline.sources.study import EXTENDED, Study

_CHART_TABLES = {
    "runner_distribution": lambda df: trends.count_by_category(df, ["imputer"]),
    "non_finishers_by_category": lambda df: trends.count_by_category(
        df.filter(is_dropout()), ["imputer"]
    ),
    "split_trend": lambda df: trends.compute_split_means(df, ["imputer"]).drop(
        "n_times"
    ),
    "split_trend_by_category": lambda df: trends.compute_split_means_by_category(
        df, ["imputer"]
    ).drop("n_times"),
    "feature_skewness": lambda df: distributions.rank_by_skewness(
        df, ["imputer"], SPLIT_COLUMNS
    ),
    "split_histograms": lambda df: distributions.compute_histograms(
        df, ["imputer"], SPLIT_COLUMNS, 50
    ),
    "split_density_curves": lambda df: distributions.estimate_kernel_densities(
        df, ["imputer"], SPLIT_COLUMNS, 200
    ),
}


def feeds_to_model_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    imputer: str = "knn",
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    redo: bool = False,
    max_speed: float = cleaning.MAX_SPEED_KMH,
    settings: ImputerSettings = ImputerSettings(),
    skew: SkewLimits = SkewLimits(),
) -> DataFrame:
    """Publish the study from the raw feeds, and build the dropout and finish-time matrices from it.

    The job resumes as in `rebuild_study_from_feeds` and returns the result of `build_study_model_matrices`.
    """
    Study.check_names(EXTENDED, imputer)
    study_dir = OutputStore(spark, output_dir).folder
    end_to_end.rebuild_study_from_feeds(
        spark, data_dir, study_dir, races, years, redo, max_speed, settings
    )
    return build_study_model_matrices(
        spark, study_dir, study_dir, imputer, races, years, skew
    )


def build_study_model_matrices(
    spark: SparkSession,
    study_dir: str,
    output_dir: str | None = None,
    imputer: str = "knn",
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    skew: SkewLimits = SkewLimits(),
) -> DataFrame:
    """Build the classification and regression matrices from one imputer's published runners, joined per runner.

    Folds, feature names and fitted transforms are written to the output directory. The study is not modified.
    """
    runners = load_study(spark, study_dir, [imputer], races, years)
    output = OutputStore(spark, output_dir)
    classification, regression = run_concurrently(
        spark,
        [
            lambda: write_matrix(
                matrices.classification_matrix(runners, skew=skew),
                "classification",
                output,
            ),
            lambda: write_matrix(
                matrices.regression_matrix(runners), "regression", output
            ),
        ],
    )
    return (
        runners.select("row_id", "edition_id", "idp")
        .join(
            classification.toDF("row_id", "label", "class_fold", "class_features"),
            "row_id",
        )
        .join(regression.toDF("row_id", "target", "reg_fold", "reg_features"), "row_id")
        .drop("row_id")
    )


def report_published_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    redo: bool = False,
    warn: bool = False,
    max_speed: float = cleaning.MAX_SPEED_KMH,
    settings: ImputerSettings = ImputerSettings(),
) -> DataFrame:
    """Publish the study from the raw feeds, write its chart tables, and summarise each published edition.

    The job resumes as in `rebuild_study_from_feeds` and returns the result of `build_study_report`.
    """
    study_dir = OutputStore(spark, output_dir).folder
    end_to_end.rebuild_study_from_feeds(
        spark, data_dir, study_dir, races, years, redo, max_speed, settings
    )
    return build_study_report(spark, study_dir, study_dir, IMPUTERS, races, years, warn)


def build_study_report(
    spark: SparkSession,
    study_dir: str,
    output_dir: str | None = None,
    imputers: Sequence[str] = IMPUTERS,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    warn: bool = False,
) -> DataFrame:
    """Compute runner counts, dropout counts and median finish times per published edition and imputer.

    Chart tables are written to ``charts`` in the output directory. The study is not modified.
    """
    runners = load_study(spark, study_dir, imputers, races, years, warn)
    output = OutputStore(spark, output_dir)

    def write_chart_table(name: str) -> None:
        output.write(_CHART_TABLES[name](runners), f"charts/{name}")

    run_concurrently(
        spark, [partial(write_chart_table, name) for name in _CHART_TABLES]
    )
    return dropouts.summarise_outcomes(
        runners, ["edition_id", "imputer", *BY_RACE_AND_YEAR]
    )


def load_study(
    spark: SparkSession,
    study_dir: str,
    imputers: Sequence[str] = IMPUTERS,
    races: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    warn: bool = False,
) -> DataFrame:
    """Read a study's published runners without writing any output. If ``warn`` is set, skipped editions are logged."""
    return Study(OutputStore(spark, study_dir)).published(imputers, races, years, warn)
