"""Jobs that build the tables for the study's charts: trends, distributions and dropouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from splitline.course import (
    AGE_CLASSES,
    DROPPED_OUT,
    FINISHED,
    GENDERS,
    SPLIT_COLUMNS,
    SPLITS,
    get_split_columns,
)
from splitline.functions.categories import dropout_label, is_dropout
from splitline.models.odds import compute_odds_ratios
from splitline.operators import distributions, dropouts, features, trends
from splitline.operators.correlations import pairwise_correlations
from splitline.operators.hints import broadcast_if_small
from splitline.operators.standings import compute_standings
from splitline.sources.selection import Selection
from splitline.sources.tables import RaceTables


def split_trend(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute the mean time, segment time, pace and speed at each split, per imputer."""
    return trends.compute_split_means(
        selection.completed(spark, data_dir), ["imputer"]
    ).drop("n_times")


def split_trend_by_category(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute the means at each split by gender, by age class and by runner type."""
    return trends.compute_split_means_by_category(
        selection.completed(spark, data_dir), ["imputer"]
    ).drop("n_times")


def runner_distribution(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = trends.CATEGORIES,
    selection: Selection = Selection(),
) -> DataFrame:
    """Count runners by gender, age class and runner type, most frequent first."""
    return trends.count_by_category(
        selection.completed(spark, data_dir), ["imputer"], categories
    )


def non_finishers_by_category(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = trends.CATEGORIES,
    selection: Selection = Selection(),
) -> DataFrame:
    """Count dropouts by gender, age class and runner type, most frequent first."""
    return trends.count_by_category(
        selection.completed(spark, data_dir).filter(is_dropout()),
        ["imputer"],
        categories,
    )


def feature_skewness(
    spark: SparkSession,
    data_dir: str,
    measure: str | None = None,
    selection: Selection = Selection(),
) -> DataFrame:
    """Rank the split columns by skewness to identify those that need a transform."""
    return distributions.rank_by_skewness(
        selection.completed(spark, data_dir), ["imputer"], get_split_columns(measure)
    )


def split_histograms(
    spark: SparkSession,
    data_dir: str,
    measure: str | None = None,
    bins: int = 50,
    selection: Selection = Selection(),
) -> DataFrame:
    """Build histograms of time, pace and speed at every split."""
    return distributions.compute_histograms(
        selection.completed(spark, data_dir),
        ["imputer"],
        get_split_columns(measure),
        bins,
    )


def split_density_curves(
    spark: SparkSession,
    data_dir: str,
    measure: str | None = None,
    points: int = 200,
    selection: Selection = Selection(),
) -> DataFrame:
    """Compute kernel density estimates of time, pace and speed at every split."""
    runners = selection.completed(spark, data_dir)
    return distributions.estimate_kernel_densities(
        runners, ["imputer"], get_split_columns(measure), points
    )


def split_box_summary(
    spark: SparkSession, data_dir: str, measure: str | None = None
) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier counts of every split column in each edition."""
    return distributions.compute_boxplot_stats(
        _read_typed_runners(spark, data_dir), ["edition_id"], get_split_columns(measure)
    )


def approx_split_quartiles(
    spark: SparkSession, data_dir: str, measure: str | None = None
) -> DataFrame:
    """Compute approximate quartiles of every split column per race and overall, in one scan."""
    tables = RaceTables(spark, data_dir)
    runners = tables.with_race(tables.read("typed_runners"))
    return distributions.approx_quartiles(runners, "race", get_split_columns(measure))


def split_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between split columns to identify redundant features."""
    return pairwise_correlations(_read_typed_runners(spark, data_dir), SPLIT_COLUMNS)


def dnf_pct_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each edition's dropouts by last recorded split, zero-filling splits with none."""
    return dropouts.compute_dnf_shares(_read_typed_runners(spark, data_dir))


def dropout_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropout rates for every combination of race, year, gender and age class."""
    tables = RaceTables(spark, data_dir)
    return dropouts.compute_dropout_rates(
        tables.with_race(tables.read("typed_runners"))
    )


def dropout_hazard_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dropout hazard rate at each split, grouped by how much runners have slowed down."""
    return dropouts.compute_hazard_by_slowdown(_read_typed_runners(spark, data_dir))


def weather_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate race-day weather with dropout rates and median finish times across editions."""
    tables = RaceTables(spark, data_dir)
    weather = features.edition_weather(tables.weather, tables.editions)
    return dropouts.compute_weather_effects(tables.read("typed_runners"), weather)


def dropout_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dropout odds ratios for gender, age class, race, opening pace and weather.

    Only starters with a standard gender and age class and no missing predictors are included.
    """
    tables = RaceTables(spark, data_dir)
    numeric_columns = [SPLITS[0].pace, "medium_temp", "avg_humidity", "avg_windspeed"]
    weather = broadcast_if_small(
        features.edition_weather(tables.weather, tables.editions)
    )
    starters = (
        tables.with_race(tables.read("typed_runners"))
        .filter(col("race_state").isin(DROPPED_OUT, FINISHED))
        .filter(col("gender").isin(*GENDERS) & col("age_cat").isin(*AGE_CLASSES))
        .join(weather, "edition_id")
        .dropna(subset=numeric_columns)
    )
    odds_ratios = compute_odds_ratios(
        starters.withColumn("label", dropout_label()),
        numeric_columns,
        ["gender", "age_cat", "race"],
    )
    return spark.createDataFrame(
        odds_ratios, "term string, odds_ratio double, std_error double, n_rows long"
    )


def runner_standings_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every runner at every split overall, by gender and by age class, with the places gained or lost."""
    return compute_standings(_read_typed_runners(spark, data_dir))


def _read_typed_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    return RaceTables(spark, data_dir).read("typed_runners")
