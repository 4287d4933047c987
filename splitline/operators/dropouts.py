"""Dropout (DNF) statistics by runner group, split and weather."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_if,
    expr,
    inline,
    lit,
    lower,
    posexplode,
    transform,
    when,
)

from splitline.course import (
    DNF_COLUMNS,
    DROPPED_OUT,
    FINISH,
    FINISHED,
    INTERMEDIATE_SPLITS,
    SPLITS,
    WEATHER_COLUMNS,
)
from splitline.functions.categories import is_dropout
from splitline.functions.cells import rounded_percent
from splitline.functions.conditions import first_matching_label
from splitline.functions.sql_text import sql_array
from splitline.operators import quantiles

# Maximum pace for each slowdown category, as a percentage of the pace over the first 5 km.
_SLOWDOWN_THRESHOLDS = {"steady": 105, "fading": 120}


def compute_dnf_shares(runners: DataFrame) -> DataFrame:
    """Count dropouts last seen at each intermediate split per edition, with their share of the edition's dropouts."""
    return compute_dnf_counts(runners).drop("n_all")


def compute_dnf_counts(runners: DataFrame) -> DataFrame:
    """Like `compute_dnf_shares`, but include the edition's dropout total ``n_all`` so results can be merged."""
    counts = _count_dropouts(runners, ["edition_id"]).select(
        "*", posexplode("by_split").alias("at", "n_dropouts")
    )
    return _with_dnf_pct(
        counts.selectExpr("edition_id", "at + 1 AS split_no", "n_dropouts", "n_all")
    )


def merge_dnf_counts(counts: DataFrame) -> DataFrame:
    """Sum `compute_dnf_counts` results per edition and split, taking the maximum of any additional column."""
    keys = ("edition_id", "split_no")
    count_cols = ("n_dropouts", "n_all")
    agg_exprs = (
        (F.sum if name in count_cols else F.max)(name).alias(name)
        for name in counts.columns
        if name not in keys
    )
    return _with_dnf_pct(counts.groupBy(*keys).agg(*agg_exprs))


def summarise_outcomes(runners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count runners, finishers and dropouts per group, with the exact median finish time for each outcome."""
    has_finished = col("race_state") == FINISHED
    filters = {"median_finish": has_finished, "median_dropout_finish": is_dropout()}
    finish_times = runners.withColumns(
        {name: when(condition, col(FINISH.time)) for name, condition in filters.items()}
    )
    medians = quantiles.compute_quartiles(
        quantiles.value_counts(finish_times, keys, list(filters)), keys
    )
    return (
        runners.groupBy(*keys)
        .agg(
            F.count("*").alias("n_runners"),
            count_if(has_finished).alias("n_finishers"),
            count_if(is_dropout()).alias("n_dropouts"),
        )
        .withColumn(
            "dropout_pct",
            expr("try_divide(100D * n_dropouts, n_dropouts + n_finishers)"),
        )
        .join(
            medians.groupBy(*keys).pivot("column_name", list(filters)).max("q2"),
            list(keys),
            "left",
        )
    )


def compute_dnf_shares_wide(runners: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `compute_dnf_shares` percentages in wide format, as nine columns per group."""
    shares = transform("by_split", lambda count: rounded_percent(count, col("n_all")))
    shares_df = _count_dropouts(runners, keys).withColumn("shares", shares)
    return shares_df.selectExpr(
        *keys, *(f"shares[{index}] AS {name}" for index, name in enumerate(DNF_COLUMNS))
    )


def compute_dropout_rates(runners: DataFrame) -> DataFrame:
    """Compute dropout rates by race, year, gender and age class, with all subtotals (null means all).

    Counts are pre-aggregated so that the cube's 16x row expansion applies to groups rather than runners.
    """
    dimensions = ("race", "race_year", "gender", "age_cat")
    return (
        _count_starters(runners, dimensions)
        .cube(*dimensions)
        .agg(
            F.sum("n_starters").alias("n_starters"),
            F.sum("n_dropouts").alias("n_dropouts"),
        )
        .withColumn("dropout_pct", _dropout_pct())
    )


def compute_hazard_by_slowdown(runners: DataFrame) -> DataFrame:
    """Compute the dropout hazard rate at each split, grouped by slowdown relative to the first split."""
    first_pace = col(SPLITS[0].pace).cast("long")
    conditions = {
        name: col("pace").cast("long") * 100 <= first_pace * limit
        for name, limit in _SLOWDOWN_THRESHOLDS.items()
    }
    later_paces = sql_array(split.pace for split in INTERMEDIATE_SPLITS[1:])
    return (
        _filter_starters(runners)
        .filter(first_pace > 0)
        .withColumn("stopped_at", _dropout_split_no())
        .select("*", posexplode(later_paces).alias("position", "pace"))
        .filter("pace IS NOT NULL")
        .withColumns(
            {
                "split_no": col("position") + 2,
                "slowdown": first_matching_label(conditions, "struggling"),
            }
        )
        .groupBy("split_no", "slowdown")
        .agg(
            F.count("*").alias("n_at_risk"),
            expr("count_if(stopped_at = split_no) AS n_stopped"),
        )
        .withColumn("hazard", expr("n_stopped / n_at_risk"))
    )


def compute_weather_effects(runners: DataFrame, weather: DataFrame) -> DataFrame:
    """Regress edition dropout rate and median finish time on each weather column, returning correlation and slope."""
    rates = _count_starters(runners, ["edition_id"]).select(
        "edition_id", _dropout_pct().alias("dropout_pct")
    )
    time_counts = quantiles.value_counts(
        runners.filter(col("race_state") == FINISHED), ["edition_id"], [FINISH.time]
    )
    medians = quantiles.compute_quartiles(time_counts, ["edition_id"]).selectExpr(
        "edition_id", "q2 AS median_finish"
    )
    editions = rates.join(medians, "edition_id", "left").join(weather, "edition_id")

    def build_effect_expr(x: str, y: str) -> str:
        not_null = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
        both_vary = f"min({x}) {not_null} < max({x}) {not_null} AND min({y}) {not_null} < max({y}) {not_null}"
        return f"""struct(
            '{x}' AS weather_column, '{y}' AS outcome, count({x}, {y}) AS n_editions,
            IF({both_vary}, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), NULL) AS correlation,
            IF({both_vary}, regr_sxy({y}, {x}) / regr_sxx({y}, {x}), NULL) AS slope)"""

    effects = ", ".join(
        build_effect_expr(x, y)
        for x in WEATHER_COLUMNS
        for y in ("dropout_pct", "median_finish")
    )
    return editions.agg(expr(f"array({effects}) AS effects")).select(inline("effects"))


def _with_dnf_pct(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "dnf_pct", rounded_percent(col("n_dropouts"), col("n_all"))
    )


def _dropout_split_no() -> Column:
    """Return a dropout's last split number: 0 if it is not a standard intermediate split, null for non-dropouts."""
    labels = lit([split.label.lower() for split in INTERMEDIATE_SPLITS])
    return when(is_dropout(), array_position(labels, lower("last_split")))


def _count_dropouts(runners: DataFrame, keys: Sequence[str]) -> DataFrame:
    count_exprs = ", ".join(
        f"count_if(stopped_at = {split.number})" for split in INTERMEDIATE_SPLITS
    )
    df = runners.withColumn("stopped_at", _dropout_split_no())
    return df.groupBy(*keys).agg(
        count_if(is_dropout()).alias("n_all"), expr(f"array({count_exprs}) AS by_split")
    )


def _filter_starters(runners: DataFrame) -> DataFrame:
    return runners.filter(col("race_state").isin(DROPPED_OUT, FINISHED))


def _count_starters(runners: DataFrame, keys: Sequence[str]) -> DataFrame:
    groups = _filter_starters(runners).groupBy(*keys)
    return groups.agg(
        F.count("*").alias("n_starters"), count_if(is_dropout()).alias("n_dropouts")
    )


def _dropout_pct() -> Column:
    return 100.0 * col("n_dropouts") / col("n_starters")
