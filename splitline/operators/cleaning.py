"""Standardise raw runner records for all races in a single pass without a shuffle.

Rows are flagged rather than filtered. Each gets an ``outcome``: "kept" or the first rule it fails.
The clean table, the quarantine table and the outcome counts are derived from the same result, so
their row counts always reconcile.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    lit,
    transform,
    when,
)

from splitline.course import (
    DROPPED_OUT,
    FINISH,
    FINISHED,
    LABEL_COLUMNS,
    SPLIT_COLUMNS,
    SPLITS,
)
from splitline.functions import categories, cells
from splitline.functions.conditions import first_matching_label, lookup_value
from splitline.operators import split_arrays
from splitline.operators.hints import with_pushdown_barrier
from splitline.races import RaceConfig, case_by_race, race_matches

KEPT = "kept"
UNKNOWN_RACE = "unknown_race"
MAX_SPEED_KMH = 24.0

_WORKING_COLUMNS = (
    "times",
    "paces",
    "speeds",
    "standard_age",
    "standard_state",
    "standard_last_split",
)


def standardise_and_flag_runners(
    raw_df: DataFrame, max_speed: float = MAX_SPEED_KMH
) -> DataFrame:
    """Add standardised columns and a validation ``outcome`` to raw runners. Requires ``race`` and ``race_year``."""
    in_miles = race_matches(lambda race: race.in_miles)
    labels = lit([split.label for split in SPLITS])
    standardised_df = (
        split_arrays.with_parsed_splits(raw_df)
        .withColumn("is_blank", split_arrays.all_cells_blank())
        # Preserve the raw text for quarantined rows. A single struct is cheap to carry through the plan.
        .withColumn("cells", expr(f"struct({', '.join(SPLIT_COLUMNS)})"))
        .drop(*SPLIT_COLUMNS)
        .withColumns(
            {
                "paces": when(
                    in_miles, transform("paces", cells.pace_per_km)
                ).otherwise(col("paces")),
                "speeds": when(
                    in_miles, transform("speeds", cells.speed_in_kmh)
                ).otherwise(col("speeds")),
                "latest_mat": get(
                    labels, array_position("times", array_max("times")).cast("int") - 1
                ),
                "age": categories.age_from_birth_year(col("yob"), col("race_year")),
            }
        )
        .withColumns(
            {
                "standard_age": case_by_race(_standardise_age),
                "standard_state": case_by_race(_standardise_state),
                "standard_last_split": case_by_race(_standardise_last_split),
            }
        )
    )
    rules = _drop_rules(max_speed)
    outcome = case_by_race(
        lambda race: first_matching_label(
            {name: rules[name](race) for name in race.drop_rules}, KEPT
        )
    )
    flagged_df = with_pushdown_barrier(
        standardised_df, "outcome", coalesce(outcome, lit(UNKNOWN_RACE))
    )
    rejected_cells = when(col("outcome") != KEPT, col("cells"))
    return flagged_df.withColumn("cells", rejected_cells).drop(
        "latest_mat", "age", "is_blank"
    )


def select_clean_runners(flagged_df: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Return valid rows with the ``identity`` columns, four label columns, and splits in seconds, s/km and km/h."""
    source_cols = ("standard_age", "gender", "standard_state", "standard_last_split")
    label_exprs = (
        f"{source} AS {name}" for source, name in zip(source_cols, LABEL_COLUMNS)
    )
    return flagged_df.filter(col("outcome") == KEPT).selectExpr(
        *identity, *label_exprs, *split_arrays.UNPACK_EXPRS
    )


def select_rejected_runners(flagged_df: DataFrame) -> DataFrame:
    """Return rejected rows with their original values and the rejection ``reason``."""
    raw_cols = (
        name
        for name in flagged_df.columns
        if name not in (*_WORKING_COLUMNS, "outcome", "cells")
    )
    return flagged_df.filter(col("outcome") != KEPT).selectExpr(
        *raw_cols, "cells.*", "outcome AS reason"
    )


def count_cleaning_outcomes(flagged_df: DataFrame) -> DataFrame:
    """Count rows per edition and outcome, with each count's percentage of the edition total."""
    counts = flagged_df.groupBy("edition_id", "outcome").agg(count("*").alias("n_rows"))
    return counts.withColumn(
        "pct",
        100.0 * col("n_rows") / F.sum("n_rows").over(Window.partitionBy("edition_id")),
    )


def _standardise_age(race: RaceConfig) -> Column:
    if race.age_format == "code":
        return categories.decode_age_class(col("age_cat"))
    if race.age_format == "birth_year":
        return categories.bucket_age(col("age"))
    return lookup_value(col("age_cat"), race.age_merges)


def _standardise_state(race: RaceConfig) -> Column:
    if race.state_from_times:
        return when(col("latest_mat") == FINISH.label, FINISHED).otherwise(DROPPED_OUT)
    raw_state = col("race_state")
    fallback = (
        categories.capitalize_first(raw_state) if race.capitalise_states else raw_state
    )
    return lookup_value(raw_state, race.state_names, otherwise=fallback)


def _standardise_last_split(race: RaceConfig) -> Column:
    if race.last_split_from_times:
        return col("latest_mat")
    return lookup_value(col("last_split"), race.last_split_names)


def _drop_rules(max_speed: float) -> dict[str, Callable[[RaceConfig], Column]]:
    """Map each rule name to a function that builds its rejection predicate for a race."""

    def is_incomplete_finisher(race: RaceConfig) -> Column:
        has_nulls = _any_split_matches(
            race, "times[i] IS NULL OR paces[i] IS NULL OR speeds[i] IS NULL"
        )
        if not race.last_split_from_times:
            has_nulls |= isnull("last_split")
        return (col("standard_state") == FINISHED) & has_nulls

    return {
        "not_started": lambda race: col("race_state").isin(*race.non_starter_states),
        "no_splits": lambda race: col("is_blank"),
        "no_age": lambda race: isnull(
            "age" if race.age_format == "birth_year" else "age_cat"
        ),
        "no_gender": lambda race: isnull("gender"),
        "bad_age": lambda race: col("age_cat").isin(*race.excluded_ages),
        "bad_state": lambda race: col("race_state").isin(*race.excluded_states),
        "incomplete_finisher": is_incomplete_finisher,
        "time_only": lambda race: _any_split_matches(
            race, "times[i] IS NOT NULL AND paces[i] IS NULL AND speeds[i] IS NULL"
        ),
        "minor": lambda race: col("age") < categories.ADULT_AGE,
        "overspeed": lambda race: array_max("speeds") > max_speed,
    }


def _any_split_matches(race: RaceConfig, condition: str) -> Column:
    indices = ", ".join(str(split.number - 1) for split in race.splits)
    return expr(f"exists(array({indices}), i -> {condition})")
