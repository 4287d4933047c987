"""Split repairs derived from a race's recorded times, applied before imputation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from splitline.course import SPLIT_BY_KEY, SPLITS, Split
from splitline.functions import cells
from splitline.races import RACES, RaceConfig, case_by_race, race_matches

_K_15, _K_20, _HALF = (SPLIT_BY_KEY[key] for key in ("k_15", "k_20", "k_half"))


def lacks_20k(race: RaceConfig) -> bool:
    return _K_20.key in race.absent_splits


def has_late_paces(race: RaceConfig) -> bool:
    return bool(race.recomputed_paces)


def derive_20k(runners: DataFrame) -> DataFrame:
    """Derive the 20 km split from the halfway split in races without a 20 km timing mat. Adds a ``derived`` flag."""
    has_adjacent_times = isnotnull(_K_15.time) & isnotnull(_HALF.time)
    time = cells.whole_seconds(col(_HALF.time) - col(_HALF.pace) * _HALF.segment_km)
    updates = {_K_20.time: time, **_pace_and_speed(_K_20, time)}
    flagged = runners.withColumn(
        "derived", race_matches(lacks_20k) & has_adjacent_times
    )
    return flagged.withColumns(_update_where(col("derived"), updates))


def recompute_paces(runners: DataFrame) -> DataFrame:
    """Recompute pace and speed from split times where the published pace covers only the distance since a mile marker."""
    updates = {}
    for split in SPLITS:
        if any(split.key in race.recomputed_paces for race in RACES):
            updates |= _update_where(
                _is_recomputed(split), _pace_and_speed(split, col(split.time))
            )
    return runners.withColumns(updates)


def repair_splits(runners: DataFrame) -> DataFrame:
    """Apply `derive_20k` and `recompute_paces`. Requires the ``race`` and ``race_year`` columns."""
    return recompute_paces(derive_20k(runners).drop("derived"))


def _is_recomputed(split: Split) -> Column:
    def build_condition(race: RaceConfig) -> Column | None:
        if split.key not in race.recomputed_paces:
            return None
        first_year = race.recomputed_paces[split.key]
        return lit(True) if first_year is None else col("race_year") >= first_year

    return case_by_race(build_condition)


def _pace_and_speed(split: Split, time: Column) -> dict[str, Column]:
    previous = SPLITS[split.number - 2]
    pace = cells.whole_seconds(
        (time.cast("double") - col(previous.time)) / split.segment_km
    )
    return {
        split.pace: pace,
        split.speed: cells.round_to_two_decimals(cells.pace_to_speed(pace)),
    }


def _update_where(condition: Column, updates: dict[str, Column]) -> dict[str, Column]:
    return {
        name: when(condition, value).otherwise(col(name))
        for name, value in updates.items()
    }
