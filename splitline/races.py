"""Declarative per-race configuration. To support another race, add one entry here."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from splitline.course import DROPPED_OUT, FINISHED, SPLITS, Split

# Age classes that are merged into the youngest and the oldest standard class.
_UNDER_40_AGE_MAP = dict.fromkeys(("20-24", "25-29", "30-34", "35-39"), "18-39")
_OVER_70_AGE_MAP = dict.fromkeys(("70-74", "75-79", "80+"), "70+")

_MISSING_DATA_RULES = ("no_splits", "no_age", "no_gender")
_INVALID_SPLIT_RULES = ("incomplete_finisher", "time_only")


@dataclass(frozen=True)
class RaceConfig:
    """Source format and standardisation rules for one race's results.

    Attributes:
        result_fields: Fields in the result files, in order.
        detail_fields: Non-split fields in the split files, in order.
        drop_rules: Cleaning rules to apply. The first rule that a row fails is its drop reason.
        absent_splits: Keys of the splits that have no timing mat.
        in_miles: Whether paces are per mile and speeds are in miles per hour.
        keeps_estimates: Whether splits flagged as estimated by the timing system are treated as measured.
        finish_label: The last split to record when a finish is inferred from the finish time.
        age_class_row: Row of a detail page's general information box that holds the age class.
        birth_year_row: Row of the same box that holds the birth year.
        age_format: Whether age is published as a class, a coded class or a two-digit birth year.
        state_from_times: Whether to derive the race state from the times, ignoring the reported value.
        last_split_from_times: Whether to derive the last split from the times, ignoring the reported value.
        recomputed_paces: Splits whose published pace covers a different distance from the segment,
            mapped to the first affected year (None for all years).
    """

    name: str
    result_fields: tuple[str, ...]
    detail_fields: tuple[str, ...]
    drop_rules: tuple[str, ...]
    absent_splits: tuple[str, ...] = ()
    in_miles: bool = False
    keeps_estimates: bool = False
    finish_label: str | None = None
    age_class_row: int | None = None
    birth_year_row: int | None = None
    age_format: Literal["class", "code", "birth_year"] = "class"
    age_merges: Mapping[str, str] = field(default_factory=dict)
    excluded_ages: tuple[str, ...] = ()
    non_starter_states: tuple[str, ...] = ()
    excluded_states: tuple[str, ...] = ()
    state_from_times: bool = False
    state_names: Mapping[str, str] = field(default_factory=dict)
    capitalise_states: bool = False
    last_split_from_times: bool = False
    last_split_names: Mapping[str, str] = field(default_factory=dict)
    recomputed_paces: Mapping[str, int | None] = field(default_factory=dict)

    @property
    def splits(self) -> tuple[Split, ...]:
        return tuple(split for split in SPLITS if split.key not in self.absent_splits)

    @property
    def split_fields(self) -> tuple[str, ...]:
        return (*self.detail_fields, *(split.key for split in self.splits))


RACES = (
    RaceConfig(
        name="aldmere",
        result_fields=("run_no", "age_cat", "gender", "half", "finish", "idp"),
        detail_fields=("idp", "race_state", "last_split"),
        drop_rules=(
            "not_started",
            *_MISSING_DATA_RULES,
            *_INVALID_SPLIT_RULES,
            "overspeed",
        ),
        keeps_estimates=True,
        age_merges=dict.fromkeys(("70-74", "75-79", "80-84", "80+", "85+"), "70+"),
        non_starter_states=("Not Started",),
    ),
    RaceConfig(
        name="brunhaven",
        result_fields=("run_no", "age_cat", "gender", "finish", "idp"),
        detail_fields=("idp",),
        drop_rules=(*_MISSING_DATA_RULES, *_INVALID_SPLIT_RULES, "overspeed"),
        age_format="code",
        state_from_times=True,
        last_split_from_times=True,
    ),
    RaceConfig(
        name="corvik",
        result_fields=("run_no", "gender", "finish", "idp"),
        detail_fields=("idp", "race_state", "yob"),
        drop_rules=(*_MISSING_DATA_RULES, *_INVALID_SPLIT_RULES, "minor", "overspeed"),
        birth_year_row=6,
        age_format="birth_year",
        state_from_times=True,
        last_split_from_times=True,
    ),
    RaceConfig(
        name="dunmarsh",
        result_fields=("run_no", "gender", "finish", "idp"),
        detail_fields=("idp", "age_cat", "race_state", "last_split"),
        drop_rules=(
            "not_started",
            *_MISSING_DATA_RULES,
            *_INVALID_SPLIT_RULES,
            "overspeed",
        ),
        in_miles=True,
        age_class_row=3,
        age_merges=_OVER_70_AGE_MAP,
        non_starter_states=("not started",),
        state_names={"Did Not Finish": DROPPED_OUT, "Did not finish": DROPPED_OUT},
        capitalise_states=True,
        last_split_names={
            "20 Miles": "30K",
            "21 Miles": "30K",
            "23 Miles": "35K",
            "24 Miles": "35K",
            "25.2 Miles": "40K",
        },
        recomputed_paces={"k_35": None, "k_40": 2022, "k_finish": None},
    ),
    RaceConfig(
        name="eskerlyn",
        result_fields=("run_no", "gender", "age_cat", "finish", "idp"),
        detail_fields=("idp", "race_state", "last_split"),
        drop_rules=(
            *_MISSING_DATA_RULES,
            *_INVALID_SPLIT_RULES,
            "bad_age",
            "overspeed",
        ),
        finish_label="Finish",
        age_merges=_UNDER_40_AGE_MAP | _OVER_70_AGE_MAP,
        excluded_ages=("W-15", "M-15", "19 and under"),
        state_from_times=True,
        last_split_from_times=True,
    ),
    RaceConfig(
        name="fenwarra",
        result_fields=("run_no", "age_cat", "gender", "finish", "idp"),
        detail_fields=("idp", "race_state"),
        drop_rules=(
            *_MISSING_DATA_RULES,
            "bad_age",
            "bad_state",
            *_INVALID_SPLIT_RULES,
            "overspeed",
        ),
        absent_splits=("k_20",),
        in_miles=True,
        age_merges=_UNDER_40_AGE_MAP | _OVER_70_AGE_MAP,
        excluded_ages=("12-15", "16-19", "Elites"),
        excluded_states=(
            "Other",
            "DQ - No Reason Was Given",
            "DQ - SWITCH from HALF to MARA",
            "DQ - missing split",
        ),
        state_names={"DNF": DROPPED_OUT, "DQ - Over 6h": FINISHED},
        last_split_from_times=True,
    ),
)


def case_by_race(
    build_expr: Callable[[RaceConfig], Column | str | int | None],
) -> Column:
    """Build a CASE expression on ``race``; null for unknown races and those where ``build_expr`` returns None."""
    case_expr = None
    for race in RACES:
        value = build_expr(race)
        if value is not None:
            case_expr = (F if case_expr is None else case_expr).when(
                col("race") == race.name, value
            )
    return lit(None) if case_expr is None else case_expr


def race_matches(predicate: Callable[[RaceConfig], object]) -> Column:
    """Return a boolean column that is true where the config for the row's ``race`` satisfies ``predicate``."""
    return col("race").isin([race.name for race in RACES if predicate(race)])
