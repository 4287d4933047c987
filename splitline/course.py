"""Definitions shared by all tables: the ten course splits, race states and categories."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Split:
    """A timing point. Time is cumulative from the start; pace and speed cover the preceding segment."""

    number: int
    key: str
    label: str
    segment_km: float

    @property
    def time(self) -> str:
        return f"{self.key}_time"

    @property
    def pace(self) -> str:
        return f"{self.key}_pace"

    @property
    def speed(self) -> str:
        return f"{self.key}_speed"

    @property
    def columns(self) -> tuple[str, str, str]:
        return self.time, self.pace, self.speed


SPLITS = (
    Split(1, "k_5", "5K", 5.0),
    Split(2, "k_10", "10K", 5.0),
    Split(3, "k_15", "15K", 5.0),
    Split(4, "k_20", "20K", 5.0),
    Split(5, "k_half", "HALF", 1.0975),
    Split(6, "k_25", "25K", 3.9025),
    Split(7, "k_30", "30K", 5.0),
    Split(8, "k_35", "35K", 5.0),
    Split(9, "k_40", "40K", 5.0),
    Split(10, "k_finish", "Finish", 2.195),
)
FINISH = SPLITS[-1]
INTERMEDIATE_SPLITS = SPLITS[:-1]
SPLIT_BY_KEY = {split.key: split for split in SPLITS}
COURSE_KM = 42.195

SPLIT_KEYS = tuple(SPLIT_BY_KEY)
TIME_COLUMNS = tuple(split.time for split in SPLITS)
PACE_COLUMNS = tuple(split.pace for split in SPLITS)
SPEED_COLUMNS = tuple(split.speed for split in SPLITS)
SPLIT_COLUMNS = tuple(column for split in SPLITS for column in split.columns)
MEASURE_COLUMNS = {"time": TIME_COLUMNS, "pace": PACE_COLUMNS, "speed": SPEED_COLUMNS}

LABEL_COLUMNS = ("age_cat", "gender", "race_state", "last_split")
WEATHER_COLUMNS = (
    "daily_min",
    "daily_max",
    "medium_temp",
    "avg_humidity",
    "avg_barometer",
    "avg_windspeed",
)
DNF_COLUMNS = tuple(f"dnf_pct_{split.label.lower()}" for split in INTERMEDIATE_SPLITS)

# A runner who started but never finished keeps the state "Started".
FINISHED = "Finished"
DROPPED_OUT = "Started"

GENDERS = ("M", "W")
AGE_CLASSES = ("18-39", "40-44", "45-49", "50-54", "55-59", "60-64", "65-69", "70+")
IMPUTERS = ("iter", "knn")


def get_split_columns(measure: str | None = None) -> tuple[str, ...]:
    """Return the ten column names for a measure ("time", "pace" or "speed"), or all thirty by default."""
    if measure is None:
        return SPLIT_COLUMNS
    if measure not in MEASURE_COLUMNS:
        raise ValueError(
            f"unknown measure {measure!r}; choose from {list(MEASURE_COLUMNS)}"
        )
    return MEASURE_COLUMNS[measure]


def get_columns_through_split(last_split: int) -> tuple[str, ...]:
    """Return the time and pace columns for splits 1 to ``last_split``. Speed is omitted as redundant with pace."""
    return tuple(
        column for split in SPLITS[:last_split] for column in (split.time, split.pace)
    )
