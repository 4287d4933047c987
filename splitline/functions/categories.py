"""Column expressions for age classes, race states and runner types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    substr,
    substring,
    upper,
    when,
)

from splitline.course import AGE_CLASSES, DROPPED_OUT, FINISHED
from splitline.functions.cells import begins_with_clock_time
from splitline.functions.conditions import (
    regexp_extract_or_null,
    first_matching_label,
    lookup_value,
)

ADULT_AGE = 18

# Maps each age code to its standard age class.
_AGE_CLASS_BY_CODE = {
    **dict.fromkeys(("20", "30", "35", "U20", "JA"), "18-39"),
    "40": "40-44",
    "45": "45-49",
    "50": "50-54",
    "55": "55-59",
    "60": "60-64",
    "65": "65-69",
    **dict.fromkeys(("70", "75", "80", "85"), "70+"),
}
# Matches a class number as in "M45 (...)" or "W 50: ...", or the unnumbered main class as in "WH 1985-1994".
_AGE_CODE_PATTERN = r"[ \p{L}\p{N}_](\d\d)[ :]|H[\p{IsWhite_Space}\x1c-\x1f]1"
_MAIN_CLASS_CODE = "20"

# Maps the free-text results that timekeepers enter in the totals field (lowercased) to race states.
_RACE_STATE_BY_RESULT = {
    "dnf": "DNF",
    **dict.fromkeys(
        (
            "dq - over 6h",
            "dq - over 6hs",
            "dq over 6 hours",
            "dq - over 6 hrs",
            "over 6h",
        ),
        "DQ - Over 6h",
    ),
    "dq - switch from half to mara": "DQ - SWITCH from HALF to MARA",
    **dict.fromkeys(("dq - missing split", "missing splits"), "DQ - missing split"),
    **dict.fromkeys(("dq", "dq -"), "DQ - No Reason Was Given"),
    "dns": "DNS -  Did Not Start",
}

# Inclusive upper bound on finish time for each runner type, in seconds.
_MAX_FINISH_SECONDS_BY_RUNNER_TYPE = {
    "elite": 8940,
    "sub-elite": 10740,
    "recreational-fast": 15240,
    "recreational-slow": 19740,
}


def decode_age_class(text: Column) -> Column:
    """Map an age code to its standard age class. Unknown codes and text without a code pass through."""
    class_number = regexp_extract_or_null(text, _AGE_CODE_PATTERN)
    code = coalesce(when(class_number == "", _MAIN_CLASS_CODE), class_number, text)
    return lookup_value(code, _AGE_CLASS_BY_CODE)


def age_from_birth_year(birth_year: Column, race_year: Column) -> Column:
    """Return the age in the race year, or null unless the birth year has one or two digits."""
    year = when(birth_year.rlike(r"\A\d\d?\z"), birth_year.cast("long"))
    return race_year - year - when(year <= race_year % 100, 2000).otherwise(1900)


def bucket_age(age: Column) -> Column:
    """Return the standard age class for an age, or null for minors."""
    return first_matching_label(
        {age_class: age >= int(age_class[:2]) for age_class in reversed(AGE_CLASSES)}
    )


def extract_age_class(text: Column) -> Column:
    """Extract the age class from a label such as "Female 18-39" or "Male 80+". Other labels are unchanged."""
    return coalesce(regexp_extract_or_null(text, r"(?s)\d\d(?:-\d\d|.)", 0), text)


def normalize_race_state(raw_result: Column) -> Column:
    """Map finish times to "Finished", known results to their canonical state and anything else to "Other"."""
    canonical_state = lookup_value(
        lower(raw_result), _RACE_STATE_BY_RESULT, otherwise=lit("Other")
    )
    return when(begins_with_clock_time(raw_result), FINISHED).otherwise(canonical_state)


def capitalize_first(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, unlike ``initcap``, which capitalizes every word."""
    return concat(upper(substring(text, 1, 1)), lower(substr(text, lit(2))))


def runner_type(finish_time: Column) -> Column:
    """Return the runner type for a finish time. Nulls and times above all thresholds map to "occasional"."""
    return first_matching_label(
        {
            name: finish_time <= limit
            for name, limit in _MAX_FINISH_SECONDS_BY_RUNNER_TYPE.items()
        },
        "occasional",
    )


def is_dropout() -> Column:
    """Return whether ``race_state`` indicates a dropout. A null state yields false."""
    return col("race_state").eqNullSafe(DROPPED_OUT)


def dropout_label() -> Column:
    """Return the classification label: 1 for a dropout, otherwise 0."""
    return is_dropout().cast("int")
