"""Numeric parsing and unit conversion for the text cells of a split.

Malformed input yields null and never fails a job. All rounding is half to even.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    exists,
    isnull,
    length,
    lit,
    rint,
    split,
    substring,
    substring_index,
    transform,
    try_divide,
    when,
)

SECONDS_PER_DAY = 86_400

# Kilometres per mile. Published paces and speeds were converted with different precision.
KM_PER_MILE_FOR_PACE = 1.609
KM_PER_MILE_FOR_SPEED = 1.60934

# Timekeepers mark missing values with hyphens, apostrophes or spaces.
_PLACEHOLDER_PATTERN = r"[-' ]|\A\z"
_DURATION_PATTERN = r"\A\d{1,4}:\d{1,4}:\d{1,4}(?:\.\d+)?\z"
_UNSIGNED_DECIMAL_PATTERN = r"\A\+?(?:\d++\.?\d*+|\.\d++)(?:[eE]\+?\d++)?\z"


def is_blank(cell: Column) -> Column:
    """Return whether a cell is null, empty or a placeholder."""
    return coalesce(cell.rlike(_PLACEHOLDER_PATTERN), lit(True))


def begins_with_clock_time(text: Column) -> Column:
    return text.rlike(r"\A\d\d:\d\d:\d\d")


def time_seconds(cell: Column) -> Column:
    """Parse ``h:m:s`` into whole seconds. Minutes and seconds may exceed 59, and the result wraps at 24 hours."""
    fast_path = (
        _parse_two_digits(cell, 1) * 3600
        + _parse_two_digits(cell, 4) * 60
        + _parse_two_digits(cell, 7)
    )
    return (
        when(cell.rlike(r"\A\d\d:\d\d:\d\d\z"), fast_path).otherwise(
            _parse_general_duration(cell)
        )
        % SECONDS_PER_DAY
    )


def pace_seconds(cell: Column) -> Column:
    """Parse a pace like `time_seconds`, but treat five-character values as ``mm:ss``."""
    fast_path = _parse_two_digits(cell, 1) * 60 + _parse_two_digits(cell, 4)
    with_hours = when(length(cell) == 5, concat(lit("00:"), cell)).otherwise(cell)
    return when(cell.rlike(r"\A\d\d:\d\d\z"), fast_path).otherwise(
        _parse_general_duration(with_hours) % SECONDS_PER_DAY
    )


def speed_value(cell: Column) -> Column:
    """Parse a finite decimal number with an optional plus sign and exponent."""
    speed = cell.try_cast("double")
    is_standard_format = cell.rlike(r"\A\d\d?\.\d\d\z")
    return when(
        is_standard_format
        | (cell.rlike(_UNSIGNED_DECIMAL_PATTERN) & (speed < float("inf"))),
        speed,
    )


def whole_seconds(seconds: Column) -> Column:
    """Round to the nearest integer, returning null on overflow."""
    return rint(seconds).try_cast("int")


def round_to_two_decimals(value: Column) -> Column:
    return rint(value * 100) / 100


def rounded_percent(count: Column, total: Column) -> Column:
    """Return the percentage to two decimals, or 0 if the total is 0. Dividing once keeps rounding ties exact."""
    return coalesce(rint(try_divide(count * 10_000, total)) / 100, lit(0.0))


def pace_per_km(pace_per_mile: Column) -> Column:
    return whole_seconds(pace_per_mile / KM_PER_MILE_FOR_PACE)


def speed_in_kmh(miles_per_hour: Column) -> Column:
    return round_to_two_decimals(miles_per_hour * KM_PER_MILE_FOR_SPEED)


def pace_to_speed(pace: Column) -> Column:
    """Convert a pace in seconds per kilometre to km/h. A pace of 0 yields null."""
    return try_divide(lit(3600.0), pace)


def _parse_two_digits(cell: Column, position: int) -> Column:
    """Parse two digits at a fixed position. This is much cheaper than splitting and works for nearly every cell."""
    return substring(cell, position, 2).cast("int")


def _parse_general_duration(text: Column) -> Column:
    parts = split(substring_index(text, ".", 1), ":").cast("array<int>")
    return when(
        text.rlike(_DURATION_PATTERN), parts[0] * 3600 + parts[1] * 60 + parts[2]
    )


def format_feed_text(cells: Column) -> Column:
    """``time,pace,speed``, or a printed list such as ``['00:20:01', None, None]`` if a cell is empty."""
    quoted = transform(cells, lambda text: concat(lit("'"), text, lit("'")))
    list_literal = concat(lit("["), array_join(quoted, ", ", "None"), lit("]"))
    return when(exists(cells, isnull), list_literal).otherwise(array_join(cells, ","))
