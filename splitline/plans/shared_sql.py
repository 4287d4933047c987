"""Pieces that several of the DuckDB statements use.

The statements spell out their rules and share no logic with the jobs, so that each checks the other.
"""

from collections.abc import Iterable, Sequence

from splitline.course import SPLIT_COLUMNS, SPLITS, Split

SPLIT_COLUMN_LIST = ", ".join(SPLIT_COLUMNS)
COURSE_SPLITS = f"""(VALUES {", ".join(f"({split.number}, '{split.label}')" for split in SPLITS)}) course(split_no, label)"""


def per_split(
    template: str, separator: str = ", ", splits: Iterable[Split] = SPLITS
) -> str:
    """Repeat a template with each split's ``key``, ``no``, ``label``, ``km`` and the time ``before`` it."""
    return separator.join(
        template.format(
            key=split.key,
            no=split.number,
            label=split.label,
            km=f"{split.segment_km}::DOUBLE",
            before=SPLITS[split.number - 2].time if split.number > 1 else "0",
        )
        for split in splits
    )


def per_column(
    template: str, columns: Sequence[str] = SPLIT_COLUMNS, separator: str = ", "
) -> str:
    return separator.join(template.format(name=name) for name in columns)


def unpivot_by_split(table: str) -> str:
    """A table's rows once per split, with ``split_no``, ``time``, ``pace``, ``speed``, ``time_before`` and ``km``."""
    select = "SELECT *, {no} AS split_no, {key}_time AS time, {key}_pace AS pace, {key}_speed AS speed,"
    return f"({per_split(select + ' {before} AS time_before, {km} AS km FROM ' + table, ' UNION ALL ')})"


def unpivot_by_column(table: str) -> str:
    """A table's rows once per split column, with ``column_name`` and ``value``."""
    select = "SELECT *, '{name}' AS column_name, {name}::DOUBLE AS value FROM " + table
    return f"({per_column(select, separator=' UNION ALL ')})"


def round_half_even(value: str, decimals: int = 0) -> str:
    return f"(round_even(({value})::DOUBLE * {10**decimals}, 0) / {10**decimals})"


def percent(part: str, whole: str) -> str:
    return (
        f"coalesce(round_even(10000::DOUBLE * {part} / nullif({whole}, 0), 0) / 100, 0)"
    )


def runner_type(finish: str) -> str:
    return f"""CASE WHEN {finish} <= 8940 THEN 'elite' WHEN {finish} <= 10740 THEN 'sub-elite'
        WHEN {finish} <= 15240 THEN 'recreational-fast' WHEN {finish} <= 19740 THEN 'recreational-slow'
        ELSE 'occasional' END"""


def robust_scale(window: str, counted: str = "true") -> str:
    """A `per_column` template that scales by the median and interquartile range of the ``counted`` rows."""
    low, median, high = (
        f"quantile_cont({{name}}::DOUBLE, {share}) FILTER ({counted}) OVER ({window})"
        for share in (0.25, 0.5, 0.75)
    )
    return f"({{name}} - {median}) / coalesce(nullif({high} - {low}, 0), 1) AS {{name}}"


def histograms(values: str, keys: str, bins: int) -> str:
    return f"""
    WITH cells AS (SELECT {keys}, value FROM {values} WHERE value IS NOT NULL),
    ranges AS (
        SELECT {keys}, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
               max(value) + if(min(value) = max(value), 0.5, 0) AS hi
        FROM cells GROUP BY ALL),
    counts AS (
        SELECT {keys}, least(floor({bins} * (value - lo) / (hi - lo)), {bins - 1})::INT AS bin_no, count(*) AS n
        FROM cells JOIN ranges USING ({keys}) GROUP BY ALL),
    grid AS (SELECT *, unnest(range({bins}))::INT AS bin_no FROM ranges)
    SELECT {keys}, bin_no, lo + bin_no * (hi - lo) / {bins} AS bin_start,
           lo + (bin_no + 1) * (hi - lo) / {bins} AS bin_end, coalesce(n, 0) AS n_values
    FROM grid LEFT JOIN counts USING ({keys}, bin_no)"""
