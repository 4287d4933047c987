"""Checks on typed runners: standard categories, missing splits, and times that contradict paces."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    expr,
    inline,
    lit,
    size,
    sort_array,
    when,
)

from splitline.course import (
    AGE_CLASSES,
    FINISH,
    LABEL_COLUMNS,
    SPLIT_COLUMNS,
    SPLITS,
    Split,
)
from splitline.errors import DataQualityError
from splitline.functions import cells
from splitline.functions.conditions import (
    all_of,
    first_matching_label,
    count_nulls_per_row,
)
from splitline.operators import split_arrays
from splitline.operators.hints import with_pushdown_barrier

# Rounding paces to whole seconds causes up to 2.5 s of error over 5 km, and two clocks can differ slightly more.
TOLERANCE_SECONDS = 5


def check_editions(runners: DataFrame) -> DataFrame:
    """Check each edition for missing or extra age classes and for equal non-null counts across label columns."""
    standard_classes = lit(sorted(AGE_CLASSES))
    count_columns = [f"n_{label}" for label in LABEL_COLUMNS]
    edition_stats = runners.groupBy("edition_id").agg(
        sort_array(collect_set("age_cat")).alias("classes"),
        *(
            count(label).alias(name)
            for label, name in zip(LABEL_COLUMNS, count_columns)
        ),
    )
    checks = edition_stats.select(
        "edition_id",
        array_except(standard_classes, "classes").alias("missing_classes"),
        array_except("classes", standard_classes).alias("extra_classes"),
        *count_columns,
    )
    counts_match = all_of(
        col(name) == col(count_columns[0]) for name in count_columns[1:]
    )
    return checks.withColumn("is_valid", ~_has_invalid_age_classes() & counts_match)


def require_standard_classes(checks: DataFrame) -> None:
    """Raise for the first edition in the `check_editions` output whose age classes aren't the standard eight."""
    invalid_edition = (
        checks.filter(_has_invalid_age_classes()).orderBy("edition_id").first()
    )
    if invalid_edition:
        actual_classes = sorted(
            {*AGE_CLASSES, *invalid_edition.extra_classes}
            - set(invalid_edition.missing_classes)
        )
        raise DataQualityError(
            f"edition {invalid_edition.edition_id} has the age classes {actual_classes}, not {list(AGE_CLASSES)}"
        )


def is_missing(split: Split) -> str:
    """Return a SQL predicate that is true when the split's time, pace and speed are all null."""
    return f"coalesce({', '.join(split.columns)}) IS NULL"


def count_missing_splits(runners: DataFrame) -> DataFrame:
    """Count rows with fully or partially missing values per edition and split, aggregating before unpivoting."""
    split_structs = ", ".join(
        f"""struct({split.number} AS split_no,
                   count_if({is_missing(split)}) AS n_missing,
                   count(*) - count({", ".join(split.columns)}) - count_if({is_missing(split)}) AS n_partial)"""
        for split in SPLITS
    )
    edition_counts = runners.groupBy("edition_id").agg(
        expr(f"array({split_structs}) AS splits"),
        expr(f"count_if({' OR '.join(map(is_missing, SPLITS))}) AS n_affected"),
        count("*").alias("n_rows"),
    )
    return edition_counts.select("edition_id", inline("splits"), "n_affected", "n_rows")


def segment_times() -> list[str]:
    """Return SQL expressions for each segment's duration in seconds, null if either boundary time is missing."""
    delta_exprs = (
        f"try_subtract({split.time}, {previous.time}) AS {split.key}_segment"
        for previous, split in pairwise(SPLITS)
    )
    return [f"{SPLITS[0].time} AS {SPLITS[0].key}_segment", *delta_exprs]


def has_invalid_split() -> Column:
    """Return whether any split after the first has a non-increasing time or a pace mismatch. Never null."""
    checks = (_split_check_exprs(*pair) for pair in pairwise(SPLITS))
    return expr(
        " OR ".join(
            f"{check['pace_mismatch']} OR {check['not_increasing']}" for check in checks
        )
    )


def find_invalid_splits(runners: DataFrame) -> DataFrame:
    """Return one row per invalid split, with the elapsed seconds and the seconds expected from its pace."""
    split_structs = ", ".join(
        f"struct({', '.join(f'{sql} AS {name}' for name, sql in _split_check_exprs(*pair).items())})"
        for pair in pairwise(SPLITS)
    )
    return (
        runners.filter(has_invalid_split())
        .selectExpr("row_id", f"inline(array({split_structs}))")
        .filter("pace_mismatch OR not_increasing")
        .withColumns(
            {name: col(name).try_cast("int") for name in ("elapsed", "expected")}
        )
    )


def with_validity(runners: DataFrame) -> DataFrame:
    """Add ``is_valid``, which is false for runners with an invalid split."""
    return runners.withColumn("is_valid", ~has_invalid_split())


def select_valid_runners(flagged: DataFrame) -> DataFrame:
    """Return the valid rows from `with_validity`, without the ``is_valid`` flag."""
    return flagged.filter("is_valid").drop("is_valid")


def select_invalid_runners(flagged: DataFrame) -> DataFrame:
    """Return the invalid rows from `with_validity`, with a quarantine ``reason``."""
    return (
        flagged.filter("NOT is_valid")
        .drop("is_valid")
        .withColumn("reason", lit("invalid_split"))
    )


def count_dropped_by_state(flagged: DataFrame) -> DataFrame:
    """Count dropped and kept rows from `with_validity` per edition and race state, plus nulls in the kept rows."""
    null_count = when(
        col("is_valid"), count_nulls_per_row((*LABEL_COLUMNS, *SPLIT_COLUMNS))
    ).otherwise(0)
    return flagged.groupBy("edition_id", "race_state").agg(
        count("*").alias("n_rows"),
        count_if(~col("is_valid")).alias("n_dropped"),
        count_if("is_valid").alias("n_kept"),
        F.sum(null_count).alias("n_nulls_left"),
    )


def require_no_dropped_runners(
    drop_counts: DataFrame, allow_nulls: bool = False
) -> None:
    """Raise if `count_dropped_by_state` reports dropped runners, or remaining nulls unless ``allow_nulls`` is set."""
    n_dropped, n_nulls = drop_counts.agg(
        F.sum("n_dropped"), F.sum("n_nulls_left")
    ).first()
    if n_dropped:
        raise DataQualityError(f"{n_dropped} runners have invalid splits")
    if n_nulls and not allow_nulls:
        raise DataQualityError(f"{n_nulls} cells are still null")


def find_finish_time_problems(raw: DataFrame) -> DataFrame:
    """Find raw runners whose listed finish and finish split disagree, or whose finish isn't their maximum time."""
    list_finish = col("list_finish")
    split_finish = col("split_finish")
    error_conditions = {
        "list_only": list_finish.isNotNull() & split_finish.isNull(),
        "splits_only": list_finish.isNull() & split_finish.isNotNull(),
        "times_differ": F.abs(list_finish - split_finish) > TOLERANCE_SECONDS,
        "not_greatest": array_max(F.slice("times", 1, FINISH.number - 1))
        >= split_finish,
    }
    finish_times = split_arrays.with_parsed_splits(raw).withColumns(
        {
            "list_finish": cells.time_seconds(col("finish")),
            "split_finish": element_at("times", FINISH.number),
        }
    )
    flagged = with_pushdown_barrier(
        finish_times, "problem", first_matching_label(error_conditions)
    )
    return flagged.filter("problem IS NOT NULL").select(
        "row_id", "edition_id", "problem", list_finish, split_finish
    )


def _has_invalid_age_classes() -> Column:
    return size("missing_classes") + size("extra_classes") > 0


def _split_check_exprs(previous: Split, split: Split) -> dict[str, str]:
    elapsed = f"(double({split.time}) - {previous.time})"
    expected = f"rint({split.pace} * {split.segment_km}D)"
    return {
        "split_no": str(split.number),
        "elapsed": elapsed,
        "expected": expected,
        "pace_mismatch": f"(abs({elapsed} - {expected}) > {TOLERANCE_SECONDS}) IS TRUE",
        "not_increasing": f"({elapsed} <= 0) IS TRUE",
    }
