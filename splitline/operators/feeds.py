"""Join the result feed with the split feed."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    struct,
    transform,
    translate,
    unix_micros,
    when,
)

from splitline.course import IMPUTERS, SPLIT_KEYS, SPLITS
from splitline.functions.sql_text import sql_array
from splitline.operators.ranking import get_latest_per_key, with_row_numbers
from splitline.sources.fingerprints import row_hash
from splitline.sources.schemas import RESULT_FIELDS, RUNNER_KEY, SPLIT_FIELDS

MAX_SCRAPE_GAP_HOURS = 7 * 24

# Translation table for stringified lists: replaces "None" with a hyphen and strips the brackets.
_LIST_CHARACTERS = "o[]Nne"
_THEIR_REPLACEMENTS = "-"
_ROW_NUMBER_BITS = 40


def latest_scrapes(feed: DataFrame, **totals: Column) -> DataFrame:
    """Deduplicate a feed to the latest row per runner, breaking ties by the earliest batch."""
    return get_latest_per_key(feed, RUNNER_KEY, _recency_columns(), **totals)


def join_feeds(results: DataFrame, splits: DataFrame, *extra_cols: str) -> DataFrame:
    """Inner-join the feeds on the runner key, returning one row per matching pair with any ``extra_cols``."""
    joined_df = results.join(
        splits.withColumnRenamed("age_cat", "detail_age_cat"), list(RUNNER_KEY)
    )
    return joined_df.selectExpr(
        *RUNNER_KEY,
        "run_no",
        "coalesce(age_cat, detail_age_cat) AS age_cat",
        *("gender", "half", "finish", "race_state", "last_split", "yob"),
        *SPLIT_KEYS,
        *extra_cols,
    )


def compute_latest_hashes(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Return ``result_hash`` and ``split_hash`` of each runner's `latest_scrapes` rows; null if a feed has no row.

    The hashes exclude the scrape timestamp and batch number, and are shuffled in place of the full rows.
    """

    def hash_feed(feed: DataFrame, name: str, fields: Sequence[str]) -> DataFrame:
        return feed.select(
            *RUNNER_KEY,
            struct(*_recency_columns(), row_hash(fields).alias("hash")).alias(name),
        )

    combined_df = hash_feed(results, "result", RESULT_FIELDS).unionByName(
        hash_feed(splits, "split", SPLIT_FIELDS), True
    )
    latest_hashes = (
        F.max(name)["hash"].alias(f"{name}_hash") for name in ("result", "split")
    )
    # Spark uses a sort-based aggregate here, which is fastest with the high-cardinality key first.
    return (
        combined_df.groupBy(*reversed(RUNNER_KEY))
        .agg(*latest_hashes)
        .select(*RUNNER_KEY, "result_hash", "split_hash")
    )


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``n_changed`` per edition: runners added, removed or updated between `compute_latest_hashes` snapshots."""

    def hash_changed(name: str) -> Column:
        """Check whether a hash differs between snapshots. Aggregating numbers instead of a struct avoids a sort."""
        return (count(name) > 0) & (
            (count(name) < count("*")) | (F.min(name) != F.max(name))
        )

    combined_df = before.selectExpr(*after.columns).union(after)
    has_changed = (
        (count("*") == 1) | hash_changed("result_hash") | hash_changed("split_hash")
    )
    runners = combined_df.groupBy(*RUNNER_KEY).agg(has_changed.alias("differs"))
    return runners.groupBy("edition_id").agg(count_if("differs").alias("n_changed"))


def allocate_row_id_offsets(edition_ids: Iterable[int]) -> dict[int, int]:
    """Return the offset of each edition's row ID range, derived from its ID with linear probing on collisions."""
    n_ranges = 1 << (63 - _ROW_NUMBER_BITS)
    edition_by_slot = {}
    for edition_id in sorted(
        edition_ids, key=lambda edition_id: (abs(edition_id), edition_id)
    ):
        slot = edition_id % n_ranges
        while slot in edition_by_slot:
            slot = (slot + 1) % n_ranges
        edition_by_slot[slot] = edition_id
    return {
        edition_id: slot << _ROW_NUMBER_BITS
        for slot, edition_id in edition_by_slot.items()
    }


def with_row_ids(runners: DataFrame, edition_ids: Iterable[int]) -> DataFrame:
    """Add a ``row_id`` that is ordered by ``idp`` and independent of other editions' runners.

    ``edition_ids`` must list every edition the study may contain. Duplicate rows for a runner are ordered by
    row hash. IDs are spaced so that a runner can have a distinct ID for each imputer.
    """
    offsets = ", ".join(
        f"{edition_id}L, {offset}L"
        for edition_id, offset in allocate_row_id_offsets(edition_ids).items()
    )
    ranked_df = with_row_numbers(
        runners.withColumn("_hash", row_hash(runners.columns)),
        ["edition_id"],
        ["idp", "_hash"],
    )
    row_id = f"CAST(map({offsets}) AS map<long, long>)[edition_id] + place * {len(IMPUTERS)} AS row_id"
    return ranked_df.selectExpr(row_id, *runners.columns)


def expand_splits(rows: DataFrame) -> DataFrame:
    """Replace each split's stringified list with time, pace and speed columns. Missing splits yield nulls."""
    raw_splits = sql_array(
        key if key in rows.columns else "string(NULL)" for key in SPLIT_KEYS
    )
    split_exprs = [
        f"get(pieces[{split.number - 1}], {index}) AS {name}"
        for split in SPLITS
        for index, name in enumerate(split.columns)
    ]
    other_cols = [name for name in rows.columns if name not in SPLIT_KEYS]
    insert_at = next(
        (index for index, name in enumerate(rows.columns) if name in SPLIT_KEYS),
        len(other_cols),
    )
    return rows.withColumn(
        "pieces", transform(raw_splits, _split_list_text)
    ).selectExpr(*other_cols[:insert_at], *split_exprs, *other_cols[insert_at:])


def assemble_runners(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Build the full raw runner table. Splits are expanded after the join to keep the shuffled rows narrow."""
    return expand_splits(join_feeds(results, splits))


def assemble_runners_within_interval(
    results: DataFrame, splits: DataFrame
) -> DataFrame:
    """Like `assemble_runners`, but only match rows scraped within a week of each other and include both timestamps."""
    results = results.withColumnRenamed("scraped_at", "result_at")
    splits = splits.withColumnRenamed("scraped_at", "split_at")
    gap_micros = F.abs(unix_micros("result_at") - unix_micros("split_at"))
    joined_df = join_feeds(results, splits, "result_at", "split_at")
    return expand_splits(
        joined_df.filter(gap_micros <= MAX_SCRAPE_GAP_HOURS * 3600 * 10**6)
    )


def find_unmatched_runners(hashes: DataFrame) -> DataFrame:
    """Return runners from `compute_latest_hashes` that the join would drop, with the missing feed as ``reason``."""
    unmatched_df = hashes.filter("result_hash IS NULL OR split_hash IS NULL")
    return unmatched_df.selectExpr(
        *RUNNER_KEY,
        "IF(result_hash IS NULL, 'no_result_row', 'no_split_row') AS reason",
    )


def audit_join(results: DataFrame, splits: DataFrame) -> DataFrame:
    """Report unmatched keys and join fan-out per edition from row counts, without running the join."""
    runner_counts = _count_rows_per_runner(results, splits)
    n_pairs = col("results") * col("splits")
    return runner_counts.groupBy("edition_id").agg(
        F.sum("results").alias("n_result_rows"),
        F.sum("splits").alias("n_split_rows"),
        count_if(n_pairs > 0).alias("n_matched"),
        count_if(col("splits") == 0).alias("n_result_only"),
        count_if(col("results") == 0).alias("n_split_only"),
        count_if(n_pairs > 1).alias("n_repeated"),
        F.sum(n_pairs).alias("n_joined_rows"),
    )


def _recency_columns() -> list[Column]:
    return [col("scraped_at"), -col("batch_no").cast("long")]


def _count_rows_per_runner(results: DataFrame, splits: DataFrame) -> DataFrame:
    combined_df = results.selectExpr(*RUNNER_KEY, "true AS is_result").union(
        splits.selectExpr(*RUNNER_KEY, "false")
    )
    return combined_df.groupBy(*RUNNER_KEY).agg(
        expr("count_if(is_result) AS results"),
        expr("count_if(NOT is_result) AS splits"),
    )


def _split_list_text(text: Column) -> Column:
    """Parse a stringified list into an array. ``translate`` is slow and rarely needed, so skip it for clean strings."""
    is_clean = text.rlike(rf"\A[^{re.escape(_LIST_CHARACTERS)}]*\z")
    return F.split(
        when(is_clean, text).otherwise(
            translate(text, _LIST_CHARACTERS, _THEIR_REPLACEMENTS)
        ),
        ",",
    )
