"""Quality rules whose thresholds are proven on labelled documents, in built-in expressions alone.

Each rule has a nominal limit, and a document's *severity* is the greatest of its measures over their limits.
A stratum's cutoff scales all limits at once. It is chosen by testing, as in Angelopoulos et al., "Learn then
test", 2021: for each candidate, an exact binomial test on the stratum's good documents must refute that it
rejects more than the allowed share. Candidates are tested from lenient to strict until one fails, which
costs nothing for their number, and the strata share the chance of error equally (Bonferroni).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    max_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from splitline.functions.conditions import bind_once
from splitline.llm.binomial import binomial_cdf
from splitline.llm.corpus import WORD_PATTERN, null_to_empty
from splitline.operators.hints import broadcast_if_small
from splitline.sources.scratch import checkpoint

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class RatioRule(NamedTuple):
    """The nominal limit of one count as a share of another."""

    name: str
    count: str
    among: str
    limit: float


RULES = (
    RatioRule("symbols", "n_symbols", "n_words", 0.1),
    RatioRule("repeated_lines", "n_dup_lines", "n_lines", 0.5),
    RatioRule("repeated_words", "n_repeat_words", "n_words", 0.5),
    RatioRule("capitals", "n_capitals", "word_chars", 0.12),
    RatioRule("non_letters", "n_non_letters", "word_chars", 0.25),
)

# The candidate cutoffs are 2 ** (level / _LEVELS_PER_DOUBLING), from a quarter to 32.
_LEVELS_PER_DOUBLING = 16
_STRICTEST = -2 * _LEVELS_PER_DOUBLING
_MOST_LENIENT = 5 * _LEVELS_PER_DOUBLING
_WINDOW_WORDS = 3


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """For every row: doc_id, stratum, the counts that the rules read, and ``base_failed``.

    A null text counts as empty. The base rules, which no cutoff relaxes, fail a text that has under
    `MIN_WORDS` words or over `MAX_REPEATED_PERCENT` of them in three-word windows that it holds twice.
    Texts of any length are measured whole, further columns are ignored, and an empty table gives no rows.
    """
    text = null_to_empty("text")

    def characters(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{pattern}+", ""))

    parts = docs.select(
        "doc_id",
        col(stratum).alias("stratum"),
        characters("[#*$%&|<>]").alias("n_symbols"),
        characters(r"\p{Lu}").alias("n_capitals"),
        characters(r"[^\p{L}\p{M}\x20\x09-\x0D]").alias("n_non_letters"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": bind_once(col("words"), _count_words_in_repeated_windows),
        "n_lines": size("lines"),
        "n_capitals": col("n_capitals"),
        "n_non_letters": col("n_non_letters"),
    }
    counted = parts.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    fails = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return counted.withColumn("base_failed", expr(fails))


def calibrate_cutoffs(
    measured: DataFrame, labels: DataFrame, risk: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """stratum, cutoff and its evidence: n_good, n_good_rejected, n_bad_rejected and p_value.

    With probability ``confidence``, no stratum's cutoff rejects more than the share ``risk`` of its good
    documents that pass the base rules, provided that those labelled (doc_id, quality) are a random sample.
    Of the proven cutoffs, the most lenient of those with the fewest errors on the labels is taken. A stratum
    with too few labels to prove any has no row. A document counts once, as bad if its labels disagree, and
    null labels are ignored.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    verdicts = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    passed = (
        measured.filter("NOT base_failed")
        .groupBy("doc_id", "stratum")
        .agg(F.max(_cutoff_level()).alias("level"))
    )
    per_level = checkpoint(
        passed.join(verdicts, "doc_id")
        .groupBy("stratum", "level")
        .agg(
            count_if(col("quality") == 1).alias("good"),
            count_if(col("quality") == 0).alias("bad"),
        )
    )
    strata = per_level.select("stratum").distinct()
    error_per_stratum = (1 - confidence) / max(strata.count(), 1)

    levels = explode(sequence(lit(_STRICTEST), lit(_MOST_LENIENT))).alias("level")
    grid = per_level.unionByName(
        strata.select("stratum", levels, lit(0).alias("good"), lit(0).alias("bad"))
    )
    from_lenient = Window.partitionBy("stratum").orderBy(desc("level"))
    tested = (
        grid.groupBy("stratum", "level")
        .agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
        .withColumn("n_good", F.sum("good").over(Window.partitionBy("stratum")))
        .withColumns(
            {
                f"n_{kind}_rejected": F.sum(kind).over(from_lenient) - col(kind)
                for kind in ("good", "bad")
            }
        )
        .filter(col("level") <= _MOST_LENIENT)
        .withColumn(
            "p_value", binomial_cdf(col("n_good_rejected"), col("n_good"), risk)
        )
        .withColumn(
            "is_proven", F.max("p_value").over(from_lenient) <= error_per_stratum
        )
    )
    cutoff = F.pow(2.0, col("level") / _LEVELS_PER_DOUBLING).alias("cutoff")
    evidence = struct(
        cutoff, "level", "n_good", "n_good_rejected", "n_bad_rejected", "p_value"
    )
    best = max_by(
        evidence, struct(col("n_bad_rejected") - col("n_good_rejected"), "level")
    )
    return (
        tested.filter("is_proven")
        .groupBy("stratum")
        .agg(best.alias("best"))
        .select("stratum", "best.*")
    )


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Adds severity, worst_rule, cutoff and ``kept``. Without a cutoff, only the base rules reject.

    A null stratum is one like any other.
    """
    proven = broadcast_if_small(
        cutoffs.select(col("stratum").alias("proven_for"), "level", "cutoff")
    )
    matched = measured.join(
        proven, col("stratum").eqNullSafe(col("proven_for")), "left"
    )
    kept = ~col("base_failed") & coalesce(_cutoff_level() <= col("level"), lit(True))
    verdict = {
        "severity": _max_severity()["severity"],
        "worst_rule": _max_severity()["rule"],
        "kept": kept,
    }
    return matched.withColumns(verdict).drop("proven_for", "level")


def _max_severity() -> Column:
    def severity(rule: RatioRule) -> Column:
        share = col(rule.count) / greatest(rule.among, lit(1))
        return struct(
            (share / rule.limit).alias("severity"), lit(rule.name).alias("rule")
        )

    return greatest(*map(severity, RULES))


def _cutoff_level() -> Column:
    """The level of the strictest cutoff that keeps a document; above all levels if none does."""
    exact = ceil(_LEVELS_PER_DOUBLING * log2(_max_severity()["severity"]))
    return least(greatest(exact, lit(_STRICTEST)), lit(_MOST_LENIENT + 1)).cast("int")


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Sorts a text's windows by a 64-bit hash, within its row, so that equal ones become neighbours."""

    def repeated_places(windows: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["hash"].isin(
                get(windows, at - 1)["hash"], get(windows, at + 1)["hash"]
            )

        return sort_array(F.filter(windows, has_twin)["place"])

    def words_covered(places: Column) -> Column:
        until_next = transform(
            places,
            lambda place, at: least(get(places, at + 1) - place, lit(_WINDOW_WORDS)),
        )
        return aggregate(until_next, lit(0), lambda total, count: total + count)

    def window_at(place: Column) -> Column:
        hashed = xxhash64(*(words[place + shift] for shift in range(_WINDOW_WORDS)))
        return struct(hashed.alias("hash"), place.alias("place"))

    windows = sort_array(
        transform(sequence(lit(0), size(words) - _WINDOW_WORDS), window_at)
    )
    return when(
        size(words) > _WINDOW_WORDS,
        bind_once(bind_once(windows, repeated_places), words_covered),
    ).otherwise(0)
