from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import col, lit

from splitline.llm import jobs
from splitline.llm.binomial import binomial_cdf
from splitline.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    compute_quality_metrics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    generate_text,
    corrupt_text,
    stored,
    table,
    split_words,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def make_symbol_measures(spark, rows):
    """Build the metrics and labels DataFrames from (stratum, symbols per thousand words, quality) tuples."""
    schema = "doc_id long, stratum string, n_symbols long, quality int"
    base_df = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], schema)
    zero_columns = dict.fromkeys(
        ("n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_non_letters"),
        lit(0),
    )
    metrics_df = base_df.withColumns(zero_columns).selectExpr(
        "*", "1000 n_words", "5000 word_chars", "false base_failed"
    )
    return metrics_df.drop("quality"), base_df.select("doc_id", "quality")


def test_counts_match_python_reference(spark, rng):
    fragments = ["a", "b", "é😀", "<#", " ", " ", "\n", "\r", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(250))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        generate_text(rng, 49),
        generate_text(rng, 50),
        generate_text(rng, 100_000),
    ]
    rows = [*enumerate(texts), (None, "x\nx"), (None, "x\nx")]
    actual = (
        compute_quality_metrics(documents(spark, rows)).select(*COUNT_COLUMNS).collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_counts(*row) for row in rows
    )


def test_rejects_bad_and_keeps_good_sample_documents(spark, large_dir):
    result_df = jobs.apply_quality_rules(spark, large_dir)
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc in stored(large_dir, "documents"):
        assert rows_by_id[doc["doc_id"]][:7] == reference_counts(
            doc["doc_id"], doc["text"]
        )
    assert not any(row.kept and row.base_failed for row in rows_by_id.values())
    labelled_rows = [
        (label["quality"], rows_by_id[label["doc_id"]])
        for label in stored(large_dir, "labels")
    ]
    good_kept, bad_kept = (
        [
            row.kept
            for label, row in labelled_rows
            if label == quality and not row.base_failed
        ]
        for quality in (1, 0)
    )
    assert sum(good_kept) >= 0.98 * len(good_kept) and sum(bad_kept) <= 0.1 * len(
        bad_kept
    )


def test_plans_contain_no_python_udfs(spark, capsys):
    metrics_df = compute_quality_metrics(documents(spark, [(1, "a")]))
    cutoffs_df = calibrate_cutoffs(metrics_df, table(spark, "labels", []))
    for df in (cutoffs_df, apply_cutoffs(metrics_df, cutoffs_df)):
        df.explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 2 and not any(
        keyword in plans for keyword in ("Python", "Arrow", "Pandas")
    )


@pytest.mark.parametrize("chance", [Fraction(1, 20), Fraction(7, 10)])
def test_binomial_cdf_matches_exact_values(spark, chance):
    sizes = (0, 1, 20, 21, 90, 2000)
    cases = [
        (k, n)
        for n in sizes
        for k in {0, min(1, n), n // 25, n // 19, 2 * n // 3, 5 * n // 7, n}
    ]
    cdf = binomial_cdf(col("k"), col("n"), float(chance))
    for k, n, actual in (
        spark.createDataFrame(cases, "k long, n long").select("*", cdf).collect()
    ):
        p_numerator, q_numerator = (
            chance.numerator,
            chance.denominator - chance.numerator,
        )
        expected = (
            sum(
                comb(n, i) * p_numerator**i * q_numerator ** (n - i)
                for i in range(k + 1)
            )
            / chance.denominator**n
        )
        assert actual == pytest.approx(expected, rel=1e-9, abs=1e-300)


def test_significance_level_is_split_across_strata(spark):
    # 0.95 ** 59 is just under 0.05, and 0.95 ** 72 is just under 0.025.
    def get_calibrated_strata(**n_good):
        rows = [
            row
            for stratum, n in n_good.items()
            for row in [(stratum, 0, 1)] * n + [(stratum, 900, 0)]
        ]
        return {
            row.stratum
            for row in calibrate_cutoffs(*make_symbol_measures(spark, rows)).collect()
        }

    assert get_calibrated_strata(a=59) == {"a"}
    assert get_calibrated_strata(a=71, b=72) == {"b"}


def test_false_rejection_bound_takes_priority_over_rejecting_bad_documents(spark):
    # The stricter cutoff would reject 300 bad and 9 good documents, but 9 in 200 is not significantly below 5%.
    rows = (
        [(None, 0, 1)] * 191
        + [(None, 200, 1)] * 9
        + [(None, 150, 0)] * 300
        + [(None, 400, 0), ("few", 999, 0)]
    )
    metrics_df, labels_df = make_symbol_measures(
        spark, [*rows, (None, 390, None), (None, 380, None)]
    )
    cutoffs_df = calibrate_cutoffs(metrics_df, labels_df.union(labels_df))
    [cutoff] = cutoffs_df.collect()
    assert (
        cutoff.stratum,
        cutoff.n_good,
        cutoff.n_good_rejected,
        cutoff.n_bad_rejected,
    ) == (None, 200, 0, 1)
    assert cutoff.cutoff == pytest.approx(4 / 2 ** (1 / 16))
    assert sorted(
        row.n_symbols
        for row in apply_cutoffs(metrics_df, cutoffs_df).where("NOT kept").collect()
    ) == [390, 400]


def test_cutoffs_generalize_to_unlabelled_documents(spark, rng):
    texts = [
        (
            corrupt_text(rng, generate_text(rng, 90))
            if n % 5 == 0
            else generate_text(rng, 90)
        )
        for n in range(600)
    ]
    metrics_df = compute_quality_metrics(
        documents(spark, [(n, text, "en") for n, text in enumerate(texts)])
    )
    cutoffs_df = calibrate_cutoffs(
        metrics_df, table(spark, "labels", [(n, int(n % 5 > 0)) for n in range(300)])
    )
    unlabelled = apply_cutoffs(metrics_df, cutoffs_df).where("doc_id >= 300").collect()
    assert (
        all(row.kept for row in unlabelled if row.doc_id % 5)
        and sum(row.kept for row in unlabelled) <= 240 + 3
    )
