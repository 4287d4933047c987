"""Test query plans for scalability: predicate pushdown, no unnecessary shuffles and no repeated parsing."""

import pytest
from pyspark.sql.functions import col, desc

from splitline.operators import cleaning, hints
from splitline.operators.hints import broadcast_if_small
from splitline.operators.ranking import with_running_totals, with_row_numbers
from splitline.plans import datasets, evaluation, publishing, reports
from splitline.plans import cleaning as cleaning_jobs
from splitline.sources.tables import RaceTables


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def is_narrow_native_plan(plan):
    return not any(
        operator in plan
        for operator in (" Exchange", "Python", "Arrow", "NestedLoop", "Cartesian")
    )


def test_cleaning_needs_no_shuffle_and_parses_each_cell_once(spark, tiny_dir, plan_of):
    tables = RaceTables(spark, tiny_dir, races=["corvik"])
    flagged_df = cleaning.standardise_and_flag_runners(
        tables.with_race(tables.read("raw_runners"))
    )
    plan = plan_of(cleaning.select_clean_runners(flagged_df, ["idp"]))
    assert is_narrow_native_plan(plan)
    assert plan.count("transform(array(k_5_time") == 1
    assert "In(edition_id, [20,21,22])" in plan


@pytest.mark.parametrize(
    "job",
    [
        publishing.extend_features,
        evaluation.finish_residuals,
        datasets.stratified_split,
    ],
)
def test_aggregates_are_joined_without_shuffling_rows(spark, tiny_dir, plan_of, job):
    assert is_narrow_native_plan(plan_of(job(spark, tiny_dir)))


def test_bib_head_and_tail_limits_are_applied_before_shuffle(spark, tiny_dir, plan_of):
    assert (
        plan_of(cleaning_jobs.bib_order_head_tail(spark, tiny_dir)).count(
            "row_number(), 5, Partial"
        )
        == 2
    )


def test_broadcast_hint_applies_only_below_byte_threshold(spark, plan_of):
    long_arrays_df = spark.range(3).selectExpr(
        "array_repeat(repeat(id, 1000), 10000) AS classes"
    )
    for small_df in (
        spark.range(1000),
        spark.range(9).filter("id < 0").distinct(),
        spark.range(9).limit(0),
    ):
        assert "broadcast" in plan_of(broadcast_if_small(small_df), "extended")
    for large_df in (spark.range(2_000_000), long_arrays_df):
        assert "broadcast" not in plan_of(broadcast_if_small(large_df), "extended")


def test_standings_do_not_broadcast_without_size_check(
    spark, tiny_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(hints, "MAX_BROADCAST_BYTES", 0)
    assert "Broadcast" not in plan_of(
        reports.runner_standings_by_split(spark, tiny_dir)
    )


def test_running_totals_do_not_broadcast_when_input_size_is_underestimated(
    spark, plan_of
):
    df = spark.range(2).selectExpr("id AS grp", "explode(sequence(1, 5000)) AS n")
    assert "Broadcast" not in plan_of(
        with_running_totals(df, ["grp"], ["n"], so_far=col("n"))
    )


def test_row_numbering_needs_no_extra_shuffle(spark, plan_of):
    numbered_df = with_row_numbers(
        spark.range(3000).selectExpr("id % 3 AS grp", "id"), ["grp"], [desc("id")]
    )
    assert is_narrow_native_plan(plan_of(numbered_df))
    assert sorted(numbered_df.collect()) == sorted(
        (n % 3, n, 1000 - n // 3, 1000) for n in range(3000)
    )
