"""Tests for cleaning rules and data quality checks using handcrafted runner records."""

import pytest

from splitline.course import AGE_CLASSES, SPLIT_BY_KEY, TIME_COLUMNS
from splitline.errors import DataQualityError
from splitline.plans import cleaning
from tests.support.builders import (
    ALDMERE,
    BRUNHAVEN,
    CORVIK,
    DUNMARSH,
    ESKERLYN,
    FENWARRA,
    make_raw_runner,
    make_typed_runner,
)

TIME_ONLY = {"splits_run": 5, "k_10_pace": "-", "k_10_speed": "-"}
NO_20K = dict.fromkeys(SPLIT_BY_KEY["k_20"].columns)

REJECTED_CASES = [
    (ALDMERE, {"race_state": "Not Started", "splits_run": 0}, "not_started"),
    (DUNMARSH, {"race_state": "Not Started", "splits_run": 0}, "no_splits"),
    (ALDMERE, {"age_cat": None, "gender": None}, "no_age"),
    (CORVIK, {"yob": "1990"}, "no_age"),
    (BRUNHAVEN, {"gender": None}, "no_gender"),
    (ALDMERE, {"last_split": None}, "incomplete_finisher"),
    (ESKERLYN, NO_20K, "incomplete_finisher"),
    (ESKERLYN, TIME_ONLY | {"age_cat": "W-15"}, "time_only"),
    (FENWARRA, TIME_ONLY | {"age_cat": "Elites"}, "bad_age"),
    (FENWARRA, {"race_state": "Other"}, "bad_state"),
    (CORVIK, {"yob": "04", "k_5_speed": "30.00"}, "minor"),
    (ALDMERE, {"k_5_speed": "24.01"}, "overspeed"),
    (DUNMARSH, {"k_5_speed": "14.92"}, "overspeed"),
    (99, {}, "unknown_race"),
]
ACCEPTED_CASES = [
    (
        ALDMERE,
        {"k_5_speed": "24.00", "age_cat": "85+", "race_state": None},
        {"age_cat": "70+", "race_state": None},
    ),
    (
        BRUNHAVEN,
        {"k_30_time": "09:00:00"},
        {"race_state": "Started", "last_split": "30K"},
    ),
    (
        BRUNHAVEN,
        dict.fromkeys(TIME_COLUMNS, "-"),
        {"race_state": "Started", "last_split": None},
    ),
    (CORVIK, {"yob": "03", "age_cat": None}, {"age_cat": "18-39"}),
    (DUNMARSH, {"race_state": "Did not finish"}, {"race_state": "Started"}),
    (DUNMARSH, {"last_split": "21 Miles"}, {"last_split": "30K"}),
    (
        DUNMARSH,
        {"race_state": "fINISHED"},
        {"race_state": "Finished", "k_5_pace": 298, "k_5_speed": 12.07},
    ),
    (
        ESKERLYN,
        {"age_cat": "25-29", "splits_run": 5},
        {"age_cat": "18-39", "last_split": "HALF"},
    ),
    (
        FENWARRA,
        NO_20K | {"race_state": "DQ - Over 6h"},
        {"race_state": "Finished", "k_20_time": None},
    ),
]


def test_rows_are_accepted_or_quarantined_with_first_failed_rule(
    spark, make_tables, out
):
    cases = list(enumerate([*REJECTED_CASES, *ACCEPTED_CASES]))
    raw_rows = [
        make_raw_runner(row_id, edition_id, **overrides)
        for row_id, (edition_id, overrides, _) in cases
    ]
    clean_df = cleaning.clean_all_races(spark, make_tables(raw_runners=raw_rows), out)
    clean_by_id = {row.row_id: row.asDict() for row in clean_df.collect()}
    quarantined_rows = spark.read.parquet(f"{out}/quarantine/clean").collect()

    assert {row.row_id: row.reason for row in quarantined_rows} == dict(
        enumerate(reason for *_, reason in REJECTED_CASES)
    )
    assert all(
        row.k_5_speed == raw_rows[row.row_id]["k_5_speed"] for row in quarantined_rows
    )
    assert len(clean_by_id) == len(ACCEPTED_CASES)
    for row_id, (_, _, expected) in cases[len(REJECTED_CASES) :]:
        assert expected.items() <= clean_by_id[row_id].items()


def test_rerun_overwrites_only_selected_editions(spark, make_tables, out):
    first_batch = [
        make_raw_runner(1, ALDMERE),
        make_raw_runner(2, CORVIK),
        make_raw_runner(3, ESKERLYN),
        make_raw_runner(4, CORVIK, yob=None),
    ]
    second_batch = [
        make_raw_runner(11, ALDMERE),
        make_raw_runner(12, CORVIK),
        make_raw_runner(13, ESKERLYN, gender=None),
    ]
    cleaning.clean_all_races(spark, make_tables(raw_runners=first_batch), out)
    cleaning.clean_all_races(
        spark,
        make_tables(raw_runners=second_batch),
        out,
        races=["corvik", "eskerlyn"],
        years=[2021],
    )
    assert sorted(
        row.row_id for row in spark.read.parquet(f"{out}/clean").collect()
    ) == [1, 12]
    assert [
        row.row_id for row in spark.read.parquet(f"{out}/quarantine/clean").collect()
    ] == [13]


def test_bibs_sort_numerically_only_when_all_in_edition_are_numeric(spark, make_tables):
    bibs = {ALDMERE: ["10", None, "9", "009"], CORVIK: ["10", "9", "F1"]}
    rows = [(edition_id, bib) for edition_id, values in bibs.items() for bib in values]
    raw_rows = [
        make_raw_runner(row_id, edition_id, run_no=bib)
        for row_id, (edition_id, bib) in enumerate(rows)
    ]
    sorted_df = cleaning.bib_order_head_tail(
        spark, make_tables(raw_runners=raw_rows)
    ).orderBy("edition_id", "place")
    assert [row.run_no for row in sorted_df.collect()] == [
        "9",
        "009",
        "10",
        None,
        "10",
        "9",
        "F1",
    ]


def test_strict_validation_error_lists_observed_age_classes(spark, make_tables):
    runners = [
        make_typed_runner(row_id, age_cat=name)
        for row_id, name in enumerate(AGE_CLASSES)
    ]
    assert (
        cleaning.validate_clean_editions(
            spark, make_tables(typed_runners=runners), strict=True
        )
        .first()
        .is_valid
    )
    with pytest.raises(DataQualityError, match=r"\['18-39', 'JB'\]"):
        invalid_runners = [runners[0], make_typed_runner(9, age_cat="JB")]
        cleaning.validate_clean_editions(
            spark, make_tables(typed_runners=invalid_runners), strict=True
        )


def test_split_mismatch_over_five_seconds_is_quarantined_or_raises_in_strict_mode(
    spark, make_tables, out
):
    runners = [
        make_typed_runner(row_id, k_10_time=3000 + offset)
        for row_id, offset in ((1, -5), (2, 6), (3, 5))
    ]
    data_dir = make_tables(
        typed_runners=[*runners, make_typed_runner(4, k_5_pace=1, k_10_time=None)]
    )
    with pytest.raises(DataQualityError, match="1 runners"):
        cleaning.drop_invalid_splits(spark, data_dir, out, strict=True)
    cleaning.drop_invalid_splits(spark, data_dir, out)
    assert sorted(
        row.row_id for row in spark.read.parquet(f"{out}/valid_runners").collect()
    ) == [1, 3, 4]
    assert [
        row.row_id
        for row in spark.read.parquet(f"{out}/quarantine/invalid_splits").collect()
    ] == [2]


def test_rerun_with_new_max_speed_overwrites_funnel_only_for_selected_editions(
    spark, make_tables, out
):
    data_dir = make_tables(
        raw_runners=[make_raw_runner(1, ALDMERE), make_raw_runner(2, CORVIK)]
    )
    cleaning.clean_all_races(spark, data_dir, out)
    cleaning.clean_all_races(spark, data_dir, out, races=["corvik"], max_speed=11)
    funnel_df = spark.read.json(f"{out}/reports/cleaning_funnel").select(
        "edition_id", "outcome"
    )
    assert sorted(funnel_df.collect()) == [(ALDMERE, "kept"), (CORVIK, "overspeed")]
