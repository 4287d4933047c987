"""Test jobs on small synthetic inputs against hand-calculated expected values."""

import pytest

from splitline.course import WEATHER_COLUMNS
from splitline.plans import (
    cleaning,
    end_to_end,
    evaluation,
    feeds,
    imputation,
    publishing,
    reports,
)
from tests.support.builders import (
    ALDMERE,
    BRUNHAVEN,
    CORVIK,
    DUNMARSH,
    FENWARRA,
    make_edition,
    make_feed_row,
    make_raw_runner,
    make_typed_runner,
)


def assert_rows(df, expected):
    """Assert that the rows, sorted by all columns from left to right, approximately equal `expected`."""
    rows = [tuple(row) for row in df.orderBy(*df.columns).collect()]
    assert rows == [pytest.approx(row) for row in expected]


def make_numbered_rows(cols, rows):
    return [
        {"row_id": n, "edition_id": ALDMERE, "fold": "test"} | dict(zip(cols, row))
        for n, row in enumerate(rows)
    ]


def test_20k_split_is_derived_from_halfway_split(spark, make_tables):
    def make_runner(row_id, time_15k, half_time, half_pace):
        return make_typed_runner(
            row_id,
            edition_id=FENWARRA,
            k_15_time=time_15k,
            k_half_time=half_time,
            k_half_pace=half_pace,
        )

    runners = [
        make_runner(1, 4500, 6400, 310),  # 6400 - 340.225 = 6059.775
        make_runner(2, 4500, 6222, 200),  # 6002.5 rounds to even
        make_runner(3, 4500, 4939, 400),
        make_runner(4, 5000, 4939, 400),
        make_runner(5, 4500, 6400, None),
        make_runner(6, None, 6400, 310),
        make_typed_runner(7),
    ]
    assert_rows(
        imputation.derive_missing_20k(spark, make_tables(typed_runners=runners)),
        [
            (1, True, 6060, 312, 11.54),
            (2, True, 6002, 300, 12.0),
            (3, True, 4500, 0, None),
            (4, True, 4500, -100, -36.0),
            (5, True, None, None, None),
            (6, False, 6000, 300, 12.0),
        ],
    )


def test_late_paces_are_recomputed_from_split_times(spark, make_tables):
    times = {
        "k_30_time": 9000,
        "k_35_time": 10_603,
        "k_40_time": 12_403,
        "k_finish_time": 13_281,
    }
    runners = [
        make_typed_runner(1, edition_id=DUNMARSH, **times),
        make_typed_runner(2, edition_id=22, **times),
        make_typed_runner(
            3, edition_id=22, **times | {"k_35_time": 9000, "k_40_time": None}
        ),
    ]
    editions = [make_edition(DUNMARSH, "dunmarsh"), make_edition(22, "dunmarsh", 2022)]
    data_dir = make_tables(editions=editions, typed_runners=runners)
    assert_rows(
        imputation.recompute_late_paces(spark, data_dir),
        [
            (1, 321, 11.21, 300, 12.0, 400, 9.0),
            (2, 321, 11.21, 360, 10.0, 400, 9.0),
            (3, 0, *[None] * 5),
        ],
    )


def test_dnf_pct_counts_unknown_last_splits_only_in_denominator(spark, make_tables):
    # 1/32 is 3.125% and 3/32 is 9.375%, so half-even rounding takes them in opposite directions.
    last_splits = ["5K", "HALF", "Half", "half", "5K ", None, *["Finish"] * 26]
    runners = [
        make_typed_runner(n, race_state="Started", last_split=split)
        for n, split in enumerate(last_splits)
    ]
    runners += [
        make_typed_runner(40, race_state="started", last_split="5K"),
        make_typed_runner(41, edition_id=CORVIK),
    ]
    dnf_pcts = reports.dnf_pct_by_split(spark, make_tables(typed_runners=runners))
    assert dnf_pcts.count() == 18
    assert_rows(
        dnf_pcts.filter("n_dropouts > 0 OR dnf_pct > 0"),
        [(ALDMERE, 1, 1, 3.12), (ALDMERE, 5, 3, 9.38)],
    )


def test_dropout_rates_and_hazards(spark, make_tables):
    runners = [
        make_typed_runner(1, k_10_pace=315),
        make_typed_runner(2, splits_run=2, k_10_pace=316, gender="M"),
        make_typed_runner(3, splits_run=3, k_10_pace=360, k_15_pace=361),
        make_typed_runner(4, splits_run=2, race_state="Other"),
    ]
    data_dir = make_tables(typed_runners=runners)
    by_gender = reports.dropout_prevalence(spark, data_dir).filter(
        "coalesce(race, string(race_year), age_cat) IS NULL"
    )
    assert_rows(
        by_gender.drop("race", "race_year", "age_cat"),
        [(None, 3, 2, 200 / 3), ("M", 1, 1, 100), ("W", 2, 1, 50)],
    )
    assert_rows(
        reports.dropout_hazard_by_split(spark, data_dir).filter("split_no <= 3"),
        [
            (2, "fading", 2, 1, 0.5),
            (2, "steady", 1, 0, 0),
            (3, "steady", 1, 0, 0),
            (3, "struggling", 1, 1, 1),
        ],
    )


def test_weather_effects_across_three_editions(spark, make_tables):
    # Weather values of 11, 12 and 13 correspond to dropout rates of 0%, 50% and 25%.
    splits_by_edition = {ALDMERE: [10], BRUNHAVEN: [10, 3], CORVIK: [10, 10, 10, 3]}
    runners = [
        make_typed_runner(
            10 * key + n,
            splits_run=n_splits,
            edition_id=key,
            k_finish_time=10_000 + 60 * key,
        )
        for key, split_counts in splits_by_edition.items()
        for n, n_splits in enumerate(split_counts)
    ]
    effects = reports.weather_effects(spark, make_tables(typed_runners=runners))
    outcomes = [("dropout_pct", 3, 0.5, 12.5), ("median_finish", 3, 1, 60)]
    assert_rows(
        effects,
        [(name, *outcome) for name in sorted(WEATHER_COLUMNS) for outcome in outcomes],
    )


def test_classification_metrics_handle_tied_scores_and_no_positives(spark, make_tables):
    rows = [
        ("a", 1, 0.9),
        ("a", 1, 0.5),
        ("a", 0, 0.5),
        ("a", 0, 0.1),
        ("a", None, 0.7),
        ("b", 0, 0.3),
        ("b", 0, 0.6),
    ]
    data_dir = make_tables(
        dropout_scores=make_numbered_rows(("model_name", "label", "score"), rows)
    )
    assert_rows(
        evaluation.precision_recall_curve(spark, data_dir).drop("fold"),
        [
            *(
                ("a", 1, 0.1, 0.5, 1),
                ("a", 2, 0.5, 2 / 3, 1),
                ("a", 3, 0.9, 1, 0.5),
                ("a", 4, None, 1, 0),
            ),
            *(("b", 1, 0.3, 0, 1), ("b", 2, 0.6, 0, 1), ("b", 3, None, 1, 0)),
        ],
    )
    assert_rows(
        evaluation.dropout_model_ranking(spark, data_dir).drop("fold"),
        [("a", 4, 2, 5 / 6, 3.5 / 4, 0.8, 0.5), ("b", 2, 0, None, None, None, None)],
    )
    assert_rows(
        evaluation.confusion_matrix(spark, data_dir)
        .filter("model_name = 'a'")
        .drop("model_name", "fold"),
        [(0, 0, 2, 50), (0, 1, 0, 0), (1, 0, 1, 25), (1, 1, 1, 25)],
    )


def test_regression_metrics_for_three_predictions(spark, make_tables):
    rows = [
        ("m", 8940.5, 8940.5 - 300),
        ("m", 12_000.5, 12_400.5),
        ("m", 15_060.5, 15_060.5),
        ("m", 9000.0, None),
    ]
    data_dir = make_tables(
        finish_scores=make_numbered_rows(("model_name", "y_true", "y_pred"), rows)
    )

    def run_job(job):
        return job(spark, data_dir).drop("model_name", "fold")

    assert_rows(
        run_job(evaluation.finish_model_errors),
        [
            ("all", 3, -100 / 3, 700 / 3, 500 / 3**0.5, 1 - 250_000 / (2 * 3060**2)),
            ("elite", 1, 300, 300, 300, None),
            ("recreational-fast", 2, -200, 200, 80_000**0.5, 1 - 80_000 / 1530**2),
        ],
    )
    residuals = [(0, 8640.5, 300), (1, 12_400.5, -400), (2, 15_060.5, 0)]
    assert_rows(
        run_job(evaluation.finish_residuals),
        [(*row, 8640.5, 15_060.5) for row in residuals],
    )
    assert_rows(
        run_job(evaluation.finish_scatter_sample),
        [(n, *rows[n][1:], 8940.5, 15_060.5) for n in range(3)],
    )
    assert_rows(
        run_job(evaluation.finish_prediction_histograms)
        .filter("n_values > 0 AND series = 'actual'")
        .drop("series"),
        [
            (0, 8940.5, 9552.5, 1),
            (5, 12_000.5, 12_612.5, 1),
            (9, 14_448.5, 15_060.5, 1),
        ],
    )


def test_histogram_bin_edges(spark, make_tables):
    runners = [
        make_typed_runner(n, imputer="iter", k_5_pace=pace)
        for n, pace in enumerate([200, 224, 225, 300, None])
    ]
    bins = reports.split_histograms(
        spark, make_tables(filled_runners=runners), "pace", bins=4
    ).drop("imputer")
    assert_rows(
        bins.filter("column_name = 'k_5_pace'").drop("column_name"),
        [(0, 200, 225, 2), (1, 225, 250, 1), (2, 250, 275, 0), (3, 275, 300, 1)],
    )
    assert_rows(
        bins.filter("column_name = 'k_10_pace' AND n_values > 0").drop("column_name"),
        [(2, 300, 300.25, 5)],
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark, make_tables):
    paces = {
        "k_5_pace": [70, 100, 110, 120, 151],
        "k_10_pace": [0, 100, 100, 100, None],
    }
    runners = [
        make_typed_runner(n, **dict(zip(paces, values)))
        for n, values in enumerate(zip(*paces.values()))
    ]
    box_stats = reports.split_box_summary(
        spark, make_tables(typed_runners=runners)
    ).drop("edition_id")
    assert_rows(
        box_stats.filter("column_name IN ('k_5_pace', 'k_10_pace')"),
        [
            ("k_10_pace", 4, 75, 100, 100, 75, 100, 1),
            ("k_5_pace", 5, 100, 110, 120, 70, 120, 1),
        ],
    )


def test_missing_splits_are_counted_and_yield_null_segment_times(spark, make_tables):
    runners = [
        make_typed_runner(1, splits_run=8, k_10_time=None),
        make_typed_runner(2, splits_run=9, k_15_time=2900),
    ]
    data_dir = make_tables(typed_runners=[*runners, make_typed_runner(3)])
    assert_rows(
        cleaning.missing_split_counts(spark, data_dir)
        .filter("n_missing + n_partial > 0")
        .drop("edition_id"),
        [(2, 0, 1, 2, 3), (9, 1, 0, 2, 3), (10, 2, 0, 2, 3)],
    )
    assert_rows(
        cleaning.runner_segment_times(spark, data_dir).filter("row_id < 3"),
        [
            (1, 1500, None, None, 1500, 329, 1171, 1500, 1500, None, None),
            (2, 1500, 1500, -100, 3100, 329, 1171, 1500, 1500, 1500, None),
        ],
    )


def test_raw_runners_are_audited_and_profiled(spark, make_tables):
    finish_times = [
        ("03:30:00", "-"),
        (None, "03:30:00"),
        ("03:30:06", "03:30:00"),
        ("03:30:05", "03:30:00"),
    ]
    finish_times += [("03:20:00", "03:20:00"), ("DNF", "-")]
    runners = [
        make_raw_runner(
            n, ALDMERE, finish=result_time, k_finish_time=split_time, gender=gender
        )
        for n, ((result_time, split_time), gender) in enumerate(
            zip(finish_times, ["w", None, None, "W", "W", "M"])
        )
    ]
    data_dir = make_tables(raw_runners=runners, result_rows=[], split_rows=[])
    assert_rows(
        cleaning.finish_time_audit(spark, data_dir).drop("edition_id"),
        [
            (0, "list_only", 12_600, None),
            (1, "splits_only", None, 12_600),
            (2, "times_differ", 12_606, 12_600),
            (4, "not_greatest", 12_000, 12_000),
        ],
    )
    assert_rows(
        cleaning.category_values(spark, data_dir)
        .filter("column_name = 'gender'")
        .drop("race", "column_name"),
        [(1, "W", 2, 1), (2, None, 2, 1), (3, "M", 1, 1), (4, "w", 1, 1)],
    )
    assert_rows(
        cleaning.table_profile(spark, data_dir)
        .filter("column_name IN ('finish', 'half', 'row_id')")
        .drop("table_name"),
        [
            (1, "finish", "string", 6, 5, 1),
            (1, "half", "string", 6, 0, 6),
            (1, "row_id", "bigint", 6, 6, 0),
        ],
    )


def test_imputers_are_compared_on_shared_dropouts(spark, make_tables):
    rows = [
        ("A", "iter", 8940),
        ("A", "knn", 8950),
        ("A", "knn", 1),
        ("B", "iter", 12_030),
        ("B", "knn", 12_000),
    ]
    runners = [
        make_typed_runner(
            n, race_state="Started", idp=idp, imputer=imputer, k_finish_time=finish_time
        )
        for n, (idp, imputer, finish_time) in enumerate(
            [*rows, ("C", "iter", 9000), ("C", "knn", None)]
        )
    ]
    comparison = imputation.compare_imputers(spark, make_tables(filled_runners=runners))
    assert_rows(comparison, [(ALDMERE, 2, 1, 0, 10, 20, 30, 1)])


def test_trend_segment_times_are_differences_of_means(spark, make_tables):
    runners = [
        make_typed_runner(1, 200, imputer="iter", gender="M"),
        make_typed_runner(2, 300, imputer="iter", k_5_time=None),
        make_typed_runner(3, 400, imputer="iter", race_state="Started"),
    ]
    data_dir = make_tables(filled_runners=runners)
    assert_rows(
        reports.split_trend(spark, data_dir).filter("split_no <= 2").drop("imputer"),
        [(1, 1500, 1500, 300, 13), (2, 3000, 1500, 300, 13)],
    )
    women = reports.split_trend_by_category(spark, data_dir).filter(
        "category_value = 'W' AND split_no <= 2"
    )
    assert_rows(
        women.select("split_no", "mean_time", "segment_time"),
        [(1, 2000, 2000), (2, 3500, 1500)],
    )
    assert_rows(
        reports.runner_distribution(spark, data_dir).drop("imputer", "category"),
        [
            *(("18-39", 3, 1), ("M", 1, 2), ("W", 2, 1)),
            *(
                ("elite", 1, 1),
                ("recreational-fast", 1, 2),
                ("recreational-slow", 1, 3),
            ),
        ],
    )
    assert_rows(
        reports.non_finishers_by_category(spark, data_dir).select(
            "category_value", "n_runners"
        ),
        [("18-39", 1), ("W", 1), ("recreational-slow", 1)],
    )


def test_segment_report_includes_only_valid_runners(spark, make_tables):
    def make_split_row(idp, split_5k, split_10k):
        return make_feed_row(
            idp, race_state="Started", last_split="10K", k_5=split_5k, k_10=split_10k
        )

    split_rows = [
        make_split_row("A", "00:25:00,05:00,12.00", "00:50:00,05:00,12.00"),
        make_split_row("B", "00:30:00,06:00,10.00", "-,-,-"),
        make_split_row("too fast", "00:10:00,02:00,30.00", "-,-,-"),
    ]
    result_rows = [
        make_feed_row(row["idp"], age_cat="18-39", gender="W") for row in split_rows
    ]
    report = end_to_end.feeds_to_segment_report(
        spark, make_tables(result_rows=result_rows, split_rows=split_rows)
    )
    assert_rows(
        report.filter("split_no <= 3"),
        [("W", 1, 2, 1650, 1650), ("W", 2, 1, 3000, 1350), ("W", 3, 0, None, None)],
    )


def test_exports_preserve_values_and_keep_only_fields_defined_for_race(
    spark, make_tables
):
    fields = {
        "race_state": "DNF",
        "yob": "07",
        "k_5": "['00:20:01', None, None]",
        "k_20": "a,b,c",
    }
    split_rows = [
        make_feed_row("A", edition_id=CORVIK, **fields),
        make_feed_row("B", edition_id=FENWARRA, **fields),
    ]
    runner = make_typed_runner(
        1, imputer="knn", idp="007", k_5_speed=3600 / 301, k_10_time=None
    )
    data_dir = make_tables(split_rows=split_rows, filled_runners=[runner])
    assert_rows(
        feeds.export_split_feeds(spark, data_dir).select("race", *fields),
        [
            ("corvik", "DNF", "07", fields["k_5"], "a,b,c"),
            ("fenwarra", "DNF", None, fields["k_5"], None),
        ],
    )
    [exported] = publishing.export_completed_runners(spark, data_dir).collect()
    assert exported.asDict() == runner | {"race": "aldmere", "race_year": 2021}
