"""Tests that a rerun recomputes only the stages and editions affected by a change. All runner data is synthetic."""

import subprocess
import sys
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from splitline.operators.feeds import count_changes
from splitline.operators.imputation import encoding
from splitline.operators.imputation.completion import ImputerSettings
from splitline.plans import end_to_end, studies
from splitline.sources import fingerprints
from splitline.sources.output import OutputStore
from splitline.sources.progress import ProgressTracker, Stage
from splitline.sources.tables import Edition, RaceTables
from tests.support import numeric
from tests.support.builders import (
    ALDMERE,
    BRUNHAVEN,
    CORVIK,
    EDITIONS,
    WEATHER,
    make_feeds,
    make_raw_runner,
    make_typed_runner,
)
from tests.support.compare import assert_same_rows, read_table, to_records

# Two finishers and one non-finisher in each of three editions.
INITIAL_FEEDS = make_feeds(
    *(
        make_raw_runner(n, key, (10, 10, 7)[n])
        for key in (ALDMERE, BRUNHAVEN, CORVIK)
        for n in range(3)
    )
)
THREE_EDITIONS = [Edition(number, "aldmere", 2020 + number) for number in range(3)]
STUDY_TABLES = (
    "raw",
    "clean",
    "completed",
    "extended",
    "edition_checks",
    "quarantine/raw",
    "quarantine/clean",
)


def concat_deliveries(*deliveries: dict[str, list[dict]]) -> dict[str, list[dict]]:
    return {
        name: [row for feeds in deliveries for row in feeds.get(name, [])]
        for name in INITIAL_FEEDS
    }


def steady_pace(runners, fitted, pace):
    return encoding.median_fills(runners, fitted).withColumn("pace", lit(float(pace)))


@pytest.fixture
def update(spark, make_tables, out, monkeypatch):
    """Provide a function that updates a study and returns its per-edition summary and the editions processed by each stage that ran."""
    run_all = ProgressTracker.run_all
    editions_by_stage = {}

    def spy(*args):
        editions_by_stage.update(stages := run_all(*args))
        return stages

    def run(tables, **options):
        rows = to_records(
            end_to_end.update_study(spark, make_tables(**tables), out, **options)
        )
        stages = {
            name: {edition.edition_id for edition in editions}
            for name, editions in editions_by_stage.items()
            if editions
        }
        assert {row["edition_id"] for row in rows if row["redone"]} == set().union(
            *stages.values()
        )
        return {row["edition_id"]: row for row in rows}, stages

    monkeypatch.setattr(ProgressTracker, "run_all", spy)
    return run


def test_delivery_recomputes_only_editions_with_changed_runners(
    spark, update, make_tables, out, tmp_path
):
    def get_file_mtimes(*substrings):
        paths = (
            path
            for path in Path(out).rglob("*")
            if path.is_file()
            and any(substring in str(path) for substring in substrings)
        )
        return {path: path.stat().st_mtime_ns for path in paths}

    all_feeds = concat_deliveries(
        INITIAL_FEEDS,
        make_feeds(
            make_raw_runner(0, ALDMERE, gender="M"),
            make_raw_runner(7, ALDMERE, gender=None),
            hours=5,
            batch_no=2,
        ),
        {
            "split_rows": make_feeds(make_raw_runner(8, ALDMERE), batch_no=2)[
                "split_rows"
            ]
        },
        make_feeds(make_raw_runner(0, BRUNHAVEN), hours=5, batch_no=2),
        make_feeds(make_raw_runner(0, CORVIK, gender="M"), hours=-5, batch_no=2),
    )
    update(INITIAL_FEEDS)
    mtimes_before = get_file_mtimes("brunhaven", "corvik")
    summary, stages = update(all_feeds)
    assert {
        key: row["n_changed"] for key, row in summary.items() if row["n_changed"]
    } == {ALDMERE: 3}
    assert len(stages) == 8 and all(
        edition_ids == {ALDMERE} for edition_ids in stages.values()
    )
    assert mtimes_before and get_file_mtimes("brunhaven", "corvik") == mtimes_before
    assert update(all_feeds)[1] == {}

    rebuilt_df = end_to_end.rebuild_study_from_feeds(
        spark, make_tables(**all_feeds), str(tmp_path / "afresh")
    )
    assert_same_rows(
        [{name: row[name] for name in rebuilt_df.columns} for row in summary.values()],
        rebuilt_df,
    )
    for table in STUDY_TABLES:
        assert_same_rows(
            spark.read.parquet(f"{out}/{table}"),
            spark.read.parquet(str(tmp_path / "afresh" / table)),
        )


def test_weather_and_settings_changes_rerun_only_dependent_stages(
    spark, update, out, monkeypatch
):
    def load_published_starters():
        return studies.load_study(spark, out).filter("race_state = 'Started'")

    def interrupt(*_):
        raise InterruptedError

    update(INITIAL_FEEDS)
    changed_tables = INITIAL_FEEDS | {
        "editions": EDITIONS[:2],
        "race_weather": [WEATHER[0], WEATHER[1] | {"daily_min": None}],
    }
    summary, stages = update(changed_tables)
    assert stages == {"extend": {BRUNHAVEN}}
    assert (summary[BRUNHAVEN]["status_before"], summary[BRUNHAVEN]["status"]) == (
        "published",
        "has_nulls",
    )
    assert {row.edition_id for row in load_published_starters().collect()} == {ALDMERE}

    custom_settings = ImputerSettings(knn_imputer=partial(steady_pace, pace=400))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "publish", interrupt)
        update(changed_tables, settings=custom_settings)
    assert dict(load_published_starters().select("imputer", "k_40_pace").collect()) == {
        "iter": 300,
        "knn": 300,
    }
    stages = update(
        INITIAL_FEEDS | {"editions": EDITIONS[:3]}, settings=custom_settings
    )[1]
    assert stages == {"complete_knn": {CORVIK}, "extend": {ALDMERE, BRUNHAVEN, CORVIK}}
    assert (
        sorted(load_published_starters().select("imputer", "k_40_pace").collect())
        == [("iter", 300)] * 3 + [("knn", 400)] * 3
    )


def test_stage_reruns_after_any_upstream_change(spark, out):
    def run(rows, limit=1, work=len):
        steps = [
            {"a": Stage(work, inputs=[rows]), "b": Stage(len, settings=limit)},
            {"c": Stage(len, ["a"])},
        ]
        editions_by_stage = ProgressTracker(OutputStore(spark, out)).run_all(
            steps, THREE_EDITIONS
        )
        return [
            "".join(str(edition.edition_id) for edition in editions_by_stage[name])
            for name in "abc"
        ]

    assert run({0: "x", 1: "y"}) == ["012"] * 3
    assert run({0: "x", 1: "y"}) == [""] * 3
    assert run({0: "x", 2: "z"}) == ["12", "", "12"]
    assert run({0: "x", 2: "z"}, limit=2) == ["", "012", ""]
    with pytest.raises(TypeError):
        run({0: "changed", 2: "z"}, limit=2, work=abs)
    assert run({0: "x", 2: "z"}, limit=2) == ["0", "", ""]


def test_row_fingerprints_reflect_values_nulls_and_duplicates_but_not_order(spark):
    editions = [
        [("a", None), ("b", "c")],
        [("b", "c"), ("a", None)],
        [(None, "a"), ("b", "c")],
    ]
    editions += [[("a", ""), ("b", "c")], [("b", "c")], [("b", "c")] * 3, [("bc", "")]]
    rows = [
        (key, *row) for key, edition_rows in enumerate(editions) for row in edition_rows
    ]
    hashes = fingerprints.of_rows(
        spark.createDataFrame(rows, "edition_id long, x string, y string")
    )
    assert hashes[0] == hashes[1] and len(set(hashes.values())) == len(editions) - 1


def test_settings_fingerprints_reflect_code_and_values():
    @dataclass
    class Shifted:
        by: int

        def __call__(self, pace):
            return pace + self.by

    def compile_function(source):
        exec(source, namespace := {})
        return namespace["own"]

    def make_variants():
        source_template = "def helper(): return LIMIT + {}\nLIMIT = {}\ndef own(): return [helper() or own() for _ in 'a']"
        closures = [
            (lambda offset: lambda pace: pace + offset)(offset) for offset in (1, 2)
        ]
        edited_functions = [
            compile_function(source_template.format(*numbers))
            for numbers in ((1, 1), (1, 2), (2, 1))
        ]
        literals = [None, 1, 1.0, "1", {1, 2}]
        return [
            *literals,
            *closures,
            *edited_functions,
            Shifted(1),
            Shifted(2),
            partial(max, 1),
            partial(max, 2),
        ]

    hashes = list(map(fingerprints.of_settings, make_variants()))
    assert hashes == list(map(fingerprints.of_settings, make_variants())) and len(
        set(hashes)
    ) == len(hashes)


def test_fingerprint_is_stable_across_processes():
    program = """from splitline.operators.imputation import encoding; from splitline.sources import fingerprints
print(fingerprints.of_settings(encoding.standard_scaling, {"a", "b", "c"}))"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", program], cwd=Path(__file__).parents[1], text=True
    )
    assert stdout.strip() == fingerprints.of_settings(
        encoding.standard_scaling, {"c", "b", "a"}
    )


@pytest.mark.parametrize(
    ("scaler", "centre", "scale"),
    [
        (
            encoding.standard_scaling,
            lambda paces: paces.mean(),
            lambda paces: paces.std(ddof=0),
        ),
        (
            encoding.min_max_scaling,
            lambda paces: paces.min(),
            lambda paces: paces.max() - paces.min(),
        ),
    ],
    ids=["standard", "min_max"],
)
def test_both_imputers_support_alternative_scalers(
    spark, tiny_dir, make_tables, scaler, centre, scale
):
    rows = [
        *read_table(tiny_dir, "typed_runners"),
        *(make_typed_runner(-n, 300, n, edition_id=99) for n in (3, 4, 5)),
    ]
    runners = RaceTables(spark, make_tables(typed_runners=rows)).read("typed_runners")
    settings = ImputerSettings(scaler=scaler)
    fitted = settings.encoding(runners)
    for method, reference_imputer in (
        ("knn", numeric.neighbour_fills),
        ("iter", numeric.chained_fills),
    ):
        expected = reference_imputer(
            rows, scaler=lambda paces: (centre(paces), scale(paces))
        )
        assert_same_rows(
            settings.fills(method, runners, fitted).drop("edition_id"),
            expected,
            tolerance=1e-7,
        )


def test_counts_changes_without_sorting_runners(spark, capsys):
    states = [None, (1, None), (None, 1), (1, 1), (1, 2), (2, 1)]
    cases = dict(
        enumerate((old, new) for old in states for new in states if old or new)
    )
    schema = "edition_id long, idp string, result_hash long, split_hash long"
    before_df, after_df = (
        spark.createDataFrame(
            [(key, "A", *case[side]) for key, case in cases.items() if case[side]],
            schema,
        )
        for side in (0, 1)
    )
    changes_df = count_changes(before_df, after_df)
    changes_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert dict(changes_df.collect()) == {
        key: int(old != new) for key, (old, new) in cases.items()
    }
