"""Tests for the matrices, models and reports derived from a study built from the feeds."""

from pathlib import Path

import numpy as np
import pytest

from splitline.course import DNF_COLUMNS, SPLITS, WEATHER_COLUMNS
from splitline.models.matrices import ColumnTransform
from splitline.models.power import SkewLimits
from splitline.operators.imputation.completion import ImputerSettings
from splitline.plans import (
    datasets,
    end_to_end,
    reports,
    reports_sql,
    studies,
    training,
)
from splitline.sources.output import OutputStore
from splitline.sources.selection import Selection
from tests.support.builders import ALDMERE, make_feed_row, make_raw_runner
from tests.support.compare import assert_same_rows, run_sql
from tests.support.matrices import expected_features, expected_fold_sizes


@pytest.fixture(scope="module")
def study_dir(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("study"))
    end_to_end.rebuild_study_from_feeds(spark, sample_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def published(spark, study_dir):
    return (
        spark.read.parquet(f"{study_dir}/extended")
        .toPandas()
        .sort_values(["edition_id", "idp"], ignore_index=True)
    )


@pytest.fixture
def study_stays_as_it_is(study_dir):
    def get_mtimes():
        return {path: path.stat().st_mtime_ns for path in Path(study_dir).rglob("*")}

    mtimes_before = get_mtimes()
    yield
    assert get_mtimes() == mtimes_before


def test_row_ids_are_unique_across_imputers(spark, study_dir):
    completed = spark.read.parquet(f"{study_dir}/completed")
    assert completed.select("row_id").distinct().count() == completed.count()


def test_model_matrices_reuse_completed_study(
    spark, sample_dir, study_dir, published, monkeypatch
):
    monkeypatch.delattr(end_to_end, "write_completed")
    actual = (
        studies.feeds_to_model_matrices(spark, sample_dir, study_dir)
        .orderBy("edition_id", "idp")
        .toPandas()
    )
    knn_rows = published[published["imputer"] == "knn"]
    assert actual["idp"].tolist() == knn_rows["idp"].tolist()
    assert actual["label"].tolist() == (knn_rows["race_state"] == "Started").tolist()
    expected = expected_features(
        knn_rows, (*WEATHER_COLUMNS, *DNF_COLUMNS), 10, correct_skew=True
    )
    np.testing.assert_allclose(
        np.stack(actual["class_features"]), expected, rtol=1e-3, atol=1e-3
    )
    expected = expected_features(knn_rows, WEATHER_COLUMNS, 9, correct_skew=False)
    np.testing.assert_allclose(np.stack(actual["reg_features"]), expected, atol=1e-9)
    assert actual["reg_fold"].value_counts().to_dict() == expected_fold_sizes(
        len(knn_rows)
    )


def test_datasets_models_and_reports_apply_selection(
    spark, sample_dir, study_dir, published, study_stays_as_it_is
):
    selection = Selection(
        study_dir, "knn", races=["aldmere", "eskerlyn"], years=[2019, 2021, 2022]
    )
    expected = published.query(
        "imputer == 'knn' and race in @selection.races and race_year in @selection.years"
    )
    matrix = datasets.classification_dataset(spark, sample_dir, selection=selection)
    assert len(expected) > 0 and sorted(
        row.row_id for row in matrix.collect()
    ) == sorted(expected["row_id"])
    predictions = training.train_finish_time_model(
        spark, sample_dir, selection=selection
    )
    assert predictions.count() == (expected["race_state"] == "Finished").sum()
    trend = (
        reports.split_trend(spark, sample_dir, selection)
        .where("split_no = 1")
        .collect()
    )
    assert [(row.imputer, row.mean_time) for row in trend] == [
        ("knn", pytest.approx(expected["k_5_time"].mean()))
    ]


def test_report_summarises_each_edition(
    spark, study_dir, published, study_stays_as_it_is, make_tables, out, caplog
):
    def summarise(rows):
        finished, dropouts = (
            rows["k_finish_time"][rows["race_state"] == state]
            for state in ("Finished", "Started")
        )
        return {
            "n_runners": len(rows),
            "n_finishers": len(finished),
            "n_dropouts": len(dropouts),
            "dropout_pct": 100 * len(dropouts) / (len(dropouts) + len(finished)),
            "median_finish": float(finished.median()) if len(finished) else None,
            "median_dropout_finish": (
                float(dropouts.median()) if len(dropouts) else None
            ),
        }

    group_cols = ["edition_id", "imputer", "race", "race_year"]
    expected = [
        dict(zip(group_cols, key)) | summarise(rows)
        for key, rows in published.groupby(group_cols)
    ]
    assert_same_rows(
        studies.build_study_report(spark, study_dir, out, warn=True), expected
    )
    assert "is not published" in caplog.text

    data_dir = make_tables(filled_runners=published.to_dict("records"))
    for name, query in (
        ("split_trend", reports_sql.TREND),
        ("split_histograms", reports_sql.SPLIT_HISTOGRAMS),
    ):
        assert_same_rows(
            spark.read.parquet(f"{out}/charts/{name}"), run_sql(query, data_dir)
        )
    assert len(list(Path(out, "charts").iterdir())) == 7


def test_unknown_imputers_and_missing_studies_are_rejected(
    spark, sample_dir, study_dir, out
):
    with pytest.raises(ValueError, match="unknown imputer"):
        studies.feeds_to_model_matrices(spark, sample_dir, out, imputer="mean")
    with pytest.raises(ValueError, match="unknown imputer"):
        studies.build_study_report(spark, study_dir, imputers=["knn", "mean"])
    with pytest.raises(FileNotFoundError):
        studies.load_study(spark, out)


def test_limits_and_settings_are_passed_to_stages(spark, make_tables, out):
    def make_scraped_row(idp, **overrides):
        raw = make_raw_runner(0, ALDMERE, **overrides)
        split_fields = {
            split.key: ",".join(raw[name] for name in split.columns) for split in SPLITS
        }
        return raw | make_feed_row(idp, **split_fields)

    slow_finish = {"k_finish_time": "03:34:38", "k_finish_pace": "06:40", "gender": "M"}
    rows = [
        make_scraped_row("A"),
        make_scraped_row("B", **slow_finish),
        make_scraped_row("C", splits_run=9),
        make_scraped_row("D", k_5_speed="13.00"),
    ]
    matrices = studies.feeds_to_model_matrices(
        spark,
        make_tables(result_rows=rows, split_rows=rows),
        out,
        max_speed=12.5,
        settings=ImputerSettings(neighbours=1),
        skew=SkewLimits(-0.1, 2.0),
    )
    assert sorted(row.idp for row in matrices.collect()) == ["A", "B", "C"]
    assert (
        studies.load_study(spark, out, ["knn"]).where("idp = 'C'").first().k_finish_pace
        == 300
    )
    assert (
        OutputStore(spark, out)
        .models.load("classification_columns", ColumnTransform)
        .power.powers
        == {}
    )
