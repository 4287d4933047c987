"""Test publishing and loading of the study datasets."""

import logging

import pytest

from splitline.plans import publishing
from splitline.sources.output import OutputStore
from splitline.sources.study import COMPLETED, EXTENDED, Study
from splitline.sources.tables import RaceTables
from tests.support.builders import (
    ALDMERE,
    BRUNHAVEN,
    CORVIK,
    DUNMARSH,
    WEATHER,
    make_typed_runner,
)


def make_imputer_pair(row_id, edition_id, **knn_overrides):
    return [
        make_typed_runner(row_id, edition_id=edition_id, imputer="iter"),
        make_typed_runner(
            row_id + 1, edition_id=edition_id, imputer="knn", **knn_overrides
        ),
    ]


def published_ids(spark, data_dir, out):
    published_df = Study(OutputStore(spark, out)).read(
        EXTENDED, RaceTables(spark, data_dir).selected
    )
    return sorted(row.row_id for row in published_df.collect())


@pytest.fixture
def mixed_dir(make_tables):
    runners = [
        *make_imputer_pair(10, ALDMERE),
        *make_imputer_pair(20, BRUNHAVEN, k_5_speed=float("nan")),
        *make_imputer_pair(30, CORVIK),
    ]
    runners += make_imputer_pair(40, DUNMARSH)[:1]
    return make_tables(
        filled_runners=runners,
        race_weather=[row for row in WEATHER if row["race"] != "corvik"],
    )


def test_only_complete_imputer_pairs_are_published(spark, mixed_dir, out):
    status_df = publishing.publish_extended_pairs(spark, mixed_dir, out)
    assert {
        row.edition_id: (row.status, row.knn_nulls) for row in status_df.collect()
    } == {
        ALDMERE: ("published", 0),
        BRUNHAVEN: ("has_nulls", 1),
        CORVIK: ("no_weather", None),
        DUNMARSH: ("unpaired", None),
    }
    assert published_ids(spark, mixed_dir, out) == [10, 11]


def test_edition_is_unpublished_when_it_no_longer_passes_validation(
    spark, make_tables, out
):
    valid_dir = make_tables(
        filled_runners=make_imputer_pair(10, ALDMERE) + make_imputer_pair(20, CORVIK)
    )
    publishing.publish_extended_pairs(spark, valid_dir, out)
    invalid_dir = make_tables(
        filled_runners=make_imputer_pair(30, ALDMERE, last_split=None)
    )
    publishing.publish_extended_pairs(spark, invalid_dir, out, races=["aldmere"])
    assert published_ids(spark, invalid_dir, out) == [20, 21]
    assert spark.read.parquet(f"{out}/extended").count() == 2


def test_partially_written_imputer_pair_is_not_visible_to_readers(
    spark, make_tables, out, monkeypatch
):
    publishing.publish_extended_pairs(
        spark, make_tables(filled_runners=make_imputer_pair(10, ALDMERE)), out
    )
    updated_dir = make_tables(filled_runners=make_imputer_pair(20, ALDMERE))
    original_replace = OutputStore.replace_partitions

    def fail_after_first_imputer(output, rows, name, partition_by, scope, file_format):
        original_replace(output, rows.filter("imputer = 'iter'"), name, partition_by)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputStore, "replace_partitions", fail_after_first_imputer)
        publishing.publish_extended_pairs(spark, updated_dir, out)
    assert published_ids(spark, updated_dir, out) == []
    publishing.publish_extended_pairs(spark, updated_dir, out)
    assert published_ids(spark, updated_dir, out) == [20, 21]


def test_loading_one_imputer_warns_about_skipped_editions(spark, mixed_dir, caplog):
    df = publishing.load_paired_editions(
        spark, mixed_dir, races=["corvik", "dunmarsh"], imputer="iter", warn=True
    )
    assert [(row.row_id, row.race, row.race_year) for row in df.collect()] == [
        (30, "corvik", 2021)
    ]
    assert "skipping dunmarsh 2021" in caplog.text


@pytest.mark.parametrize(
    ("data_set", "imputer"), [("imputed", "iter"), (COMPLETED, "KNN")]
)
def test_unknown_dataset_or_imputer_is_rejected(spark, out, data_set, imputer):
    with pytest.raises(ValueError, match="unknown"):
        Study(OutputStore(spark, out)).load(data_set, [], imputer)


def test_missing_weather_is_logged_as_an_error(spark, mixed_dir, caplog):
    assert publishing.extend_features(spark, mixed_dir).count() == 5
    assert [
        record.getMessage()
        for record in caplog.records
        if record.levelno == logging.ERROR
    ] == ["no weather for corvik 2021; its runners are left out"]
