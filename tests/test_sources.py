"""Tests for table storage, model persistence and the shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from splitline.models.scaling import OneHot, Scaler
from splitline.operators.feeds import expand_splits, with_row_ids
from splitline.sources import scratch
from splitline.sources.output import OutputStore
from splitline.sources.progress import ProgressTracker, Stage
from splitline.sources.tables import Edition


def test_interrupted_run_resumes_from_failed_batch(spark, out):
    editions = [
        Edition(edition_id, "aldmere", 2000 + edition_id) for edition_id in range(5)
    ]
    batches = []

    def process_batch(batch):
        batches.append([edition.edition_id for edition in batch])
        if len(batches) == 2:
            raise InterruptedError

    progress = ProgressTracker(OutputStore(spark, out), editions_at_once=2)
    with pytest.raises(InterruptedError):
        progress.run_all([{"stage": Stage(process_batch)}], editions)
    progress.run_all([{"stage": Stage(process_batch)}], editions)
    assert batches == [[0, 1], [2, 3], [2, 3], [4]]


def test_row_ids_are_unique_for_large_and_negative_edition_ids(spark):
    edition_ids = [5, 5 + 2**23, 5 + 2**24, 6, -5, 2**63 - 1, -1]
    runners = spark.createDataFrame(
        [(n, idp) for n in edition_ids for idp in "AB"], "edition_id long, idp string"
    )
    assert with_row_ids(runners, edition_ids).select("row_id").distinct().count() == 14


def test_partition_overwrite_handles_race_names_that_need_escaping(spark, out):
    store = OutputStore(spark, out)
    edition = Edition(1, "a/b: 100%", 2021)
    df = spark.sql(
        "SELECT 1 AS x, :race AS race, 2021 AS race_year", {"race": edition.race}
    )
    store.write_editions(df, "table", [edition])
    assert (
        store.read_editions("table", df.select("x").schema, [edition]).collect()
        == df.collect()
    )
    store.write_editions(df.filter("x = 2"), "table", [edition])
    assert store.read_editions("table", df.select("x").schema, [edition]).count() == 0


def test_models_are_saved_by_name_and_missing_model_is_logged(spark, out, caplog):
    models = OutputStore(spark, out).models
    scaler = Scaler({"a": 0.1, "b": None}, {"a": 1 / 3, "b": None})
    models.save("scaler", Scaler({}, {}))
    models.save("scaler", scaler)
    assert models.load("scaler", Scaler) == scaler
    assert models.load("absent", Scaler) is None and "no model 'absent'" in caplog.text
    with pytest.raises(TypeError, match="not a OneHot"):
        models.load("scaler", OneHot)


def test_output_defaults_to_unique_checkpoint_subdirectory(spark):
    first_dir = OutputStore(spark).folder
    second_dir = OutputStore(spark).folder
    assert first_dir != second_dir and Path(first_dir).parent == Path(
        scratch.get_checkpoint_dir(spark)
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_spark)


def test_expand_splits_adds_null_columns_for_missing_splits(spark):
    row = expand_splits(
        spark.sql("SELECT 'A' AS idp, '00:25:00,05:00,12.00' AS k_5")
    ).first()
    assert len(row) == 31 and row[:5] == ("A", "00:25:00", "05:00", "12.00", None)
