"""Tests for jobs with empty inputs, non-default Spark session settings and executor loss."""

import pytest

from splitline.plans import (
    datasets,
    end_to_end,
    imputation,
    imputation_sql,
    reports,
    studies,
    training,
)
from tests.support.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (end_to_end.pages_to_clean_runners, 0),
        (end_to_end.rebuild_study_from_feeds, 6),
        (studies.feeds_to_model_matrices, 0),
        (studies.report_published_study, 0),
        (reports.dropout_odds_ratios, 0),
        (datasets.yeo_johnson_skewed, 45),
        (reports.split_feature_correlations, 435),
        (reports.weather_effects, 12),
        (training.train_dropout_classifier, 0),
        (training.score_with_saved_model, 0),
        (training.cross_validate_by_race, 0),
        (reports.runner_standings_by_split, 0),
        (training.train_network_with_history, 0),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_dir, job, n_rows):
    assert len(job(spark, empty_dir).collect()) == n_rows


@pytest.fixture(scope="module")
def unusual_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


def test_job_recovers_from_executor_loss(spark, tiny_dir, monkeypatch):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def checkpoint_and_simulate_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().removeRdd(rdd_id)
        return checkpointed_df

    monkeypatch.setattr(
        dataframe_class, "checkpoint", checkpoint_and_simulate_executor_loss
    )
    expected = run_sql(imputation_sql.COMPLETED_BY_KNN, tiny_dir)
    assert_same_rows(imputation.complete_runners_knn(spark, tiny_dir), expected)
