"""Test that job output is unchanged when the executors' shuffle files are lost partway through every step."""

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from splitline.llm import jobs, workspace
from splitline.sources.scratch import staged
from tests.llm.support import to_sorted_tuples


def lose_shuffle_files(spark) -> int:
    """Simulate executor loss by unregistering all shuffle output, and return the number of map outputs lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker, n_lost = spark_env.mapOutputTracker(), 0
    shuffle_statuses = tracker.shuffleStatuses().valuesIterator()
    while shuffle_statuses.hasNext():
        n_lost += shuffle_statuses.next().numAvailableMapOutputs()
    tracker.removeOutputsOnExecutor(spark_env.executorId())
    return n_lost


@pytest.mark.parametrize(
    "job",
    [corpus_pipeline.run, jobs.remove_repeated_strings],
    ids=["pipeline", "repeats"],
)
def test_output_is_unchanged_after_shuffle_recomputation(
    spark, tiny_dir, monkeypatch, job
):
    lost_output_counts = []

    def stage_after_shuffle_loss(df, folder=None):
        # With adaptive query execution, requesting the final stage's RDD runs all of the plan's shuffles.
        final_stage_rdd = df._jdf.queryExecution().toRdd()
        lost_output_counts.append(lose_shuffle_files(spark))
        pending_jdf = spark._jsparkSession.internalCreateDataFrame(
            final_stage_rdd, df._jdf.schema(), False
        )
        return staged(DataFrame(pending_jdf, spark), folder)

    expected = to_sorted_tuples(job(spark, tiny_dir).collect())
    lose_shuffle_files(spark)
    monkeypatch.setattr(workspace, "staged", stage_after_shuffle_loss)
    assert to_sorted_tuples(job(spark, tiny_dir).collect()) == expected
    assert expected and sum(map(bool, lost_output_counts)) >= 5
