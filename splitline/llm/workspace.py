"""Temporary storage for the intermediate tables of a multi-step operator."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from splitline.operators.hints import with_join_hint
from splitline.session import SHUFFLE_CLEANUP_SETTINGS, set_defaults
from splitline.sources.scratch import new_run_dir, staged


class Workspace:
    """A temporary folder in the cluster's shared scratch space, deleted when the ``with`` block exits.

    Each step is materialized there, so losing an executor only reruns tasks of the current step.
    Use `result` for any DataFrame that must outlive the block.

    A materialized step's shuffle files are never read again, so externally created sessions get `build_session`'s
    shuffle cleanup settings unless they set their own. These settings remain in effect after the block exits.
    """

    def __init__(self, spark: SparkSession):
        set_defaults(spark, SHUFFLE_CLEANUP_SETTINGS)
        self._spark = spark
        self._folder = new_run_dir(spark)
        self._steps = itertools.count(1)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )

    def stage(self, df: DataFrame) -> DataFrame:
        return staged(df, f"{self._folder}/step-{next(self._steps)}")

    def lookup(self, df: DataFrame) -> DataFrame:
        """Stage one side of a join and broadcast it if it is small. Otherwise, Spark can split skewed partitions."""
        return with_join_hint(self.stage(df))

    def result(self, df: DataFrame) -> DataFrame:
        return staged(df)
