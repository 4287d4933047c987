"""Materializes intermediate results on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _LOCK:
        configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="splitline-"))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/splitline-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, for plans that read it more than once."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_aggregate(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, int | None]:
    """Checkpoint ``df`` and collect one aggregate as an observed metric, avoiding a separate Spark job."""
    observed_df = df.observe("total", agg_expr)
    checkpointed_df = checkpoint(observed_df)
    # An `Observation` would block on a listener event, which a busy session may drop.
    return checkpointed_df, observed_df._jdf.queryExecution().observedMetrics().apply(
        "total"
    ).get(0)


def staged(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Stage a large or wide DataFrame as Parquet, which is more compact than `checkpoint` and allows column pruning."""
    folder = folder or new_run_dir(df.sparkSession)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
