"""Metrics for evaluating and comparing imputers."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    sqrt,
    when,
)

from splitline.course import FINISH, IMPUTERS, SPLITS
from splitline.functions.categories import is_dropout, runner_type
from splitline.functions.conditions import all_of
from splitline.operators.imputation.completion import METHODS, ImputerSettings
from splitline.operators.imputation.encoding import IMPUTER_INPUTS
from splitline.session import run_concurrently
from splitline.sources.scratch import checkpoint

_SECOND_HALF = SPLITS[5:]


def compute_holdout_errors(
    runners: DataFrame, settings: ImputerSettings, sample_modulus: int = 20
) -> DataFrame:
    """Mask the second-half paces of about one in ``sample_modulus`` runners; return MAE and RMSE per imputer and split.

    The last digits of the first split time are effectively random, so they give a reproducible holdout sample.
    """
    is_holdout = all_of(isnotnull(split.pace) for split in _SECOND_HALF) & (
        col(SPLITS[0].time) % sample_modulus == 0
    )
    stack_args = ", ".join(f"{split.number}, {split.pace}" for split in _SECOND_HALF)
    ground_truth = runners.filter(is_holdout).selectExpr(
        "edition_id",
        "row_id",
        f"stack({len(_SECOND_HALF)}, {stack_args}) AS (split_no, true_pace)",
    )
    masked_paces = {
        split.pace: when(is_holdout, None).otherwise(col(split.pace))
        for split in _SECOND_HALF
    }
    masked_df = checkpoint(
        runners.withColumns(masked_paces).selectExpr(*IMPUTER_INPUTS)
    )
    encoding = settings.encoding(masked_df)

    def run_imputer(method: str) -> DataFrame:
        fills = settings.fills(method, masked_df, encoding)
        return fills.select(
            lit(method).alias("method"), "edition_id", "row_id", "split_no", "pace"
        )

    all_fills = run_concurrently(
        runners.sparkSession, [partial(run_imputer, method) for method in METHODS]
    )
    error = F.abs(col("pace") - col("true_pace"))
    return (
        reduce(DataFrame.union, all_fills)
        .join(ground_truth, ["edition_id", "row_id", "split_no"])
        .groupBy("method", "split_no")
        .agg(
            count("*").alias("n_cells"),
            avg(error).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def compare_imputed_finish_times(imputed_df: DataFrame) -> DataFrame:
    """Summarise, per edition, the differences between dropouts' finish times from the iterative and KNN imputers."""
    finish_time_aggs = (
        expr(
            f"min_by({FINISH.time}, row_id) FILTER (WHERE imputer = '{name}') AS {name}"
        )
        for name in IMPUTERS
    )
    iter_time, knn_time = col("iter"), col("knn")
    difference = iter_time.cast("long") - knn_time
    type_differs = difference.isNotNull() & (
        runner_type(iter_time) != runner_type(knn_time)
    )
    return (
        imputed_df.filter(
            is_dropout() & col("imputer").isin(*IMPUTERS) & isnotnull(FINISH.time)
        )
        .groupBy("edition_id", "idp")
        .agg(*finish_time_aggs)
        .groupBy("edition_id")
        .agg(
            count(difference).alias("n_both"),
            count_if(knn_time.isNull()).alias("n_iter_only"),
            count_if(iter_time.isNull()).alias("n_knn_only"),
            avg(difference).alias("mean_diff"),
            avg(F.abs(difference)).alias("mean_abs_diff"),
            F.max(F.abs(difference)).try_cast("int").alias("max_abs_diff"),
            count_if(type_differs).alias("n_type_changes"),
        )
    )
