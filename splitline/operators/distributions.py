"""Summary tables for distribution charts: histograms, density curves, box plots and skewness.

Each transformation takes a DataFrame, the grouping keys and the numeric columns to summarise.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc_nulls_last,
    explode,
    expr,
    get,
    greatest,
    kll_sketch_get_quantile_double,
    least,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    skewness,
    spark_partition_id,
    sqrt,
    struct,
    when,
)

from splitline.functions.sql_text import sql_array
from splitline.operators import quantiles
from splitline.operators.hints import broadcast_if_small

WHISKER_IQR_MULTIPLIER = 1.5
_FENCE_TOLERANCE = 1e-9

# Replacing values with their bin mean, in bins of 1/32 bandwidth, changes each kernel by less than 1% within
# the cutoff. At the cutoff, a trillion values contribute less than 1% as much as a single nearby value.
_CELLS_PER_BANDWIDTH = 32
_KERNEL_CUTOFF = 8.5

# This sketch size gives a rank error below 0.15% with 99% confidence.
_SKETCH_SIZE = 2048
_SKETCH_SALTS = 1024


def compute_histograms(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], bins: int
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins."""
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    group_keys = [*keys, "column_no"]
    values = quantiles.unpivot_columns(df, keys, columns)
    ranges = broadcast_if_small(
        values.groupBy(*group_keys)
        .agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
        .withColumn("margin", expr("IF(least = greatest, 0.5D, 0D)"))
        .selectExpr(*group_keys, "least - margin AS lo", "greatest + margin AS hi")
    )
    bin_counts = (
        values.join(ranges, group_keys)
        .groupBy(
            *group_keys,
            expr(
                f"int(least(floor({bins} * (value - lo) / (hi - lo)), {bins - 1})) AS bin_no"
            ),
        )
        .count()
        .groupBy(*group_keys)
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
    )
    return (
        bin_counts.join(ranges, group_keys)
        .withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            *keys,
            quantiles.column_name(columns),
            "bin_no",
            expr(f"lo + bin_no * (hi - lo) / {bins} AS bin_start"),
            expr(f"lo + (bin_no + 1) * (hi - lo) / {bins} AS bin_end"),
            expr("coalesce(try_element_at(counts, bin_no), 0) AS n_values"),
        )
    )


def estimate_kernel_densities(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], points: int = 200
) -> DataFrame:
    """Estimate Gaussian kernel densities with Scott's bandwidth on a grid from the minimum to the maximum.

    Values are finely binned and each bin contributes only to grid points within the kernel cutoff, so
    the cost after the second scan depends on the bandwidth and is nearly independent of the row count.
    """
    if points < 2:
        raise ValueError("a density curve needs at least two points")
    group_keys = [*keys, "column_no"]
    values = quantiles.unpivot_columns(df, keys, columns)
    kde_params = broadcast_if_small(
        values.groupBy(*group_keys)
        .agg(
            count("*").alias("n"),
            F.min("value").alias("lo"),
            expr(f"(max(value) - min(value)) / {points - 1} AS step"),
            expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
        )
        .filter("step > 0")
    )
    binned_df = (
        values.join(kde_params, group_keys)
        .groupBy(
            *group_keys,
            expr(f"floor((value - lo) / bandwidth * {_CELLS_PER_BANDWIDTH})"),
        )
        .agg(count("*").alias("weight"), expr("avg(value - lo) AS offset"))
    )
    cutoff = f"{_KERNEL_CUTOFF}D * bandwidth"
    grid_indices = f"""sequence(int(greatest(floor((offset - {cutoff}) / step), 0)),
                                int(least(ceil((offset + {cutoff}) / step), {points - 1})))"""
    kernel_sums = (
        binned_df.join(kde_params, group_keys)
        .withColumn("point_no", explode(expr(grid_indices)))
        .withColumn("z", expr("(point_no * step - offset) / bandwidth"))
        .groupBy(*group_keys, "point_no")
        .agg(expr("sum(weight * exp(-z * z / 2)) AS kernels"))
        .groupBy(*group_keys)
        .agg(
            map_from_entries(collect_list(struct("point_no", "kernels"))).alias(
                "kernels"
            )
        )
    )
    normaliser = col("n") * col("bandwidth") * math.sqrt(math.tau)
    return (
        kernel_sums.join(kde_params, group_keys)
        .withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .select(
            *keys,
            quantiles.column_name(columns),
            "point_no",
            expr("lo + point_no * step AS x"),
            "bandwidth",
            (
                expr("coalesce(try_element_at(kernels, point_no), 0D)") / normaliser
            ).alias("density"),
        )
    )


def compute_boxplot_stats(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles, whiskers at the most extreme values within the Tukey fences, and outlier counts."""
    group_keys = [*keys, "column_name"]
    counts = quantiles.value_counts(df, keys, columns)
    margin = WHISKER_IQR_MULTIPLIER * (col("q3") - col("q1")) + _FENCE_TOLERANCE
    is_inlier = col("value").between(col("q1") - margin, col("q3") + margin)
    inlier_value = when(is_inlier, col("value"))
    return (
        counts.join(
            broadcast_if_small(quantiles.compute_quartiles(counts, keys)), group_keys
        )
        .groupBy(*group_keys, "n", *quantiles.QUARTILES)
        .agg(
            least(F.min(inlier_value), "q1").alias("whisker_low"),
            greatest(F.max(inlier_value), "q3").alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("weight"))).alias("n_outliers"),
        )
    )


def approx_quartiles(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Estimate quartiles per ``key`` and overall (null key) in one scan. Counts, minima and maxima are exact.

    Each value is added to one KLL sketch (Karnin, Lang and Liberty, 2016). Sketches are merged in two
    stages using a salt, so no single task has to merge them all. They are randomised, so results may
    differ between runs within the error bound.
    """
    sketches = (
        f"""struct(count({name}) AS n, double(min({name})) AS least, double(max({name})) AS greatest,
                   kll_sketch_agg_double(double({name}), {_SKETCH_SIZE}) AS sketch)"""
        for name in columns
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit(list(quantiles.QUARTILES.values()))
    )
    return (
        df.withColumn("salt", spark_partition_id() % _SKETCH_SALTS)
        .groupBy(key, "salt")
        .agg(sql_array(sketches).alias("parts"))
        .select(key, posexplode("parts").alias("column_no", "part"))
        .filter("part.n > 0")
        .groupingSets([[key, "column_no"], ["column_no"]], key, "column_no")
        .agg(
            F.sum("part.n").alias("n"),
            F.min("part.least").alias("min_value"),
            F.max("part.greatest").alias("max_value"),
            expr(f"kll_merge_agg_double(part.sketch, {_SKETCH_SIZE}) AS sketch"),
        )
        .withColumn("estimates", estimates)
        .withColumns(
            {
                name: get("estimates", index)
                for index, name in enumerate(quantiles.QUARTILES)
            }
        )
        .select(
            key,
            quantiles.column_name(columns),
            "n",
            "min_value",
            *quantiles.QUARTILES,
            "max_value",
        )
    )


def sample_skewness(
    n: Column, population_skewness: Column, is_constant: Column
) -> Column:
    """Return bias-corrected skewness: null for fewer than three values, 0 if all values are equal."""
    corrected = population_skewness * sqrt(n.cast("double") * (n - 1)) / (n - 2)
    return when(n < 3, None).when(is_constant, 0.0).otherwise(corrected)


def rank_by_skewness(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's sample skewness and its rank (``place``), most right-skewed first."""
    n = count("value")
    window = Window.partitionBy(*keys).orderBy(
        desc_nulls_last("skewness"), "column_name"
    )
    return (
        quantiles.unpivot_columns(df, keys, columns, keep_nulls=True)
        .groupBy(*keys, "column_no")
        .agg(
            n.alias("n"),
            sample_skewness(
                n, skewness("value"), F.min("value") == F.max("value")
            ).alias("skewness"),
        )
        .select(*keys, quantiles.column_name(columns), "n", "skewness")
        .withColumn("place", row_number().over(window))
    )
