"""Data profiling for newly loaded tables: null counts, label frequencies, and the first and last runners."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_and,
    col,
    count_distinct,
    desc,
    desc_nulls_first,
    expr,
    inline,
    lpad,
    row_number,
    when,
)

from splitline.course import LABEL_COLUMNS
from splitline.operators.hints import broadcast_if_small
from splitline.operators.ranking import with_row_numbers


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type, row count and null count per edition, using a single aggregation."""
    column_stats = ", ".join(
        f"struct('{name}' AS column_name, '{data_type}' AS data_type, count(`{name}`) AS n_non_null)"
        for name, data_type in df.dtypes
        if name != "edition_id"
    )
    return (
        df.groupBy("edition_id")
        .agg(F.count("*").alias("n_rows"), expr(f"array({column_stats}) AS columns"))
        .select("edition_id", "n_rows", inline("columns"))
        .selectExpr(
            "edition_id",
            "column_name",
            "data_type",
            "n_rows",
            "n_non_null",
            "n_rows - n_non_null AS n_null",
        )
    )


def count_label_values(runners: DataFrame) -> DataFrame:
    """Count each value of the four label columns per race, including null, and rank by descending frequency.

    Raw labels are free text with unbounded cardinality, so the ranking is distributed across tasks.
    """
    label_counts = (
        runners.unpivot(
            ["race", "edition_id"], list(LABEL_COLUMNS), "column_name", "raw_value"
        )
        .groupBy("race", "column_name", "raw_value")
        .agg(
            F.count("*").alias("n_rows"),
            count_distinct("edition_id").alias("n_editions"),
        )
    )
    ranked = with_row_numbers(
        label_counts,
        ["race", "column_name"],
        [desc("n_rows"), asc_nulls_last("raw_value")],
    )
    return ranked.selectExpr(
        "race",
        "column_name",
        "int(place) AS place",
        "raw_value",
        "n_rows",
        "n_editions",
    )


def first_and_last_by_bib(runners: DataFrame, count: int = 5) -> DataFrame:
    """Return the first and last ``count`` runners of each edition, with their ``place`` in bib order.

    Bibs are compared numerically in editions where all of them are numeric. This avoids a full sort
    of each edition: each task emits only its local first and last rows.
    """
    edition_stats = runners.groupBy("edition_id").agg(
        F.count("*").alias("n_rows"),
        bool_and(col("run_no").rlike(r"\A\d{1,18}\z")).alias("is_numeric"),
    )
    bib = when(col("is_numeric"), lpad("run_no", 18, "0")).otherwise(col("run_no"))
    with_sort_key = runners.join(
        broadcast_if_small(edition_stats), "edition_id"
    ).withColumn("bib", bib)

    def get_top_n(*order_by: Column) -> DataFrame:
        position = row_number().over(
            Window.partitionBy("edition_id").orderBy(*order_by)
        )
        return with_sort_key.withColumn("position", position).filter(
            col("position") <= count
        )

    head = get_top_n(asc_nulls_last("bib"), asc("row_id")).withColumn(
        "place", col("position").cast("long")
    )
    tail = get_top_n(desc_nulls_first("bib"), desc("row_id")).withColumn(
        "place", expr("n_rows + 1 - position")
    )
    return head.union(tail.filter(col("place") > count)).select(
        "edition_id", "place", "row_id", "run_no", "idp"
    )
