"""Centring and scaling of numeric columns, and one-hot encoding of categorical columns.

Scalers are fitted on the output of `quantiles.value_counts`, so several fits can share one scan.
Spark ML's scalers are avoided because they use approximate quartiles and the sample standard deviation.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    lit,
    sqrt,
    try_divide,
    when,
)

from splitline.functions.sql_text import sql_double_literal, sql_lookup_by_column_name
from splitline.operators import quantiles
from splitline.operators.distributions import sample_skewness

# Maximum number of features supported by Spark's GeneralizedLinearRegression.
MAX_LISTED_VALUES = 4096


def filter_by_column_name(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    quoted_names = ", ".join(f"'{name}'" for name in columns)
    return counts.filter(f"column_name IN ({quoted_names})")


def describe_columns(counts: DataFrame) -> dict[str, Row]:
    """Return each column's ``least``, ``greatest``, ``mean``, population standard ``deviation`` and sample ``skewness``."""
    by_column = counts.groupBy("column_name")
    means = dict(by_column.agg(expr("sum(weight * value) / sum(weight)")).collect())
    m2, m3 = (
        expr(f"sum(weight * pow(value - mean, {order})) / sum(weight)")
        for order in (2, 3)
    )
    is_constant = F.min("value") == F.max("value")
    stats_df = (
        counts.withColumn("mean", expr(sql_lookup_by_column_name(means)))
        .groupBy("column_name", "mean")
        .agg(
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
            when(is_constant, 0.0).otherwise(sqrt(m2)).alias("deviation"),
            sample_skewness(
                F.sum("weight"), try_divide(m3, m2**1.5), is_constant
            ).alias("skewness"),
        )
    )
    return {row.column_name: row for row in stats_df.collect()}


@dataclass(frozen=True)
class Scaler:
    """Scales each column as ``(value - centre) / scale``. Columns with no values at fit time become null."""

    centres: dict[str, float | None]
    scales: dict[str, float | None]

    @classmethod
    def robust(
        cls,
        counts: DataFrame,
        columns: Sequence[str],
        through: Callable[[str], Column] = col,
    ) -> "Scaler":
        """Fit a scaler using the median and interquartile range of the values transformed by ``through``."""
        quartiles = quantiles.compute_quartiles(
            filter_by_column_name(counts, columns), [], through
        ).collect()
        return cls._of(
            columns, {row.column_name: (row.q2, row.q3 - row.q1) for row in quartiles}
        )

    @classmethod
    def standard(cls, counts: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler using the mean and population standard deviation."""
        stats = describe_columns(filter_by_column_name(counts, columns))
        return cls._of(
            columns,
            {
                name: (row.mean if row.deviation else row.least, row.deviation)
                for name, row in stats.items()
            },
        )

    @classmethod
    def _of(
        cls, columns: Sequence[str], params: Mapping[str, tuple[float, float]]
    ) -> "Scaler":
        return cls(
            {name: params[name][0] if name in params else None for name in columns},
            {
                name: (params[name][1] or 1.0) if name in params else None
                for name in columns
            },
        )

    def __or__(self, other: "Scaler") -> "Scaler":
        return Scaler(self.centres | other.centres, self.scales | other.scales)

    def transform(self, df: DataFrame) -> DataFrame:
        return self._apply(df, "({name} - {centre}) / {scale}")

    def inverse(self, df: DataFrame) -> DataFrame:
        return self._apply(df, "{name} * {scale} + {centre}")

    def _apply(self, df: DataFrame, template: str) -> DataFrame:
        return df.withColumns(
            {
                name: expr(
                    template.format(
                        name=name,
                        centre=sql_double_literal(centre),
                        scale=sql_double_literal(self.scales[name]),
                    )
                )
                for name, centre in self.centres.items()
            }
        )


@dataclass(frozen=True)
class OneHot:
    """A one-hot encoder with one indicator per known category. Unseen values are encoded as all zeros.

    Intended for linear models, which already store a coefficient per category. Feature matrices use `CategoryTable`.
    """

    categories: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHot":
        """Collect each column's categories in code point order. Raises `ValueError` above `MAX_LISTED_VALUES` in total."""
        distinct_df = (
            df.unpivot([], list(columns), "column_name", "value").dropna().distinct()
        )
        if len(rows := distinct_df.head(MAX_LISTED_VALUES + 1)) > MAX_LISTED_VALUES:
            raise ValueError(
                f"{list(columns)} have more values than a linear model can take"
            )
        return cls(
            {
                name: sorted(row.value for row in rows if row.column_name == name)
                for name in columns
            }
        )

    def indicators(self) -> Column:
        """Return an array column of 0/1 indicators in ``categories`` order."""

        def encode_column(column: str) -> Column:
            # Pass the categories as a single literal to avoid growing the query plan and generated code.
            values = from_json(
                lit(json.dumps(self.categories[column])), "array<string>"
            )
            return F.transform(
                values, lambda value: value.eqNullSafe(col(column)).cast("int")
            )

        return concat(*map(encode_column, self.categories))
