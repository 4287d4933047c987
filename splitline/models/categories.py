"""One-hot encoding at any cardinality. Category values stay in a DataFrame and are never collected to the driver."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import ArrayType

from splitline.functions.sql_text import sql_array
from splitline.operators.hints import broadcast_if_small
from splitline.operators.ranking import with_row_numbers


@dataclass(frozen=True)
class CategoryTable:
    """A lookup ``table`` mapping each (``column_no``, ``value``) to its ``position`` among ``size`` indicators.

    Nulls and unseen values set no indicator.
    """

    columns: list[str]
    table: DataFrame
    size: int

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CategoryTable":
        """Index the distinct non-null values, ordered by column and then by code point."""
        exploded = df.select(
            lit(0).alias("whole"),
            posexplode(array(*columns)).alias("column_no", "value"),
        )
        indexed = with_row_numbers(
            exploded.dropna().distinct(), ["whole"], ["column_no", "value"]
        )
        table = broadcast_if_small(
            indexed.selectExpr("column_no", "value", "int(place - 1) AS position")
        )
        return cls(list(columns), table, table.count())

    def without(self, column: str, value: str) -> "CategoryTable":
        """Return the table without the given category's indicator, decrementing later positions."""
        dropped_row = self._of(column).filter(col("value") == value).first()
        if dropped_row is None:
            return self
        shifted_position = expr(f"position - int(position > {dropped_row.position})")
        table = self.table.filter(col("position") != dropped_row.position).withColumn(
            "position", shifted_position
        )
        return replace(self, table=table, size=self.size - 1)

    def names(self) -> DataFrame:
        """Return the ``position`` and ``name`` (e.g. gender_W) of each indicator."""
        column_name = lit(self.columns)[col("column_no")]
        return self.table.select(
            "position", concat_ws("_", column_name, "value").alias("name")
        )

    def with_positions(self, df: DataFrame) -> DataFrame:
        """Add ``positions``, the ascending indices of each row's active indicators. Requires one join per column."""
        position_cols = [f"_position_{i}" for i in range(len(self.columns))]
        for column, position_col in zip(self.columns, position_cols):
            lookup = self._of(column).selectExpr(
                "value AS _value", f"position AS {position_col}"
            )
            df = df.join(lookup, col(column) == col("_value"), "left").drop("_value")
        return df.withColumn("positions", array_compact(sql_array(position_cols))).drop(
            *position_cols
        )

    def indicators(self) -> Column:
        """Expand ``positions`` into a dense 0/1 array. The per-row cost grows with the number of categories."""
        return expr(
            f"transform(array_repeat(0, {self.size}), (_, i) -> int(array_contains(positions, i)))"
        )

    def _of(self, column: str) -> DataFrame:
        return self.table.filter(col("column_no") == self.columns.index(column))


@dataclass(frozen=True)
class FeatureLayout:
    """A model's feature order: leading numeric columns, one-hot indicators, then trailing numeric columns."""

    before: list[str]
    categories: CategoryTable
    after: list[str]

    def names(self) -> DataFrame:
        """Return the ``position`` and ``name`` of each feature."""
        indicators = self.categories.names().withColumn(
            "position", col("position") + len(self.before)
        )
        positions = concat(*self._numeric_positions())
        names = lit(self.before + self.after).cast("array<string>")
        single_row_df = indicators.sparkSession.range(1, numPartitions=1)
        return indicators.union(
            single_row_df.select(inline(arrays_zip(positions, names)))
        )

    def with_features(self, df: DataFrame, sparse: bool = False) -> DataFrame:
        """Add ``features`` as an array or, if ``sparse``, as a Spark ML sparse vector with nulls encoded as NaN.

        The per-row cost of a sparse vector depends on the number of input columns, not the number of categories.
        """
        before, after = (
            sql_array(f"double({name})" for name in names)
            for names in (self.before, self.after)
        )
        if sparse:
            before_indices, after_indices = self._numeric_positions()
            indices = concat(
                before_indices,
                transform("positions", lambda position: position + len(self.before)),
                after_indices,
            )
            values = concat(before, array_repeat(lit(1.0), F.size("positions")), after)
            features = _sparse_vector(
                len(self.before) + self.categories.size + len(self.after),
                indices,
                values,
            )
        else:
            features = concat(
                before, self.categories.indicators().cast("array<double>"), after
            )
        return (
            self.categories.with_positions(df)
            .withColumn("features", features)
            .drop("positions")
        )

    def _numeric_positions(self) -> tuple[Column, Column]:
        after_offset = len(self.before) + self.categories.size
        spans = range(len(self.before)), range(
            after_offset, after_offset + len(self.after)
        )
        return tuple(sql_array(map(str, span)).cast("array<int>") for span in spans)


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip (lossless for doubles), as Spark has no function to create one."""
    filled_values = transform(values, lambda value: coalesce(value, lit(float("nan"))))
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": indices,
        "values": filled_values,
    }
    vector_struct = struct(*(value.alias(name) for name, value in fields.items()))
    return from_json(to_json(array(vector_struct)), ArrayType(VectorUDT()))[0]
