"""Reproducible train, validation and test folds of exact sizes."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from splitline.operators.quantiles import values_at_ranks

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
_BUCKET_BITS = 16


@dataclass(frozen=True)
class Folds:
    """Assigns ``test_share`` of the rows to the test fold and ``validation_share`` of the rest to validation."""

    test_share: float = 0.2
    validation_share: float = 0.25
    seed: int = 17

    def __post_init__(self):
        if not (0 <= self.test_share < 1 and 0 <= self.validation_share < 1):
            raise ValueError("shares must be at least 0 and less than 1")

    def assign(self, df: DataFrame, stratify_by: str | None = None) -> DataFrame:
        """Add a ``fold`` column with each row's fold assignment. See `column`."""
        return df.withColumn("fold", self.column(df, stratify_by))

    def column(self, df: DataFrame, stratify_by: str | None = None) -> Column:
        """Return an expression that assigns each row to a fold.

        Test and validation sizes are rounded up, within each class of the 0/1 column ``stratify_by`` if given.

        Rows are assigned by a seeded hash of ``row_id``. The two hash cutoffs between the folds
        are found by rank selection, so the rows themselves are neither sorted nor shuffled, and
        the result is independent of row order and cluster size.
        """
        stratum = col(stratify_by).eqNullSafe(1) if stratify_by else isnotnull("row_id")
        row_hash = xxhash64(lit(self.seed), "row_id")
        n_test = _ceil_share_sql("n", self.test_share)
        n_validation = _ceil_share_sql(f"(n - {n_test})", self.validation_share)
        cutoffs_df = values_at_ranks(
            df.select(
                stratum.alias("stratum"),
                row_hash.alias("value"),
                lit(1).alias("weight"),
            ),
            ["stratum"],
            shiftright("value", 64 - _BUCKET_BITS),
            {TEST: expr(n_test), VALIDATION: expr(f"{n_test} + {n_validation}")},
        )
        holdout_cases = (
            when((stratum == cutoffs.stratum) & (row_hash <= cutoffs[fold]), fold)
            for cutoffs in cutoffs_df.collect()
            for fold in (TEST, VALIDATION)
        )
        return coalesce(*holdout_cases, lit(TRAIN))


def _ceil_share_sql(count_sql: str, share: float) -> str:
    """Build SQL for ``ceil(count * share)`` in integer arithmetic, since floating-point error could add a row."""
    ratio = Fraction(share).limit_denominator(1_000_000)
    return f"(({count_sql} * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator})"
