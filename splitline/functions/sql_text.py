"""Helpers for building expressions as SQL strings.

Every Column operation in Python is a call into the JVM. An expression repeated over thirty
columns is much faster to build as a single SQL string, and just as readable.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sql_array(expressions: Iterable[str]) -> Column:
    return expr(f"array({', '.join(expressions)})")


def sql_double_literal(value: float | None) -> str:
    """Return a SQL double literal that round-trips without loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def sql_lookup_by_column_name(values: Mapping[str, float | None]) -> str:
    """Return SQL that looks up each row's ``column_name`` in ``values``. Missing keys yield null."""
    pairs = ", ".join(
        f"'{name}', {sql_double_literal(value)}" for name, value in values.items()
    )
    return (
        f"try_element_at(map({pairs}), column_name)"
        if values
        else sql_double_literal(None)
    )
