"""Small combinators for conditions and lookups."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    expr,
    get,
    lit,
    regexp_extract_all,
    transform,
    try_element_at,
)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition. Null conditions are treated as false."""
    case_expr = F
    for label, condition in conditions.items():
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def lookup_value(
    key: Column, mapping: Mapping[str, str | float], otherwise: Column | None = None
) -> Column:
    """Look up ``key`` in ``mapping``, falling back to ``otherwise`` if given, or else to the key itself."""
    fallback = key if otherwise is None else otherwise
    if not mapping:
        return fallback
    lookup_map = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(lookup_map, key), fallback)


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Return a capture group from the first match, or null if there is no match. ``text`` is evaluated once."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it per array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def count_nulls_per_row(columns: Iterable[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return expr(" + ".join(f"int({column} IS NULL)" for column in columns))
