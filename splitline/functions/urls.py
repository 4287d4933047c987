"""Column expressions for building result-site URLs from templates and extracting keys from them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    create_map,
    instr,
    lit,
    regexp_extract_all,
    substr,
    transform,
    try_element_at,
    when,
)

from splitline.functions.conditions import regexp_extract_or_null


def extract_gender(url: Column) -> Column:
    """Extract the gender code, which is the character before the first ``&num``."""
    position = instr(url, "&num")
    return when(position > 1, substr(url, position - 1, lit(1)))


def extract_runner_id(url: Column) -> Column:
    """Extract the text between the first ``idp=`` and the next ``&``, or null if it is empty or unterminated."""
    return regexp_extract_or_null(url, r"(?s)\A(?>.*?idp=)([^&]++)&")


def extract_year(url: Column) -> Column:
    """Extract the year from the first path segment of exactly four digits."""
    return regexp_extract_or_null(url, r"/(\d{4})/").cast("int")


def fill_template(template: Column, values: Sequence[Column]) -> Column:
    """Replace ``{0}``, ``{1}``, ... with the given values. Placeholders inside a value are not expanded."""
    pairs = [
        (lit(f"{{{position}}}"), value.cast("string"))
        for position, value in enumerate(values)
    ]
    lookup_map = create_map(*(column for pair in pairs for column in pair))
    tokens = regexp_extract_all(template, lit(r"\{\d\}|[^{]+|\{"), 0)
    substituted = transform(
        tokens,
        lambda token: coalesce(
            when(token.startswith("{"), try_element_at(lookup_map, token)), token
        ),
    )
    return array_join(substituted, "")
