"""Helpers for comparing tables as multisets of rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from splitline.sources.schemas import TABLES


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def to_records(table: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def to_pandas_by_row_id(df: DataFrame):
    return df.toPandas().set_index("row_id").sort_index()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables match, ignoring row order but not column order. Floats may differ by ``tolerance``."""
    actual, expected = (
        sorted(to_records(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} are not {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows are not {len(expected)}"


def _sort_key(row: dict) -> tuple:
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        round(value, 4) for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
