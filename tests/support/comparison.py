"""Helpers for comparing job output with expected rows, ignoring row order and floating-point rounding."""

import math
from collections.abc import Callable, Iterable
from datetime import datetime, timezone

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from siltworks.plans.statements import build_job_sql
from tests.support.archives import COLUMNS


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, with timestamps that do not depend on the machine's time zone."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, comparing doubles within a relative or absolute `tolerance`."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted((tuple(map(_normalize_value, row)) for row in rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row and not (
            len(actual_row) == len(expected_row)
            and all(
                _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
            )
        ):
            raise AssertionError(
                f"{len(actual)} rows against {len(expected)}; found\n{actual_row}\nbut expected\n{expected_row}"
            )
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, job: Callable, archive: str) -> int:
    """Assert that a job's result matches its reference SQL run in DuckDB, and return the row count."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.register(name, pq.read_table(f"{archive}/{name}.parquet"))
        sql_result = connection.sql(build_job_sql(job))
        assert actual_df.columns == sql_result.columns
        expected = sql_result.fetchall()
    assert_same_rows(actual_df, expected)
    return len(expected)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return "NaN" if value != value else value


def _row_sort_key(row: tuple) -> list:
    return [
        (0,) if value is None else (1 + isinstance(value, str), value) for value in row
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
