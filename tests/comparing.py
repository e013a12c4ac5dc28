"""Helpers for comparing Spark results with DuckDB results over the same tables."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from doselake.sources.tables import SCHEMAS


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale such as ``sf0.01``; skip if not configured."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted rows, with timestamps converted to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (c.cast(_normalize_type(c.type)).to_pylist() for c in table.columns)
    return in_order(zip(*columns))


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since their final digits may differ."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_values, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with floats equal to nine digits."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = in_order(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"
    unmatched = actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :]
    assert (
        not unmatched
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}, such as {unmatched[0]}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str | Path) -> None:
    """Assert that ``actual`` has the same schema and rows as the result of ``sql``."""
    expected = run_sql(sql, data_dir)
    assert _normalized_schema(actual) == _normalized_schema(
        expected
    ), f"{_normalized_schema(actual)} is not {_normalized_schema(expected)}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def _normalized_schema(table: pa.Table) -> list[tuple]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _normalize_type(data_type: pa.DataType) -> pa.DataType:
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _is_close(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
