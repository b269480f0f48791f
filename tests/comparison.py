"""Helpers for comparing a DataFrame with a DuckDB query over the same input tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, with timestamps in UTC."""
    return list(zip(*(column.to_pylist() for column in frame.toArrow().columns)))


def sort_rows(rows: list[tuple]) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""
    return sorted(
        rows,
        key=lambda row: [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=0) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``frame`` has the same column names, types and rows as the result of ``sql``."""
    sql_schema = [
        (name, dtype.lower())
        for name, dtype, *_ in sql_rows(f"DESCRIBE {sql}", data_dir)
    ]
    assert frame.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in sql_schema
    ]
    assert_same_rows(rows_of(frame), sql_rows(sql, data_dir))
