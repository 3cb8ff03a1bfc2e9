"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import json
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame

from shelfspark.sources.schemas import INPUTS

# The two engines may serialize the same JSON value differently.
JSON_COLUMNS = {"raw", "raw_search", "raw_details"}

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def run_sql(data_dir: Path | str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in an in-process DuckDB with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in INPUTS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection.sql(sql)


def sql_records(data_dir: Path | str, sql: str) -> list[dict[str, Any]]:
    return run_sql(data_dir, sql).to_arrow_table().to_pylist()


def records(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def assert_equals_sql(df: DataFrame, data_dir: Path | str, sql: str) -> None:
    """Assert that column names, column order, types and rows match the DuckDB result."""
    expected = run_sql(data_dir, sql)
    expected_types = [SPARK_TYPES[str(column_type)] for column_type in expected.types]
    assert df.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{df.dtypes} are not {expected_types}"
    assert_same_records(records(df), expected.to_arrow_table().to_pylist())


def assert_same_records(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the records are equal as multisets, with a relative tolerance for floats."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(_sort_records(actual), _sort_records(expected)):
        if actual_row != expected_row:
            approx_row = {
                name: (
                    pytest.approx(value, rel=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for name, value in expected_row.items()
            }
            assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def _sort_records(rows: list[dict]) -> list[dict]:
    normalized = [
        {name: _plain(name, value) for name, value in sorted(row.items())}
        for row in rows
    ]
    return sorted(normalized, key=_sort_key)


def _plain(column: str, value: Any) -> Any:
    if column in JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
    return value.timestamp().hex() if hasattr(value, "timestamp") else value


def _sort_key(row: dict) -> tuple[str, list[float]]:
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_floats), [
        round(value, 6) for value in row.values() if isinstance(value, float)
    ]
