"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            files = (
                table_path / "**" / "*.parquet" if table_path.is_dir() else table_path
            )
            source = f"read_parquet('{files}', hive_partitioning = false)"
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM {source}")
        return connection.sql(sql).to_arrow_table()


def to_sorted_dicts(data: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dicts in a deterministic order, with timestamps as naive UTC datetimes."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    records = [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]
    float_columns = {
        field.name for field in table.schema if pa.types.is_floating(field.type)
    }
    sort_columns = sorted(table.column_names, key=lambda name: name in float_columns)
    return sorted(
        records, key=lambda row: _nulls_first_key(row[name] for name in sort_columns)
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the given columns (all by default) as sorted tuples."""
    records = to_sorted_dicts(df.select(*columns or df.columns))
    return sorted((tuple(row.values()) for row in records), key=_nulls_first_key)


def get_single_row(df: DataFrame) -> dict:
    """Return the only row of a DataFrame."""
    (row,) = to_sorted_dicts(df)
    return row


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _get_column_types(actual_table) == _get_column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for left, right in zip(
        to_sorted_dicts(actual_table), to_sorted_dicts(expected_table)
    ):
        assert all(
            _is_close(left[name], right[name]) for name in left
        ), f"{left} != {right}"


def _nulls_first_key(values: Iterable[object]) -> list[tuple]:
    return [(value is not None, value) for value in values]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-11)
    return left == right
