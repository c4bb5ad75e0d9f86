"""Helpers that compare results as multisets of rows, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from skywake.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables present in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    left, right = (sorted(_rows(table), key=_sort_key) for table in (actual, expected))
    mismatches = [(a, b) for a, b in zip(left, right) if not _is_close(a, b)]
    assert len(left) == len(
        right
    ), f"{len(left)} rows, not {len(right)}: {mismatches[:2]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} rows differ: {mismatches[:2]}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the SQL query's result."""
    expected = run_sql(sql, data_dir)
    result = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert result.column_names == expected.column_names
    for field, sql_field in zip(result.schema, expected.schema):
        type_id_only = pa.types.is_nested(field.type) or pa.types.is_timestamp(
            field.type
        )
        assert (
            field.type.id == sql_field.type.id
            if type_id_only
            else field.type == sql_field.type
        ), field.name
    assert_same_rows(result, expected)


def _rows(table: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return [
        _normalize_value(row)
        for row in (table if isinstance(table, list) else table.to_pylist())
    ]


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return 2, tuple(map(_sort_key, value))
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.11g}"))
    return 2, value


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
