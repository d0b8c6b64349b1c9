"""Helpers for comparing results, ignoring row order and allowing a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickerpulse.plans import sql

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(name: str, data_dir: Path) -> duckdb.DuckDBPyRelation:
    """Run the named `plans.sql` query in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection.sql(sql.build_query(name))


def fetch_sql_records(name: str, data_dir: Path) -> list[dict]:
    result = run_sql(name, data_dir)
    return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_matches_sql(actual: DataFrame, name: str, data_dir: Path) -> int:
    """Assert that column names, types and rows match the named query, and return the row count."""
    expected = run_sql(name, data_dir)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, types))
    rows = expected.fetchall()
    assert_rows_equal(actual, rows)
    return len(rows)


def assert_rows_equal(actual: DataFrame | list, expected: DataFrame | list) -> None:
    got_rows, want_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for got, want in zip(got_rows, want_rows):
        assert _values_equal(got, want), f"\n     got {got}\nexpected {want}"
    assert len(got_rows) == len(
        want_rows
    ), f"unpaired rows: {(got_rows[len(want_rows):] or want_rows[len(got_rows):])[:3]}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(got, want) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(want, (tuple, list)):
        return len(got) == len(want) and all(map(_values_equal, got, want))
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-7, abs_tol=1e-11)
    return got == want
