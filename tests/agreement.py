"""Helpers for comparing a job's output with its equivalent SQL, run in DuckDB on the same files."""

from collections.abc import Callable
from concurrent.futures import Executor, Future
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from martwright.equivalent_sql import equivalent_sql


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match in any row order (float tolerance 1e-9)."""
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    min_rows = min(len(actual), len(expected))
    actual_sorted = _sort_table(actual)[:min_rows]
    expected_sorted = _sort_table(expected)[:min_rows]
    row_matches = np.all(
        [
            _values_equal(a, b)
            for a, b in zip(actual_sorted.columns, expected_sorted.columns)
        ],
        axis=0,
    )
    first_diff = np.flatnonzero(~row_matches)[:1]
    assert row_matches.all() and len(actual) == len(expected), (
        f"{len(actual)} rows against {len(expected)} expected; "
        f"first difference: {actual_sorted.take(first_diff).to_pylist()} != {expected_sorted.take(first_diff).to_pylist()}"
    )


def assert_matches_sql(
    job: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> int:
    """Assert that a job's output matches its equivalent SQL, and return the row count."""
    actual = job(spark, data_dir).toArrow()
    assert_same_rows(actual, run_sql(equivalent_sql(job), data_dir))
    return len(actual)


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{column.name} {column.type}" for column in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    return table.sort_by([(column.name, "ascending") for column in sort_columns])


def _values_equal(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(a.type):
        is_equal = np.isclose(a.to_numpy(), b.to_numpy(), rtol=1e-9, atol=1e-9)
    else:
        is_equal = pc.equal(a, b).fill_null(False).to_numpy()
    return is_equal | (a.is_null().to_numpy() & b.is_null().to_numpy())


def submit_selected_checks(
    request, pool: Executor, check: Callable
) -> dict[str, Future]:
    """Submit ``check`` for each selected test in the module that uses the requesting fixture.

    On tiny tables, Spark planning and scheduling dominate runtime, so running jobs concurrently
    makes the suite a few times faster. Each test then waits on its own future, keyed by node ID.
    """
    return {
        item.nodeid: pool.submit(check, **item.callspec.params)
        for item in request.session.items
        if item.path == request.path and request.fixturename in item.fixturenames
    }
