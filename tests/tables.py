"""Building small tables for tests, and reading results back."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.session import create_local_df
from martwright.sources.raw import SCHEMAS


def create_df(schema: str, *rows: Sequence) -> DataFrame:
    """A table of tuples."""
    return create_local_df(SparkSession.active(), rows, schema)


def _to_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def raw(name: str, *rows: Mapping) -> DataFrame:
    """A raw table in which the columns that a row leaves out are null."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(name, rows), SCHEMAS[name]
    )


def write_raw_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write a folder of raw tables; those that aren't given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """All rows, or some of their columns, sorted with nulls first."""
    found = (rows.select(*columns) if columns else rows).collect()
    return sorted(
        map(tuple, found), key=lambda row: [(value is not None, value) for value in row]
    )


def with_read_failure(rows: DataFrame) -> DataFrame:
    """The same table, except that any job that reads it dies."""
    return rows.where(F.assert_true(F.rand() > 1, "The job was stopped.").isNull())


def get_final_physical_plan(rows: DataFrame) -> str:
    """Run a query and return its physical plan as adaptive execution left it."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(values: Mapping[str, str]) -> Iterator[None]:
    """Change session settings for the length of a block."""
    conf = SparkSession.active().conf
    before = {key: conf.get(key) for key in values}
    for key, value in values.items():
        conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            conf.set(key, value)
