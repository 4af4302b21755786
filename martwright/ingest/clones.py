"""Combine dated table clones into a single rollup table, handling schema drift."""

import re
from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from martwright.session import run_concurrently
from martwright.sources.files import HadoopFileSystem
from martwright.sources.tables import Table

SNAPSHOT_DATE = "snapshot_date"


def find_clones(
    spark: SparkSession, base_dir: str, table_name: str, since: date | None = None
) -> dict[date, str]:
    """Return the paths of Parquet directories named ``TABLE_yyyyMMdd``, keyed by ascending date."""
    pattern = re.compile(rf"{re.escape(table_name)}_([0-9]{{8}})")
    paths = {
        datetime.strptime(match[1], "%Y%m%d").date(): f"{base_dir}/{name}"
        for name in HadoopFileSystem(spark, base_dir).names(base_dir)
        if (match := pattern.fullmatch(name))
    }
    return {day: path for day, path in paths.items() if since is None or day >= since}


def merge_column_types(dfs: Iterable[DataFrame]) -> dict[str, DataType]:
    """Merge the schemas of DataFrames ordered oldest first, keeping each column's latest type."""
    return {field.name: field.dataType for df in dfs for field in df.schema}


def _conform_to_schema(rows: DataFrame, types: dict[str, DataType]) -> DataFrame:
    columns = set(rows.columns)
    return rows.select(
        *[
            (rows[c] if c in columns else F.lit(None)).cast(t).alias(c)
            for c, t in types.items()
        ]
    )


def roll_up_clones(
    base_dir: str, table_name: str, rollup: Table, since: date | None = None
) -> list[date]:
    """Load missing clones into a table partitioned by ``snapshot_date`` and return their dates.

    Existing rows are rewritten only if a newer clone has changed the type of an existing column.
    """
    spark = rollup.spark
    loaded_dates = rollup.partitions()
    clone_paths = find_clones(spark, base_dir, table_name, since)
    new_paths = {
        day: path for day, path in clone_paths.items() if day not in loaded_dates
    }
    if not new_paths:
        return []

    def read_clone(day: date) -> DataFrame:
        return spark.read.parquet(new_paths[day]).withColumn(SNAPSHOT_DATE, F.lit(day))

    clone_dfs = run_concurrently(spark, read_clone, new_paths)
    existing_by_date = {loaded_dates[-1]: rollup.read()} if loaded_dates else {}
    dfs_by_date = dict(zip(new_paths, clone_dfs)) | existing_by_date
    types = merge_column_types(dfs_by_date[day] for day in sorted(dfs_by_date))
    has_type_changes = (
        not merge_column_types(existing_by_date.values()).items() <= types.items()
    )
    dfs_to_write = dfs_by_date.values() if has_type_changes else clone_dfs
    write = rollup.replace if has_type_changes else rollup.append
    write(
        reduce(DataFrame.union, [_conform_to_schema(df, types) for df in dfs_to_write])
    )
    return list(new_paths)
