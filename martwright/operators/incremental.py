"""Incremental loads whose cost scales with the batch rather than the target table.

This requires partitions derived from the key, and a stored high-water mark that avoids a scan.
"""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName
from martwright.functions.dates import timestamp_literal
from martwright.session import materialize_with_metrics
from martwright.sources.tables import PartitionValue, Progress, Table

HIGH_WATER_MARK_KEY = "high_water_mark"


class IncrementalBatch(NamedTuple):
    """A materialized batch, its partitions, and the progress metadata to commit with it."""

    rows: DataFrame
    partitions: list[PartitionValue]
    progress: Progress


def materialize_batch(
    rows: DataFrame, partition_col: str, watermark_col: str | None = None
) -> IncrementalBatch:
    """Materialize a batch. The maximum of ``watermark_col`` becomes the high-water mark."""
    max_timestamp = F.max(watermark_col or F.lit(None)).cast("string")
    materialized, (partitions, watermark) = materialize_with_metrics(
        rows, F.collect_set(partition_col), max_timestamp
    )
    return IncrementalBatch(
        materialized,
        list(partitions or ()),
        {HIGH_WATER_MARK_KEY: watermark} if watermark else {},
    )


def get_high_water_mark(table: Table) -> Column:
    """Return the table's stored high-water mark, or the minimum timestamp if there is none."""
    return timestamp_literal(
        datetime.fromisoformat(table.progress().get(HIGH_WATER_MARK_KEY, str(date.min)))
    )


def id_range(key: ColumnOrName) -> Column:
    """Return a range partition for increasing ids, so that a batch touches only the last few.

    Ranges span a million ids at first and grow to 1% of the id value, so even the sparsest ids
    produce no more than a few thousand partitions.
    """
    return F.floor(F.signum(key) * 100 * F.log1p(F.abs(F.try_divide(key, F.lit(1e8)))))


def get_runs_to_replay(
    table: Table, run_dates: Sequence[date], today: date = date.max
) -> list[date]:
    """Return the past run dates to replay to bootstrap a new table, or none if it exists."""
    return (
        []
        if table.exists()
        else [run_date for run_date in run_dates if run_date < today]
    )
