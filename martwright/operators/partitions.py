"""Maintenance of tables that are partitioned by month."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import month_start, timestamp_literal
from martwright.session import get_shared_dir
from martwright.sources.files import HadoopFileSystem
from martwright.sources.tables import Table


@contextmanager
def staged_by_month(rows: DataFrame, month: str) -> Iterator[Table]:
    """Write rows once to a temporary staging table, so each step reads only its own months."""
    spark = rows.sparkSession
    shared_dir = get_shared_dir(rows.sparkSession)
    with HadoopFileSystem(spark, shared_dir).staging_folder(shared_dir) as staging_dir:
        yield Table(spark, staging_dir, month).preclustered().replace(rows)


def backfill_months(
    table: Table,
    build_rows: Callable[[Sequence[date]], DataFrame],
    months: Sequence[date],
    months_per_step: int = 6,
) -> None:
    """Overwrite the partitions for ``months`` in steps, leaving all others unchanged.

    Each step commits the list of pending months, so an interrupted backfill resumes when rerun
    with the same ``months``. Rerunning a completed backfill rebuilds all of them.
    """
    requested = [str(month) for month in sorted(months)]
    saved_progress = table.progress()
    pending = (
        saved_progress.get("backfill") == requested
        and saved_progress["backfill_pending"]
    ) or requested
    while True:
        step_months = [date.fromisoformat(month) for month in pending[:months_per_step]]
        pending = pending[months_per_step:]
        progress = {"backfill": requested, "backfill_pending": pending}
        table.replace_partitions(build_rows(step_months), step_months, progress)
        if not pending:
            return


def delete_before(table: Table, time_col: str, cutoff_date: date) -> None:
    """Delete the rows dated before ``cutoff_date``. Only the cutoff month is rewritten."""
    cutoff_month = month_start(cutoff_date)
    table.expire_before(cutoff_month)
    if cutoff_date > cutoff_month and cutoff_month in table.partitions():
        has_expired = F.col(time_col) < timestamp_literal(cutoff_date)
        table.replace_where(has_expired, table.read().limit(0))
