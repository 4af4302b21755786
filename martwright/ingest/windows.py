"""Incrementally extract a mutable table in overlapping windows of its update timestamp.

A row can be committed some time after its update timestamp, so each window starts before the
watermark. Rows in the overlap are ingested twice, and staging keeps the latest version.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_literal
from martwright.sources.raw import with_load_time
from martwright.sources.tables import Table


@dataclass(frozen=True)
class ExtractTimeBounds:
    """Time bounds for an incremental extract.

    ``replica_time`` is the time of the last transaction replayed by the source replica; reading
    past it would advance the watermark beyond rows that have not been replicated yet.
    ``first_mark`` is the initial watermark for a new table.
    """

    run_time: datetime
    replica_time: datetime
    first_mark: datetime | None = None
    overlap: timedelta = timedelta(minutes=30)
    longest_window: timedelta = timedelta(hours=96)

    def __post_init__(self):
        if self.longest_window <= self.overlap:
            raise ValueError(
                "A window must be longer than the overlap, or the mark never moves."
            )

    @property
    def horizon(self) -> datetime:
        """The latest time up to which the source is complete."""
        return min(self.run_time, self.replica_time)

    def window_after(self, watermark: datetime) -> tuple[datetime, datetime]:
        """Return the inclusive start and end of the next extraction window."""
        start = watermark - self.overlap
        end = min(start + self.longest_window, self.horizon)
        if end < start:
            raise ValueError(
                f"The window from {start} would end before it begins, at {end}."
            )
        return start, end


def get_watermark(landing: Table) -> datetime | None:
    """Return the time up to which a table has been extracted, or None for a new table."""
    watermark = landing.progress().get("mark")
    return watermark and datetime.fromisoformat(watermark)


def land_next_window(
    source: DataFrame, updated_at: str, landing: Table, bounds: ExtractTimeBounds
) -> datetime:
    """Append the next window's rows and return the new watermark, which is committed with them.

    Run 0 of a new table is the initial load of everything older than the first window.
    """
    watermark = get_watermark(landing)
    update_time = F.col(updated_at)
    if watermark is None:
        run_num = 0
        watermark = bounds.first_mark or bounds.horizon
        predicate = update_time < timestamp_literal(bounds.window_after(watermark)[0])
    else:
        run_num = landing.progress().get("run_number", 0) + 1
        start, watermark = bounds.window_after(watermark)
        predicate = update_time.between(
            timestamp_literal(start), timestamp_literal(watermark)
        )
    df = source.filter(predicate).withColumn("run_number", F.lit(run_num))
    landing.append(
        with_load_time(df, bounds.run_time), {"mark": watermark, "run_number": run_num}
    )
    return watermark


def catch_up(
    source: DataFrame, updated_at: str, landing: Table, bounds: ExtractTimeBounds
) -> None:
    """Extract successive windows until the stored watermark reaches ``bounds.horizon``."""
    if get_watermark(landing) is None:
        land_next_window(source, updated_at, landing, bounds)
    # The initial load ends before its watermark, so at least one incremental window must follow.
    while (
        get_watermark(landing) != bounds.horizon
        or landing.progress().get("run_number") == 0
    ):
        land_next_window(source, updated_at, landing, bounds)
