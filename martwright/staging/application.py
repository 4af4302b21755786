"""Current state of the application database's tables, from their extracts and full snapshots."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import month_of, month_start
from martwright.functions.rules import any_of
from martwright.operators.dedupe import latest_per_key

VERSION_ORDER = ("updated_at", "_uploaded_at")
FREE_PLAN, TRIAL_PLAN = "free", "trial"
PAID_PLANS = ("premium", "ultimate")
BLOCKED_STATES = ("blocked", "banned")
THREAD_KEY = ("noteable_type", "noteable_id")


def current_rows(extracts: DataFrame) -> DataFrame:
    """Return the latest version of each id across overlapping extracts, in any arrival order."""
    return latest_per_key(extracts, ["id"], VERSION_ORDER)


def deduplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate an immutable table, such as notes or pings, by id."""
    return rows.dropDuplicates(["id"])


def get_user_comments(notes: DataFrame) -> DataFrame:
    """Return deduplicated non-system notes. Filters on ``created_at`` are still pushed down."""
    return notes.filter(~F.col("is_system")).dropDuplicates(["id", "created_at"])


def snapshot_date_suffix() -> Column:
    """Extract the yyyyMMdd suffix of a snapshot's task name. The prefix is not chronological."""
    return F.substring("_task_instance", -8, 8)


def snapshot_date() -> Column:
    """Return the date on which a full snapshot was taken."""
    suffix = snapshot_date_suffix()
    return F.make_date(suffix.substr(1, 4), suffix.substr(5, 2), suffix.substr(7, 2))


def list_snapshot_dates(copies: DataFrame) -> list[date]:
    """Return the snapshot dates in ascending order, collecting one value per date."""
    suffixes = copies.select(snapshot_date_suffix()).distinct().collect()
    return sorted(datetime.strptime(suffix, "%Y%m%d").date() for (suffix,) in suffixes)


def list_month_end_dates(copies: DataFrame) -> list[date]:
    """Return the last snapshot date of each month."""
    return list({month_start(day): day for day in list_snapshot_dates(copies)}.values())


def filter_snapshots_by_date(copies: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter to the snapshots taken on the given dates.

    Parquet checks ``endswith`` against its dictionaries, so row groups of other dates are skipped.
    """
    suffixes = [f"{day:%Y%m%d}" for day in dates]
    return copies.filter(any_of(map(F.col("_task_instance").endswith, suffixes)))


def get_daily_snapshots(
    copies: DataFrame, dates: Sequence[date] | None = None
) -> DataFrame:
    """Return one row per id and ``copy_day``, keeping the latest upload if a load was restarted."""
    if dates is not None:
        copies = filter_snapshots_by_date(copies, dates)
    snapshots_df = copies.withColumn("copy_day", snapshot_date())
    return latest_per_key(snapshots_df, ["id", "copy_day"], ["_uploaded_at"])


def get_month_end_snapshots(copies: DataFrame) -> DataFrame:
    """Return one row per id and ``snapshot_month``, from the month's last snapshot."""
    month_end_df = get_daily_snapshots(copies, list_month_end_dates(copies))
    return month_end_df.withColumn("snapshot_month", month_of("copy_day"))


def newest_copy(copies: DataFrame) -> DataFrame:
    """Return one row per id from the latest snapshot date."""
    return latest_per_key(
        filter_snapshots_by_date(copies, list_snapshot_dates(copies)[-1:]),
        ["id"],
        ["_uploaded_at"],
    )
