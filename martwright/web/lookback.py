"""A rolling table of structured events, loaded insert-only from a short lookback window."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import month_of, month_start, timestamp_literal
from martwright.functions.payloads import prevent_filter_pushdown
from martwright.operators.dedupe import deduplicate_by_key
from martwright.operators.incremental import get_runs_to_replay
from martwright.operators.partitions import delete_before
from martwright.sources.raw import RawTables
from martwright.sources.tables import Table, Warehouse
from martwright.staging.tracker import reported_time

RETENTION_DAYS = 400
LOOKBACK_DAYS = 30
EVENT_DETAIL_COLUMNS = ("domain_sessionid", "se_category", "se_action", "se_label")


def insert_new_events(events: DataFrame, table: Table, run_date: date) -> None:
    """Append the lookback window's new events as of 00:00 on ``run_date``, then delete expired rows.

    The run date is committed with the rows, so rerunning that date or an earlier one adds nothing.
    """
    if str(run_date) > table.progress().get("last_run", ""):
        table.append(_find_new_events(events, table, run_date), {"last_run": run_date})
    delete_before(table, "event_at", run_date - timedelta(days=RETENTION_DAYS))


def _find_new_events(events: DataFrame, table: Table, run_date: date) -> DataFrame:
    """Return recent, deduplicated events that have not been loaded yet.

    Only existing ids in the lookback window are compared, so the anti join doesn't grow with the table.
    """
    is_first_run = not table.exists()
    window_start = run_date - timedelta(
        days=RETENTION_DAYS if is_first_run else LOOKBACK_DAYS
    )
    is_recent = F.col("event_at") >= timestamp_literal(window_start)
    is_uploaded = F.col("uploaded_at") <= timestamp_literal(run_date)
    recent_events = (
        events.filter((F.col("event_type") == "struct") & is_uploaded)
        .select(
            "event_id",
            prevent_filter_pushdown(reported_time()).alias("event_at"),
            *EVENT_DETAIL_COLUMNS
        )
        .filter(is_recent)
    )
    new_events = deduplicate_by_key(
        recent_events, ["event_id"], ["event_at", *EVENT_DETAIL_COLUMNS]
    )
    if not is_first_run:
        existing_events = table.read().filter(
            is_recent & (F.col("event_month") >= month_start(window_start))
        )
        new_events = new_events.join(existing_events, "event_id", "left_anti")
    metadata_columns = {
        "loaded_on": F.lit(run_date),
        "event_month": month_of("event_at"),
    }
    return new_events.withColumns(metadata_columns)


def structured_events_lookback(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    earlier_runs: Sequence[date] = (date(2023, 12, 15), date(2024, 1, 8)),
) -> DataFrame:
    """Maintain the rolling 400-day event table, replaying ``earlier_runs`` first if it is new."""
    events = RawTables(spark, data_dir)["web_events"]
    table = Warehouse(spark, warehouse).table(
        "structured_events", partition_by="event_month"
    )
    for run_date in [*get_runs_to_replay(table, earlier_runs, as_of), as_of]:
        insert_new_events(events, table, run_date)
    return table.read().select("event_id", "loaded_on", "event_at")
