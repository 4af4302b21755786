"""The validated event table, built and backfilled by monthly partition."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import (
    month_list,
    month_of,
    month_start,
    timestamp_literal,
)
from martwright.functions.payloads import prevent_filter_pushdown, is_malformed_json
from martwright.functions.text import url_parameter
from martwright.operators.dedupe import drop_rows_with_duplicate_keys
from martwright.operators.partitions import backfill_months, staged_by_month
from martwright.sources.raw import RawTables
from martwright.sources.tables import Table, Warehouse
from martwright.staging import tracker

EVENT_TABLE = "valid_web_events"
NON_PRODUCTION_HOSTS = ("staging.example.com", "localhost")


def get_production_events(events: DataFrame) -> DataFrame:
    """Return production events from known trackers, adding ``event_at`` and ``event_month``."""
    is_production_browser = tracker.is_browser_event() & ~F.lower("page_urlhost").isin(
        *NON_PRODUCTION_HOSTS
    )
    return (
        events.filter(
            F.col("app_id").isNotNull()
            & (tracker.is_server_event() | is_production_browser)
        )
        .withColumn("reported_at", prevent_filter_pushdown(tracker.reported_time()))
        .filter(F.col("reported_at").isNotNull())
        .withColumn("event_at", tracker.corrected_time("reported_at"))
        .withColumn("event_month", month_of("event_at"))
    )


def unpack_events(events: DataFrame) -> DataFrame:
    """Flatten the contexts of production events and flag events with multiple web page contexts."""
    contexts = tracker.parse_contexts("id: string, namespace_id: bigint, plan: string")
    page_contexts = F.filter(
        "entries", lambda entry: entry["schema"] == tracker.WEB_PAGE_CONTEXT
    )
    standard_contexts = F.filter(
        "entries",
        lambda entry: entry["schema"].startswith(tracker.STANDARD_CONTEXT_PREFIX),
    )
    return (
        events.withColumn("entries", prevent_filter_pushdown(contexts))
        .withColumns(
            {"pages": page_contexts, "standard": F.get(standard_contexts, 0)["data"]}
        )
        .select(
            "event_month",
            "event_id",
            "event_at",
            "event_type",
            F.get("pages", 0)["data"]["id"].alias("web_page_id"),
            "standard.namespace_id",
            F.col("standard.plan").alias("plan_name"),
            url_parameter("page_urlquery", "utm_source").alias("utm_source"),
            is_malformed_json("unstruct_event").alias("is_bad_unstruct_event"),
            F.get("pages", 1).isNotNull().alias("has_several_pages"),
        )
    )


def drop_ambiguous_events(unpacked: DataFrame) -> DataFrame:
    """Drop events that have a duplicate id within their month or multiple web page contexts."""
    candidates = unpacked.filter(~F.col("has_several_pages")).drop("has_several_pages")
    return drop_rows_with_duplicate_keys(
        candidates, ["event_month", "event_id"], among=unpacked
    )


def rebuild_monthly_partitions(
    events: DataFrame,
    table: Table,
    months: Sequence[date] | None = None,
    months_per_step: int = 6,
) -> None:
    """Rebuild ``months`` (by default, all months with events), including late-arriving rows.

    The raw table is read once, regardless of how many months its timestamps span.
    """
    production_events = get_production_events(events)
    if months is not None:
        production_events = production_events.filter(F.col("event_month").isin(*months))
    with staged_by_month(unpack_events(production_events), "event_month") as staged:

        def build_batch(batch_months: Sequence[date]) -> DataFrame:
            return drop_ambiguous_events(
                staged.read().filter(F.col("event_month").isin(*batch_months))
            )

        backfill_months(
            table, build_batch, months or staged.partitions(), months_per_step
        )


def read_recent_events(table: Table, days: int, as_of: date) -> DataFrame:
    """Read events from the last ``days`` days, pruning older monthly partitions."""
    first_day = as_of - timedelta(days=days)
    return table.read().filter(
        (F.col("event_month") >= month_start(first_day))
        & (F.col("event_at") >= timestamp_literal(first_day))
    )


def web_event_month_build(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Validate raw tracker events and write partitions for one month, a range or all months."""
    table = Warehouse(spark, warehouse).table(EVENT_TABLE, partition_by="event_month")
    months = month_list(first_month, last_month or first_month) if first_month else None
    rebuild_monthly_partitions(RawTables(spark, data_dir)["web_events"], table, months)
    return table.read()
