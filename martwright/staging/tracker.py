"""Timestamp parsing, validation and context parsing for tracker events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName
from martwright.functions.payloads import prevent_filter_pushdown, parse_payload
from martwright.functions.text import full_match
from martwright.operators.dedupe import drop_rows_with_duplicate_keys

# Schema names and prefixes that identify the entries in an event's contexts.
WEB_PAGE_CONTEXT = "example/web_page/1-0-0"
TIMING_CONTEXT = "example/performance_timing/1-0-0"
STANDARD_CONTEXT_PREFIX = "example/standard/"
EXPERIMENT_CONTEXT_PREFIX = "example/experiment/"

TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
# Devices with an unset clock report timestamps in this year.
UNSET_CLOCK_YEAR = 1970
MAX_DELAY_DAYS = 60


def reported_time() -> Column:
    """Parse the tracker timestamp, returning null unless it is a valid yyyy-MM-dd HH:mm:ss.SSS."""
    raw_timestamp = F.col("derived_tstamp")
    return F.when(
        full_match(raw_timestamp, TIMESTAMP_PATTERN),
        raw_timestamp.try_cast("timestamp_ntz"),
    )


def corrected_time(reported_col: str) -> Column:
    """Return the reported timestamp, or the collector timestamp if the device clock was unset."""
    is_plausible = F.year(reported_col) > UNSET_CLOCK_YEAR
    return F.when(is_plausible, F.col(reported_col)).otherwise(
        F.col("collector_tstamp")
    )


def is_browser_event() -> Column:
    """Return whether the event was sent by the browser tracker."""
    return F.col("v_tracker").startswith("js")


def is_server_event() -> Column:
    """Return whether the event was sent by the server-side tracker."""
    return F.col("v_tracker").startswith("rb")


def get_valid_events(
    events: DataFrame,
    event_filter: Column,
    columns: Sequence[ColumnOrName],
    gather_by: str | None = None,
) -> DataFrame:
    """Select ``event_id``, ``event_at`` and ``columns`` of valid events matching ``event_filter``.

    A valid event has a plausible timestamp and an id that is unique across the whole table, since
    a duplicate id may be either a redelivery or a different event. ``columns`` are projected before
    the uniqueness join to avoid shuffling large JSON strings. For ``gather_by``, see
    ``drop_rows_with_duplicate_keys``.
    """
    timestamped_events = (
        events.filter(event_filter)
        .withColumn("event_at", prevent_filter_pushdown(reported_time()))
        .filter(F.year("event_at") > UNSET_CLOCK_YEAR)
        .select("event_id", "event_at", *columns)
    )
    return drop_rows_with_duplicate_keys(
        timestamped_events, ["event_id"], among=events, gather_by=gather_by
    )


def get_visitor_events(events: DataFrame) -> DataFrame:
    """Return events with a visitor cookie that were uploaded in time for visitor metrics."""
    deadline = F.timestamp_add("DAY", F.lit(MAX_DELAY_DAYS), "collector_tstamp")
    return events.filter(
        F.col("domain_userid").isNotNull() & (F.col("uploaded_at") <= deadline)
    )


def parse_contexts(fields: str) -> Column:
    """Parse contexts into an array of (``schema``, ``data``), with DDL ``fields`` defining ``data``.

    Invalid JSON yields null, as does any field that is missing or has the wrong type.
    """
    entry_schema = f"struct<schema: string, data: struct<{fields}>>"
    return parse_payload("contexts", f"struct<data: array<{entry_schema}>>")["data"]
