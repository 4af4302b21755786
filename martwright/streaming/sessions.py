"""Streaming sessionization with a 30-minute inactivity gap.

Spark's ``session_window`` only emits a session once the watermark has passed it. With events
arriving up to 60 days late, that would delay every session by two months. Instead, the sessions
table holds the state: open sessions are visible immediately, and late events extend or merge
existing sessions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import date_of, epoch_seconds
from martwright.functions.rules import is_true
from martwright.operators.ordered import cumulative_window
from martwright.session import materialize_with_metrics
from martwright.sources.tables import Progress, Table
from martwright.staging.tracker import get_visitor_events
from martwright.streaming.arrivals import start_table_sink

SESSION_GAP_SECONDS = 30 * 60


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events into one partial session per visitor and 30-minute tumbling window.

    Events in the same window always share a session. Pre-aggregating limits skew from bots: at
    most 48 rows per visitor per day reach the window function that merges them.
    """
    event_time = F.col("collector_tstamp")
    return (
        get_visitor_events(events)
        .groupBy(
            "domain_userid",
            F.floor(epoch_seconds(event_time) / SESSION_GAP_SECONDS).alias("slot"),
        )
        .agg(
            F.min(event_time).alias("started_at"),
            F.max(event_time).alias("ended_at"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_type") == "page_view").alias("page_views"),
        )
        .drop("slot")
    )


def join_pieces(pieces: DataFrame) -> DataFrame:
    """Merge a visitor's partial or full sessions that overlap or are within the inactivity gap."""
    visitor_window = cumulative_window(["domain_userid"], ["started_at", "ended_at"])
    previous_end = F.max("ended_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col("started_at") <= F.timestamp_add(
        "SECOND", F.lit(SESSION_GAP_SECONDS), previous_end
    )
    return (
        pieces.withColumn(
            "opened_at", F.when(~is_true(is_same_session), F.col("started_at"))
        )
        .withColumn("started_at", F.max("opened_at").over(visitor_window))
        .groupBy("domain_userid", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("event_count").alias("event_count"),
            F.sum("page_views").alias("page_views"),
        )
        .withColumn("ended_on", date_of("ended_at"))
    )


def track_sessions(
    events: DataFrame, sessions: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert sessions into a table partitioned by ``ended_on``.

    Each batch reads only the partitions its events can affect, and re-merges sessions only for
    the visitors it contains.
    """

    def upsert_batch(batch: DataFrame, progress: Progress) -> None:
        first_day_expr = date_of(
            F.timestamp_add("SECOND", F.lit(-SESSION_GAP_SECONDS), F.min("started_at"))
        )
        batch_sessions, (first_day,) = materialize_with_metrics(
            join_pieces(build_partial_sessions(batch)), first_day_expr
        )
        affected_partitions = [
            day for day in sessions.partitions() if first_day and day >= first_day
        ]
        sessions.upsert(
            batch_sessions,
            ["domain_userid"],
            join_pieces,
            affected_partitions,
            progress,
        )

    return start_table_sink(events, sessions, upsert_batch, trigger_interval)
