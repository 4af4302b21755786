"""Page views and browser sessions, built from page view and heartbeat events.

A single bot can generate a large share of all events. To handle this skew, sessions and visitors
are only aggregated or ranked in hourly slices, and never sorted in full.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName
from martwright.functions.dates import hour_index
from martwright.functions.payloads import prevent_filter_pushdown
from martwright.operators.dedupe import PARTITION_COLUMN
from martwright.operators.joins import lookup
from martwright.operators.ordered import with_row_number
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.staging import tracker

SECONDS_PER_HEARTBEAT = 30


def _is_page_view() -> Column:
    return F.col("event_type") == "page_view"


def _is_heartbeat() -> Column:
    return F.col("event_type") == "page_ping"


def _ordered_event_value(condition: Column, *columns: str) -> Column:
    """Build a struct whose ``min``/``max`` selects the first/last event matching ``condition``."""
    return F.when(condition, F.struct("event_at", "event_id", *columns))


def _get_page_events(
    events: DataFrame, *columns: ColumnOrName, gather_by: str | None = None
) -> DataFrame:
    base_columns = ["event_type", "domain_sessionid", "page_urlpath"]
    event_filter = _is_page_view() | _is_heartbeat()
    return tracker.get_valid_events(
        events, event_filter, [*base_columns, *columns], gather_by
    )


def _page_context() -> Column:
    """Return a struct with the event's page view id and the page load time."""

    def get_first_context(entries: Column, schema: str) -> Column:
        return F.get(F.filter(entries, lambda entry: entry["schema"] == schema), 0)[
            "data"
        ]

    def extract_page_fields(entries: Column) -> Column:
        timing = get_first_context(entries, tracker.TIMING_CONTEXT)
        return F.struct(
            get_first_context(entries, tracker.WEB_PAGE_CONTEXT)["id"].alias(
                "web_page_id"
            ),
            F.try_subtract(timing["loadEventEnd"], timing["navigationStart"]).alias(
                "load_ms"
            ),
        )

    contexts = tracker.parse_contexts(
        "id: string, navigationStart: bigint, loadEventEnd: bigint"
    )
    return F.transform(F.array(contexts), extract_page_fields)[0]


def page_views(events: DataFrame) -> DataFrame:
    """Return one row per page view, with its engaged time, load time and index in the session."""
    view = _ordered_event_value(
        _is_page_view(), "domain_sessionid", "page_urlpath", "page.load_ms"
    )
    views = (
        _get_page_events(events, prevent_filter_pushdown(_page_context()).alias("page"))
        .filter(F.col("page.web_page_id").isNotNull())
        .groupBy("page.web_page_id")
        .agg(
            F.min(view).alias("view"),
            F.min("event_at").alias("started_at"),
            F.max("event_at").alias("ended_at"),
            (F.count_if(_is_heartbeat()) * SECONDS_PER_HEARTBEAT).alias(
                "engaged_seconds"
            ),
        )
        .filter(F.col("view").isNotNull())
        .select(
            "web_page_id",
            "view.domain_sessionid",
            "view.page_urlpath",
            "started_at",
            "ended_at",
            "engaged_seconds",
            F.when(F.col("view.load_ms") >= 0, F.col("view.load_ms")).alias("load_ms"),
        )
    )
    ranked_views = with_row_number(
        materialize(views),
        "index_in_session",
        keys=["domain_sessionid"],
        order=["started_at", "web_page_id"],
        slice_by=hour_index("started_at"),
    )
    has_session = F.col("domain_sessionid").isNotNull()
    return ranked_views.withColumn(
        "index_in_session", F.when(has_session, F.col("index_in_session"))
    )


def _preaggregate_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events by session, cookie and partition for session and visitor rollups."""
    view = _ordered_event_value(
        _is_page_view(), "domain_userid", "page_urlpath", "refr_urlhost"
    )
    columns = ["domain_userid", "user_id", "refr_urlhost"]
    return (
        _get_page_events(events, *columns, gather_by="domain_sessionid")
        .groupBy("domain_sessionid", "domain_userid", PARTITION_COLUMN)
        .agg(
            F.min(view).alias("first_view"),
            F.max(_ordered_event_value(_is_page_view(), "page_urlpath")).alias(
                "last_view"
            ),
            F.max(_ordered_event_value(F.col("user_id").isNotNull(), "user_id")).alias(
                "sign_in"
            ),
            F.min("event_at").alias("started_at"),
            F.max("event_at").alias("ended_at"),
            F.count_if(_is_page_view()).alias("page_views"),
            F.count_if(_is_heartbeat()).alias("heartbeats"),
        )
    )


def sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with a page view, stitched to its cookie's last signed-in user."""
    partial_sessions = materialize(_preaggregate_sessions(events))
    measures = {
        "started_at": F.min("started_at"),
        "ended_at": F.max("ended_at"),
        "page_views": F.sum("page_views"),
        "engaged_seconds": F.sum("heartbeats") * SECONDS_PER_HEARTBEAT,
        "is_bounce": F.sum("page_views") == 1,
        "landing_path": F.min("first_view")["page_urlpath"],
        "exit_path": F.max("last_view")["page_urlpath"],
        "referrer_host": F.min("first_view")["refr_urlhost"],
    }
    summaries = (
        partial_sessions.filter(F.col("domain_sessionid").isNotNull())
        .groupBy("domain_sessionid")
        .agg(
            F.min("first_view")["domain_userid"].alias("domain_userid"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .filter(F.col("page_views") > 0)
    )
    last_user = F.max("sign_in")["user_id"].alias("stitched_user_id")
    users = (
        partial_sessions.filter(F.col("sign_in").isNotNull())
        .groupBy("domain_userid")
        .agg(last_user)
    )
    ranked_sessions = with_row_number(
        materialize(lookup(summaries, users, "domain_userid")),
        "session_index",
        keys=["domain_userid"],
        order=["started_at", "domain_sessionid"],
        slice_by=hour_index("started_at"),
    )
    return ranked_sessions.select(
        "domain_sessionid",
        "domain_userid",
        "stitched_user_id",
        F.when(F.col("domain_userid").isNotNull(), F.col("session_index")).alias(
            "session_index"
        ),
        *measures,
    )


def web_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page views with their engaged time and load time."""
    return page_views(RawTables(spark, data_dir)["web_events"])


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize browser sessions and attribute anonymous sessions to users by cookie."""
    return sessions(RawTables(spark, data_dir)["web_events"])
