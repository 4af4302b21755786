"""Streaming results match their batch equivalents regardless of arrival order or restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from martwright.commands import stream_builds, stream_events
from martwright.equivalent_sql import equivalent_sql
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.application import current_rows
from martwright.streaming.arrivals import start_table_sink, read_file_stream
from martwright.streaming.events import (
    count_daily_events,
    deduplicate_event_stream,
    rolling_visitors,
)
from martwright.streaming.sessions import join_pieces, build_partial_sessions
from tests.agreement import run_sql
from tests.tables import raw, tuples

NEW_YEAR = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def events(spark, hostile_dir):
    return RawTables(spark, hostile_dir)["web_events"]


@pytest.fixture(scope="module")
def streamed(spark, events, tmp_path_factory):
    """Return the event streams' output tables after three batches, restarting between batches."""
    input_dir, output_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("inbox", "streamed")
    )
    for upload_filter in (
        "< '2024-01-31'",
        "BETWEEN '2024-01-31' AND '2024-02-05'",
        "> '2024-02-05'",
    ):
        events.filter(f"uploaded_at {upload_filter}").write.mode("append").parquet(
            input_dir
        )
        stream_events(spark, input_dir, output_dir)
    return Warehouse(spark, output_dir)


def test_deduplication_keeps_first_upload_of_each_event(streamed, events):
    first_uploads_df = events.groupBy("event_id").agg(F.min("uploaded_at"))
    delivered_df = streamed.table("delivered_events").read()
    assert tuples(delivered_df, "event_id", "uploaded_at") == tuples(first_uploads_df)
    assert delivered_df.exceptAll(events).isEmpty()


def test_drops_arbitrarily_late_duplicates_without_reading_sink(
    spark, warehouse, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    sink_table = warehouse.table("delivered")
    upload_times = [NEW_YEAR + timedelta(days=days) for days in (0, 4000)]
    sink_table.read = None
    for uploaded_at in upload_times:
        event_df = raw("web_events", {"event_id": "e", "uploaded_at": uploaded_at})
        event_df.write.mode("append").parquet(input_dir)
        stream_df = read_file_stream(spark, input_dir, "web_events")
        deduplicate_event_stream(stream_df, sink_table).awaitTermination()
    assert tuples(warehouse.table("delivered").read(), "uploaded_at") == [
        (upload_times[0],)
    ]


def test_daily_counts_and_errors_reconcile_with_input(streamed, events):
    counts_df = streamed.table("event_counts").read()
    assert tuples(counts_df) == tuples(count_daily_events(events))
    good_count, bad_count = counts_df.agg(
        F.sum("good_count"), F.sum("bad_count")
    ).first()
    errors_df = streamed.table("event_errors").read().dropna(subset="error_reason")
    assert (good_count + bad_count, bad_count) == (events.count(), errors_df.count())


def test_rolling_visitors_are_exact_at_low_cardinality(streamed, hostile_dir):
    exact_counts = run_sql(equivalent_sql(rolling_visitors), hostile_dir)
    estimated_df = rolling_visitors(streamed.table("visitor_sketches").read())
    assert tuples(estimated_df) == [
        tuple(row.values()) for row in exact_counts.to_pylist()
    ]


def test_late_events_extend_and_merge_sessions(streamed, events):
    expected = []
    identified_df = events.dropna(subset="domain_userid")
    within_cutoff_df = identified_df.filter(
        "uploaded_at <= collector_tstamp + INTERVAL 60 DAYS"
    )
    for visitor, event_time in tuples(
        within_cutoff_df, "domain_userid", "collector_tstamp"
    ):
        last_visitor, start, end, count = expected[-1] if expected else (None,) * 4
        if visitor == last_visitor and event_time - end <= timedelta(minutes=30):
            expected[-1] = (visitor, start, event_time, count + 1)
        else:
            expected.append((visitor, event_time, event_time, 1))
    sessions_df = streamed.table("gap_sessions").read()
    assert (
        tuples(sessions_df, "domain_userid", "started_at", "ended_at", "event_count")
        == expected
    )


def test_gap_of_exactly_30_minutes_continues_session():
    offsets = [
        timedelta(0),
        timedelta(minutes=30),
        timedelta(minutes=60, microseconds=1),
    ]
    base_event = {"domain_userid": "v", "uploaded_at": NEW_YEAR}
    events_df = raw(
        "web_events",
        *[base_event | {"collector_tstamp": NEW_YEAR + offset} for offset in offsets],
    )
    assert tuples(join_pieces(build_partial_sessions(events_df)), "event_count") == [
        (1,),
        (2,),
    ]


def test_out_of_order_builds_match_batch_result(
    spark, warehouse, hostile_dir, tmp_path
):
    extracts_df = RawTables(spark, hostile_dir)["ci_builds"]
    input_dir = str(tmp_path / "inbox")
    for batch_df in (extracts_df.filter("updated_at >= '2024-01-01'"), extracts_df):
        batch_df.write.mode("append").parquet(input_dir)
        stream_builds(spark, input_dir, warehouse.path)
    stored_df = warehouse.table("streamed_builds").read().drop("id_range")
    assert tuples(stored_df) == tuples(current_rows(extracts_df))


def test_batch_replay_after_crash_is_idempotent(spark, warehouse, tmp_path):
    input_dir = str(tmp_path / "inbox")
    table = warehouse.table("totals")

    def append_input_and_run_stream(write_batch):
        raw("ci_builds", {"id": 1}).write.mode("append").parquet(input_dir)
        totals_df = (
            read_file_stream(spark, input_dir, "ci_builds").groupBy("id").count()
        )
        start_table_sink(totals_df, table, write_batch).awaitTermination()

    def append_and_crash(batch_df, progress):
        table.append(batch_df, progress)
        raise ConnectionError

    with pytest.raises(StreamingQueryException):
        append_input_and_run_stream(append_and_crash)
    append_input_and_run_stream(table.append)
    assert tuples(table.read(), "count") == [(1,), (2,)]
