"""Check that incremental jobs return the same rows regardless of batching, failures or reruns."""

import inspect
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martwright.exports.contacts import changed_contact_export
from martwright.ingest.builds import build_dedupe_merge, merge_builds
from martwright.ingest.cloud_billing import cloud_billing_load, merge_exports
from martwright.ingest.crm_snapshots import crm_validate_and_snapshot
from martwright.namespaces.history import snapshot_namespaces
from martwright.operators.history import Scd2Table
from martwright.operators.partitions import backfill_months
from martwright.pings.flattened import upsert_flattened_pings, ping_metric_flatten
from martwright.pings.instances import ip_country_map
from martwright.product.usage_events import usage_event_fact
from martwright.quality.checks import DataTestFailure
from martwright.revenue.mrr import publish_mrr_fact
from martwright.sales.deal_fact import opportunity_star_fact
from martwright.sales.snapshots import append_new_snapshots, build_daily_snapshots
from martwright.sources.raw import RawTables
from martwright.web.behavior import (
    behavior_event_fact,
    load_behavior_events,
    plan_batch_boundaries,
)
from martwright.web.lookback import insert_new_events, structured_events_lookback
from martwright.web.monthly_events import rebuild_monthly_partitions, read_recent_events
from martwright.web.pages import merge_pages, web_page_dimension
from tests.rows import at, build, make_event
from tests.tables import create_df, raw, tuples

MONTHS = [date(2023, month, 1) for month in (10, 11, 12)]
TODAY = date(2024, 2, 1)


def create_web_events_df(*days):
    return raw(
        "web_events",
        *[
            {
                "event_id": day,
                "app_id": "app",
                "v_tracker": "rb",
                "event_type": "struct",
                "se_category": day[:4],
                "derived_tstamp": f"{day} 12:00:00.000",
                "uploaded_at": datetime.fromisoformat(day),
            }
            for day in days
        ],
    )


def ids(rows):
    return [event_id for (event_id,) in tuples(rows, "event_id")]


def spoil(table):
    """Corrupt a table's Parquet files so any read fails, and return its current directories."""
    for file in Path(table.path).rglob("*.parquet"):
        file.write_bytes(b"spoilt")
    return set(table.current_folders())


@pytest.mark.parametrize(
    "job",
    [
        behavior_event_fact,
        build_dedupe_merge,
        cloud_billing_load,
        crm_validate_and_snapshot,
        ip_country_map,
        ping_metric_flatten,
        structured_events_lookback,
        web_page_dimension,
    ],
)
def test_job_is_idempotent_and_continues_incrementally(
    spark, warehouse, hostile_dir, job
):
    first = tuples(job(spark, hostile_dir, warehouse=warehouse.path))
    assert first and tuples(job(spark, hostile_dir, warehouse=warehouse.path)) == first
    if "as_of" in inspect.signature(job).parameters:
        later = tuples(
            job(spark, hostile_dir, warehouse=warehouse.path, as_of=date(2024, 2, 2))
        )
        keys = [row[:2] for row in later]
        assert len(set(keys)) == len(keys) and {row[:2] for row in first} <= set(keys)


def test_unchanged_contacts_are_not_exported_again(spark, warehouse, hostile_dir):
    first, rerun, later = (
        tuples(changed_contact_export(spark, hostile_dir, day, warehouse.path))
        for day in (TODAY, TODAY, date(2024, 2, 5))
    )
    assert first and first == rerun and later == []


def test_build_merge_reads_only_affected_id_range_partitions(warehouse):
    table = warehouse.table("builds", partition_by="id_range")
    merge_builds(raw("ci_builds", build(1, "2023-01-01", id=5)), table)
    corrupted_dirs = spoil(table)
    for day in ("2024-01-01", "2024-01-02"):
        merge_builds(raw("ci_builds", build(1, day, id=3_000_000)), table)
    assert (
        corrupted_dirs < set(table.current_folders())
        and len(table.superseded_folders()) == 1
    )
    assert tuples(table.read().filter("id_range > 0"), "updated_at") == [
        (at("2024-01-02"),)
    ]


def test_billing_and_page_merges_read_only_affected_partitions(warehouse):
    pages = warehouse.table("pages", partition_by="page_bucket")
    tables = [
        pages,
        warehouse.table("billing_lines"),
        warehouse.table("billing_labels"),
    ]
    for day in ("2023-11-05", "2024-01-05"):
        corrupted_dirs = list(map(spoil, tables))
        line = {
            "usage_start_time": at(day),
            "exported_at": at(day),
            "resource_labels": [("", "")],
        }
        merge_exports(raw("cloud_billing", line), warehouse)
        merge_pages(
            raw("web_events", make_event("page_view", day, page_urlpath=day)), pages
        )
        assert all(
            dirs < set(table.current_folders())
            for dirs, table in zip(corrupted_dirs, tables)
        )


def test_raw_events_are_scanned_once_regardless_of_month_count(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source_df = create_web_events_df(*[f"{year}-01-05" for year in range(2024, 2030)])
    table = warehouse.table("events", partition_by="event_month")
    rebuild_monthly_partitions(
        source_df.mapInArrow(count_rows, source_df.schema), table, months_per_step=2
    )
    assert rows_read.value == len(table.partitions()) == 6


def test_rerunning_initial_lookback_does_not_insert_duplicate_event_id(warehouse):
    table = warehouse.table("events", partition_by="event_month")
    source_df = create_web_events_df("2023-10-05", "2023-12-10").withColumn(
        "event_id", F.lit("e")
    )
    for _ in range(2):
        insert_new_events(source_df, table, date(2023, 12, 15))
    assert tuples(table.read(), "event_at") == [(at("2023-10-05 12:00"),)]


def test_month_rebuild_includes_late_arriving_rows_and_preserves_other_partitions(
    warehouse,
):
    table = warehouse.table("events", partition_by="event_month")
    rebuild_monthly_partitions(create_web_events_df("2023-10-05", "2023-11-05"), table)
    rebuild_monthly_partitions(
        create_web_events_df("2023-10-06", "2023-11-05", "2023-11-20"),
        table,
        [MONTHS[1]],
    )
    assert ids(table.read()) == ["2023-10-05", "2023-11-05", "2023-11-20"]
    assert ids(read_recent_events(table, 14, date(2023, 12, 1))) == ["2023-11-20"]


def test_interrupted_backfill_resumes_with_remaining_months(warehouse):
    table = warehouse.table("months", partition_by="month")
    attempted_months = []

    def build_batch(months):
        attempted_months.extend(months)
        if attempted_months == MONTHS[:2]:
            raise ConnectionError
        return create_df("id int, month date", *enumerate(months))

    with pytest.raises(ConnectionError):
        backfill_months(table, build_batch, MONTHS, months_per_step=1)
    backfill_months(table, build_batch, MONTHS, months_per_step=1)
    assert (
        attempted_months == [*MONTHS[:2], *MONTHS[1:]] and table.partitions() == MONTHS
    )


def test_batches_span_at_most_one_month_and_skip_gaps():
    days = [
        datetime(2023, 1, 1) + timedelta(days=n) for n in (0, 20, 31, 32, 59, 400, 420)
    ]
    assert plan_batch_boundaries(days, None) == [days[2], days[4], days[6]]


def test_behavior_fact_resumes_evolves_schema_and_applies_retention(warehouse):
    source_df = create_web_events_df("2022-01-05", "2022-06-01", "2023-12-31")
    assert ids(load_behavior_events(source_df, warehouse, TODAY, max_steps=1)) == [
        "2022-01-05"
    ]
    evolved_df = source_df.withColumn("region", F.lit("north"))
    fact_df = load_behavior_events(evolved_df, warehouse, date(2024, 3, 1))
    assert tuples(fact_df, "event_id", "region") == [
        ("2022-06-01", "north"),
        ("2023-12-31", "north"),
    ]
    dimension_df = warehouse.table("behavior_event_dim").read()
    assert tuples(dimension_df, "se_category") == [("2022",), ("2023",)]
    assert fact_df.join(dimension_df, "event_sk").count() == 2


def test_lookback_is_idempotent_and_applies_retention_by_day(warehouse):
    table = warehouse.table("events", partition_by="event_month")
    source_df = create_web_events_df(
        "2022-11-20", "2022-12-27", "2022-12-28", "2024-01-01", "2024-01-02"
    )
    for run_date in (date(2023, 12, 15), TODAY, TODAY):
        insert_new_events(source_df, table, run_date)
    assert ids(table.read()) == ["2022-12-28", "2024-01-02"]


def test_incremental_snapshots_match_full_build(spark, warehouse, hostile_dir):
    copies_df = RawTables(spark, hostile_dir)["namespace_copies"]
    full_build_df = snapshot_namespaces(
        copies_df, Scd2Table(warehouse, "at_once", "id"), single_runs=0
    )
    daily_table = Scd2Table(warehouse, "daily", "id")
    for _ in range(2):
        assert tuples(
            snapshot_namespaces(copies_df, daily_table, single_runs=99)
        ) == tuples(full_build_df)


def test_flatten_rerun_inserts_only_new_pings(warehouse):
    ping = {"uuid": "u", "app_version": "8.0", "created_at": datetime(2024, 1, 1)}
    first, second = (
        ping | {"id": ping_id, "payload": '{"a": -1}'} for ping_id in (1, 2)
    )
    table = warehouse.table("metrics", partition_by="ping_month")
    upsert_flattened_pings(raw("usage_pings", first), table)
    upsert_flattened_pings(raw("usage_pings", first, second), table)
    actual = tuples(table.read(), "ping_id", "metric_number", "has_timed_out")
    assert actual == [(1, 0, True), (2, 0, True)]


def test_later_snapshot_run_appends_only_new_dates(warehouse):
    deal = {
        "opportunity_id": "d",
        "system_modstamp": datetime(2024, 1, 29),
        "is_deleted": False,
    }
    table = warehouse.table("snapshots")
    for stage, as_of in [
        ("first", TODAY),
        ("again", TODAY),
        ("later", date(2024, 2, 3)),
    ]:
        versions_df = raw("opportunity_versions", deal | {"stage_name": stage})
        snapshots_df = build_daily_snapshots(
            append_new_snapshots(versions_df, table, as_of), versions_df
        )
    assert tuples(snapshots_df.groupBy("stage_name").count()) == [
        ("first", 3),
        ("later", 2),
    ]


def test_usage_event_backfill_overwrites_only_requested_months(
    spark, warehouse, hostile_dir, empty_dir
):
    usage_event_fact(spark, hostile_dir, TODAY, warehouse.path, MONTHS[0], MONTHS[2])
    usage_event_fact(spark, empty_dir, TODAY, warehouse.path, first_month=MONTHS[1])
    assert warehouse.table("usage_events").partitions() == [MONTHS[0], MONTHS[2]]


def test_country_map_does_not_store_raw_ip_addresses(spark, warehouse, hostile_dir):
    rows = ip_country_map(spark, hostile_dir, warehouse.path, earlier_runs=[]).collect()
    assert rows and not any("10.0." in str(value) for row in rows for value in row)


def test_duplicate_charge_id_blocks_mrr_fact_publish(warehouse):
    charges_df = raw("subscription_charges", {"charge_id": "c"}, {"charge_id": "c"})
    with pytest.raises(DataTestFailure, match="charge_id"):
        publish_mrr_fact(charges_df, warehouse.table("mrr"), TODAY)
    assert not warehouse.table("mrr").exists()


def test_deal_dimensions_have_unknown_member_and_fact_has_audit_column(
    spark, warehouse, empty_dir
):
    opportunity_star_fact(spark, empty_dir, warehouse.path)
    industries_df = warehouse.table("deal_industry_dim").read()
    assert tuples(industries_df, "industry") == [("Missing industry",)]
    assert "_model_updated_at" in warehouse.table("deal_fact").read().columns
