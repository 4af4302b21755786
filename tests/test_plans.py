"""Tests that model and counter runs isolate failures and are idempotent."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from martwright.plans.activity import ACTIVITY_MODELS
from martwright.plans.models import Model, ModelRun, get_failing_models, select_models
from martwright.plans.namespace_counters import (
    COUNTERS,
    CounterDefinition,
    backfill_counters,
)
from martwright.plans.usage_report import publish_usage_report
from martwright.sources.raw import RawTables
from tests.tables import create_df, tuples, write_raw_tables

DAYS = [datetime(2024, 1, day) for day in (1, 2, 3, 4)]


def build(number, uploaded_at, **overrides):
    defaults = {"id": number, "user_id": 1, "namespace_id": 1, "created_at": DAYS[0]}
    return (
        defaults
        | {"updated_at": DAYS[uploaded_at], "_uploaded_at": uploaded_at}
        | overrides
    )


@pytest.fixture
def raw(spark, tmp_path):
    users = [{"id": 1, "updated_at": DAYS[0], "_uploaded_at": 0}]
    builds = [build(1, 0), build(2, 1)]
    return RawTables(
        spark, write_raw_tables(tmp_path / "raw", ci_builds=builds, app_users=users)
    )


@pytest.mark.parametrize(
    ("selectors", "expected"),
    [
        (["user_days"], {"user_days"}),
        (["+user_days"], {"builds", "users", "user_days"}),
        (["users+"], {"users", "user_days", "user_months"}),
        (["tag:staging", "user_months"], {"builds", "users", "user_months"}),
    ],
)
def test_selects_models_by_name_tag_and_dependency(selectors, expected):
    assert {
        model.name for model in select_models(ACTIVITY_MODELS, selectors)
    } == expected


def test_unknown_selector_raises_value_error():
    with pytest.raises(ValueError, match="tag:typo"):
        select_models(ACTIVITY_MODELS, ["tag:typo"])


def test_failed_run_skips_only_downstream_models_and_can_resume(raw, warehouse):
    owners_model = Model(
        "owners", ["ci_builds"], lambda df: df.select("absent"), ["user_id"]
    )
    report_model = Model("report", ["owners"], lambda df: df.distinct(), ["user_id"])
    valid_model = Model("sound", ["ci_builds"], lambda df: df.select("id"), ["id"])
    results_df = ModelRun(
        [report_model, owners_model, valid_model], raw, warehouse
    ).build()
    assert tuples(results_df, "model_name", "status", "row_count") == [
        ("owners", "error", None),
        ("report", "skipped", None),
        ("sound", "success", 2),
    ]
    assert tuples(get_failing_models(warehouse), "model_name") == [
        ("owners",),
        ("report",),
    ]

    fixed_model = replace(owners_model, build=lambda df: df.select("user_id"))
    results_df = ModelRun(
        [report_model, fixed_model, valid_model], raw, warehouse
    ).build(resume=True)
    assert tuples(results_df, "model_name", "failing_rows") == [
        ("owners", 2),
        ("report", 0),
    ]
    assert tuples(get_failing_models(warehouse), "model_name", "status") == [
        ("owners", "success")
    ]


def test_rerun_and_full_refresh_produce_same_row_counts(spark, warehouse, hostile_dir):
    def run_and_get_counts(**options):
        run = ModelRun(
            ACTIVITY_MODELS, RawTables(spark, hostile_dir), warehouse, **options
        )
        return tuples(run.build(), "model_name", "status", "row_count", "failing_rows")

    first_run = run_and_get_counts()
    assert all(
        status == "success" and row_count > 0 == failures
        for _, status, row_count, failures in first_run
    )
    assert (
        first_run
        == run_and_get_counts()
        == run_and_get_counts(full_refresh=True, forced=True)
    )


def test_protected_model_stays_incremental_unless_full_refresh_is_forced(
    raw, warehouse, tmp_path
):
    def run_and_get_audit_days(source, day_index, **options):
        ModelRun(
            ACTIVITY_MODELS, source, warehouse, run_at=DAYS[day_index], **options
        ).build(["builds"])
        stored_df = warehouse.table("builds").read()
        audit_rows = tuples(stored_df, "id", "_model_created_at", "_model_updated_at")
        return [
            (DAYS.index(created_at), DAYS.index(updated_at))
            for _, created_at, updated_at in audit_rows
        ]

    late_stale_build = build(2, 2, updated_at=DAYS[0])
    builds = [build(1, 0), late_stale_build, build(3, 2)]
    updated_raw = RawTables(
        raw.spark, write_raw_tables(tmp_path / "grown", ci_builds=builds)
    )
    assert run_and_get_audit_days(raw, 0) == [(0, 0), (0, 0)]
    assert run_and_get_audit_days(updated_raw, 1, full_refresh=True) == [
        (0, 0),
        (0, 0),
        (0, 1),
    ]
    assert (
        run_and_get_audit_days(updated_raw, 2, full_refresh=True, forced=True)
        == [(2, 2)] * 3
    )


def test_usage_report_merges_counters_and_records_errors_separately(warehouse):
    counters = {
        "counts": {
            "rows": "SELECT count(*) FROM {rows}",
            "gone": "SELECT count(*) FROM {gone}",
        },
        "bad": {
            "syntax": "SELECT FROM (",
            "at_run_time": "SELECT sum(1 / n) FROM {rows}",
        },
    }
    cached_metrics = {"counts": {"rows": {"old": 7}, "searches": 12}}
    tables = {"rows": create_df("n int", (0,), (1,))}
    metrics_df = publish_usage_report(
        counters, tables, cached_metrics, date(2024, 2, 1), warehouse
    )
    assert tuples(metrics_df.filter("NOT has_error")) == [
        ("counts.rows", 2, "query", False),
        ("counts.searches", 12, "cache", False),
    ]
    report = warehouse.table("usage_reports").read().first()
    assert json.loads(report.report) == {"counts": {"rows": 2, "searches": 12}}
    assert report.colliding_paths == ["counts.rows.old"]
    errors = tuples(warehouse.table("usage_report_errors").read(), "metrics_path")
    assert errors == [("bad.at_run_time",), ("bad.syntax",), ("counts.gone",)]


def test_partial_backfill_preserves_other_dates_and_counters(raw, warehouse):
    mondays = [date(2024, 1, 29), date(2024, 2, 5)]
    counters = {name: COUNTERS[name] for name in ("builds_28d", "builds_all_time")}
    counters["users_all_time"] = replace(COUNTERS["build_users_28d"], window_days=None)
    initial_rows = tuples(backfill_counters(counters, raw, mondays, warehouse))
    assert initial_rows == [
        (mondays[0], 1, "builds_28d", 2),
        (mondays[0], 1, "builds_all_time", 2),
        (mondays[0], 1, "users_all_time", 1),
        (mondays[1], 1, "builds_all_time", 2),
        (mondays[1], 1, "users_all_time", 1),
    ]
    counters["builds_28d"] = CounterDefinition(lambda tables: tables["absent"])
    assert (
        tuples(backfill_counters(counters, raw, mondays[:1], warehouse)) == initial_rows
    )
    errors_df = warehouse.table("namespace_counter_errors").read()
    assert tuples(errors_df, "counter_name") == [("builds_28d",)]
