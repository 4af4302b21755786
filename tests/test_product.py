"""Tests for product usage with synthetic builds, notes and logs, checked against hand-computed results."""

import json

from martwright.product.active_users import monthly_active_users
from martwright.product.cohorts import user_retention_cohorts
from martwright.product.registry_costs import container_download_costs
from martwright.product.runners import ci_runner_activity_daily
from martwright.product.usage_events import usage_daily_rollups, usage_event_fact
from tests.rows import DEC, JAN, at, build, make_namespace, make_note, on
from tests.tables import tuples

PLAN_UPGRADE_SNAPSHOTS = [
    make_namespace(1, None, "2024-01-01"),
    make_namespace(1, None, "2024-01-15", plan_name="premium"),
]


def make_comment(created_at, author_id, noteable_type="Issue"):
    return make_note(
        1,
        created_at,
        "hi",
        is_system=False,
        author_id=author_id,
        namespace_id=1,
        noteable_type=noteable_type,
    )


def test_retention_cohorts_use_calendar_months_and_date_matched_base_users(run_on):
    user_activity = [
        ("2023-12-31", "2023-12-31", "active"),
        ("2023-12-31", "2024-01-01", "active"),
        ("2023-12-31", "2024-01-31", None),
        ("2023-12-31", "2024-01-31", "blocked"),
        ("2023-12-30", "2023-12-01", "active"),
        ("2023-12-29", "2024-01-05", "active"),
        ("2023-12-31", "2023-11-30", "active"),
    ]
    users = [
        {
            "id": n,
            "created_at": at(created_at),
            "last_activity_on": on(last_activity_on),
            "user_state": state,
        }
        for n, (created_at, last_activity_on, state) in enumerate(user_activity)
    ]
    actual = tuples(run_on(user_retention_cohorts, app_users=users))
    assert actual == [(DEC, 0, 2, 2, 1), (DEC, 1, 2, 1, 2)]


def test_event_fact_uses_plan_at_event_time_and_excludes_invalid_users(run_on):
    users = [
        {"id": 1, "created_at": at("2024-01-14 12:00")},
        {"id": 2, "user_state": "banned"},
    ]
    events = [
        ("01-13 23:59", 1),
        ("01-14", 1),
        ("01-15", 1),
        ("01-15", 2),
        ("01-16", 9),
    ]
    builds = [
        build(1, f"2024-{event_time}", user_id=user_id)
        for event_time, user_id in events
    ]
    builds += [build(1, "2022-01-31 23:59"), build(1, "2022-02-01"), build(1, None)]
    fact_df = run_on(
        usage_event_fact,
        ci_builds=builds,
        app_users=users,
        namespace_copies=PLAN_UPGRADE_SNAPSHOTS,
    )
    assert tuples(fact_df, "event_at", "days_since_user_creation", "plan_at_event") == [
        (at("2022-02-01"), None, "free"),
        (at("2024-01-14"), 0, "free"),
        (at("2024-01-15"), 1, "premium"),
        (at("2024-01-16"), None, "premium"),
    ]


def test_only_instance_grain_counts_events_with_null_entity_id(run_on):
    builds = [
        build(n, "2024-01-01", user_id=user_id)
        for n, user_id in [(1, 7), (2, 7), (None, None)]
    ]
    rollups_df = run_on(usage_daily_rollups, ci_builds=builds * 2)
    assert tuples(rollups_df.drop("event_date", "event_name")) == [
        ("instance", 0, 3, 1, 2),
        ("namespace", 1, 1, 1, 1),
        ("namespace", 2, 1, 1, 1),
        ("user", 7, 2, 1, 2),
    ]


def test_monthly_active_users_uses_last_28_days_and_paid_status_of_latest_event(run_on):
    notes = [make_comment("2024-01-03 23:59", 1), make_comment("2024-01-04", 2)]
    notes += [make_comment("2024-01-20", 2, "Epic"), make_comment("2024-01-21", None)]
    active_users_df = run_on(
        monthly_active_users,
        issue_notes=notes * 2,
        namespace_copies=PLAN_UPGRADE_SNAPSHOTS,
    )
    event_counts = {
        "all": 2,
        "group:portfolio": 1,
        "group:tracking": 1,
        "stage:plan": 2,
    }
    assert tuples(active_users_df) == [
        (JAN, metric, group, count, 1, 1)
        for metric, count in event_counts.items()
        for group in ("paid", "total")
    ]


def test_unmatched_namespaces_and_users_map_to_unknown_dimension_member(run_on):
    timestamps = {
        "started_at": at("2024-01-01 00:00:00.9"),
        "finished_at": at("2024-01-01 00:00:01"),
    }
    builds = [
        build(1, None, user_id=1, build_status="failed", **timestamps),
        build(1, None, user_id=9, is_shared_runner=False, **timestamps),
        build(9, None, user_id=1, started_at=timestamps["started_at"]),
        build(1, None, user_id=1),
    ]
    inputs = {
        "ci_builds": builds,
        "app_users": [{"id": 1}],
        "namespace_copies": PLAN_UPGRADE_SNAPSHOTS,
    }
    assert tuples(run_on(ci_runner_activity_daily, **inputs)) == [
        (JAN, -1, False, 1, 0, 1, None),
        (JAN, 1, False, 2, 1, 1, 2),
    ]


def test_download_costs_use_innermost_cloud_range_and_mask_private_names(run_on):
    blob = {"time": "2024-01-01T23:59:59Z", "root_repo": "n1", "size_bytes": str(2**30)}
    entries = [{"msg": "blob downloaded", "vars_name": "secret"} | blob]
    entries += [{"msg": "access", "remote_ip": f"0.0.0.{n}"} for n in (4, 5, 5, 9, 10)]
    log_lines = [
        {"dt": JAN, "log_line": json.dumps(entry | {"correlation_id": "r"})}
        for entry in entries
    ]
    ranges = [
        {"first_ip": first_ip, "last_ip": last_ip, "cloud_scope": scope}
        for first_ip, last_ip, scope in [(0, 9, "outer"), (5, 6, "inner"), (9, 9, None)]
    ]
    inputs = {
        "registry_logs": log_lines,
        "ip_ranges": ranges,
        "namespace_copies": PLAN_UPGRADE_SNAPSHOTS,
    }
    assert tuples(run_on(container_download_costs, **inputs)) == [
        (JAN, 1, "private - masked", scope, count, count * 2**30, count * 0.066)
        for scope, count in [("Non-Cloud", 1), ("inner", 2), ("outer", 2)]
    ]
