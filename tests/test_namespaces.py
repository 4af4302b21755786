"""Tests for namespace hierarchy, history and usage with hand-computed results."""

from pyspark.sql import functions as F

from martwright.namespaces.health import hosted_subscription_health
from martwright.namespaces.history import (
    namespace_check_snapshot,
    namespace_plan_periods,
    namespace_scd2_from_copies,
)
from martwright.namespaces.lineage import namespace_lineage, namespace_lineage_history
from martwright.namespaces.quota import ci_minutes_quota
from martwright.namespaces.storage import publish_storage_quotas
from martwright.namespaces.subscriptions import namespace_subscription_bridge
from martwright.product.free_usage import free_usage_monthly
from martwright.product.runners import runner_cost_monthly
from tests.rows import (
    DEC,
    FEB,
    JAN,
    NOV,
    OCT,
    at,
    build,
    make_charge,
    make_namespace,
    make_note,
    on,
    make_ping,
)
from tests.tables import create_df, raw, tuples

YEAR_END, TODAY = "2023-12-31", "2024-01-31"
# Namespace 2 moves from the free namespace 1 to the paid namespace 3, and becomes public.
NAMESPACE_HIERARCHY = [
    make_namespace(1, None, YEAR_END),
    make_namespace(2, 1, YEAR_END),
    make_namespace(1, None, TODAY, plan_name="trial", minutes_limit=0),
    make_namespace(2, 3, TODAY, visibility_level="public"),
    make_namespace(
        3, None, TODAY, plan_name="premium", minutes_limit=2, extra_minutes_limit=5
    ),
    make_namespace(4, 9, TODAY),
]


def make_timed_build(namespace_id, started_at, finished_at, is_shared=True):
    timestamps = {
        "started_at": at(started_at),
        "finished_at": finished_at and at(finished_at),
    }
    return build(namespace_id, started_at, is_shared_runner=is_shared, **timestamps)


def test_lineage_treats_deleted_parent_as_root_and_starts_new_period_on_reparenting(
    run_on,
):
    columns = [
        "namespace_id",
        "upstream_lineage",
        "ultimate_parent_plan",
        "is_currently_valid",
    ]
    assert tuples(
        run_on(namespace_lineage, namespace_copies=NAMESPACE_HIERARCHY), *columns
    ) == [
        (1, "1", "trial", True),
        (2, "3,2", "premium", True),
        (3, "3", "premium", True),
        (4, "9,4", "free", True),
        (9, "9", "free", False),
    ]
    history_df = run_on(
        namespace_lineage_history, namespace_copies=NAMESPACE_HIERARCHY
    ).filter("namespace_id = 2")
    assert tuples(history_df, "valid_from", "valid_to", "upstream_lineage") == [
        (on(YEAR_END), on(TODAY), "1,2"),
        (on(TODAY), None, "3,2"),
    ]


def test_ci_minutes_are_attributed_to_root_namespace_at_end_of_completion_month(run_on):
    builds = [
        make_timed_build(2, "2023-12-31 23:58", "2024-01-01 00:01"),
        make_timed_build(1, YEAR_END, TODAY, False),
    ]
    assert tuples(
        run_on(ci_minutes_quota, namespace_copies=NAMESPACE_HIERARCHY, ci_builds=builds)
    ) == [
        (DEC, 1, 0, 400, 0, 0, "Under Quota"),
        (JAN, 1, 0, 0, 0, 0, "Disabled"),
        (JAN, 3, 3, 2, 5, 1, "Over Quota"),
    ]


def test_runner_cost_depends_on_runner_type_and_visibility_at_build_start(run_on):
    builds = [
        make_timed_build(2, "2024-01-30 23:59:59.9", "2024-01-31 00:00:59"),
        make_timed_build(2, TODAY, "2024-01-31 00:03"),
        make_timed_build(2, "2024-01-31 00:01", TODAY),
        make_timed_build(4, TODAY, "2024-01-31 00:01", None),
        make_timed_build(2, TODAY, None),
        make_timed_build(8, TODAY, TODAY),
    ]
    assert tuples(
        run_on(
            runner_cost_monthly, namespace_copies=NAMESPACE_HIERARCHY, ci_builds=builds
        )
    ) == [
        (JAN, 2, True, False, 3, "premium", 1, 60, 1, 1),
        (JAN, 2, True, True, 3, "premium", 2, 120, 0.5, 1),
        (JAN, 4, False, False, -1, "free", 1, 60, 0, 0),
    ]


def test_subgroup_usage_rolls_up_to_root_subscription_for_all_months(run_on):
    builds = [build(n, "2021-03-10", user_id=7) for n in (1, 2, 3)]
    health_df = run_on(
        hosted_subscription_health,
        namespace_copies=NAMESPACE_HIERARCHY,
        ci_builds=builds,
        issue_notes=[
            make_note(1, "2021-04-10", "hello", namespace_id=2, is_system=False)
        ],
        subscription_charges=[
            make_charge("S", 1, "2021-01-01", "2021-05-01", namespace_id=3)
        ],
    )
    assert tuples(health_df) == [
        (on("2021-03-01"), "S", 3, "a", 2, 1, 0, 2),
        (on("2021-04-01"), "S", 3, "a", 0, 0, 1, 2),
    ]


def test_free_usage_combines_self_managed_installations_and_saas_namespaces(run_on):
    days = ["2023-12-03 23:59", "2023-12-04", "2023-12-31 23:59", "2024-01-01"]
    pings = [
        make_ping(
            1,
            "2023-12-05",
            {"counts": {"ci_builds": 5, "issues": -1}},
            edition="EE Free",
        ),
        make_ping(2, "2023-12-06", {"counts": {"ci_builds": 6}}, edition="EEP"),
        make_ping(
            3,
            "2024-01-06",
            {"counts": {"issues": 7}},
            edition="EEP",
            license_expires_on=JAN,
        ),
    ]
    usage_df = run_on(
        free_usage_monthly,
        usage_pings=pings,
        namespace_copies=NAMESPACE_HIERARCHY,
        ci_builds=[build(2, day, user_id=n) for n, day in enumerate(days)],
        issue_notes=[make_note(1, YEAR_END, "closed", namespace_id=n) for n in (1, 2)],
    )
    assert tuples(usage_df) == [
        (DEC, "SaaS", None, None, 1, 3, 1, 2, False),
        (DEC, "Self-Managed", "u", 1, None, 5, None, None, False),
        (JAN, "SaaS", None, None, 1, 0, 1, 0, True),
        (JAN, "Self-Managed", "u", 1, None, None, 7, None, True),
    ]


def test_storage_quotas_use_history_for_closed_months_and_live_data_for_current_month(
    warehouse,
):
    additions_df = create_df(
        "namespace_id bigint, project_name string, added_at timestamp_ntz, gib int",
        (2, None, at("2023-12-30 23:59"), 10),
        (2, None, at(YEAR_END), 4),
        (2, None, None, 1),
        (3, "small", at("2024-01-01"), 9),
    )
    snapshots_df = raw("namespace_copies", *NAMESPACE_HIERARCHY)
    snapshots_df = snapshots_df.withColumn(
        "purchased_gib", F.col("extra_minutes_limit")
    )
    closed_rows = [
        (DEC, 1, 1, 10, 10, 0, 1, 0, 1),
        (JAN, 1, 0, 0, 0, 0, 0, 0, 0),
        (JAN, 3, 2, 23, 14, 5, 1, 4, 0),
    ]
    current_rows = [(FEB, 1, 0, 0, 0, 0, 0, 0, 0), (FEB, 3, 2, 24, 15, 5, 1, 5, 1)]
    assert (
        tuples(publish_storage_quotas(additions_df, snapshots_df, warehouse, FEB))
        == closed_rows + current_rows
    )
    rerun_rows = tuples(
        publish_storage_quotas(additions_df.limit(0), snapshots_df, warehouse, FEB)
    )
    assert rerun_rows == [*closed_rows, current_rows[0], (FEB, 3, 0, 0, 0, 5, 0, 0, 0)]


def test_history_models_handle_snapshot_gaps_and_reverted_values_differently(run_on):
    plans = {"2023-09-01": "trial", str(OCT): None, str(DEC): None, str(JAN): "trial"}
    snapshots = [
        make_namespace(1, None, day, plan_name=plan) for day, plan in plans.items()
    ]
    snapshots.append(make_namespace(2, None, str(NOV)))
    september = on("2023-09-01")
    columns = ["id", "valid_from", "valid_to"]
    assert tuples(
        run_on(namespace_plan_periods, namespace_copies=snapshots), *columns
    ) == [
        (1, september, OCT),
        (1, OCT, JAN),
        (1, JAN, on("2024-02-02")),
        (2, NOV, on("2024-02-02")),
    ]
    assert tuples(
        run_on(namespace_check_snapshot, namespace_copies=snapshots), *columns
    ) == [
        (1, september, OCT),
        (1, OCT, NOV),
        (1, DEC, JAN),
        (1, JAN, None),
        (2, NOV, DEC),
    ]
    assert tuples(
        run_on(namespace_scd2_from_copies, namespace_copies=snapshots), *columns
    ) == [
        (1, at("2023-09-01"), at("2023-09-30 23:59:59.999")),
        (1, at("2023-10-01"), None),
        (2, at("2023-11-01"), at("2023-11-01")),
    ]


def test_subscription_bridge_reports_first_failed_match_check(run_on):
    assignments = {
        "A": (None, "x"),
        "B": (8, "x"),
        "C": (1, "x"),
        "D": (1, "a"),
        "E": (3, "a"),
    }
    bridge_df = run_on(
        namespace_subscription_bridge,
        namespace_copies=[
            *NAMESPACE_HIERARCHY,
            make_namespace(5, None, TODAY, plan_name="ultimate"),
        ],
        crm_accounts=[{"account_id": "a"}],
        subscription_charges=[
            make_charge(
                name,
                1,
                str(JAN),
                str(FEB),
                namespace_id=namespace_id,
                account_id=account_id,
            )
            for name, (namespace_id, account_id) in assignments.items()
        ],
    )
    assert tuples(bridge_df, "subscription_name", "match_status") == [
        (None, "Paid Namespace Missing Subscription"),
        ("A", "Missing Namespace Assignment"),
        ("B", "Namespace Not Found"),
        ("C", "Account Not Found"),
        ("D", "Namespace Not Paid"),
        ("E", "Paid All Matching"),
    ]
