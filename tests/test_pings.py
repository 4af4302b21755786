"""Tests for usage ping models with synthetic payloads and hand-computed results."""

import hashlib
from functools import partial

from pyspark.sql import functions as F

from martwright.pings.configuration import ping_settings_wide, ping_topology_services
from martwright.pings.counters import ping_counter_smoothing, ping_stage_adoption
from martwright.pings.customers import (
    account_stage_usage,
    ping_active_subscription_map,
    subscription_health_metrics,
)
from martwright.pings.fleet import ping_fleet_estimates
from martwright.pings.instances import ip_country_map, ping_instance_dimension
from martwright.pings.metrics import ping_metric_monthly, ping_metric_versions
from martwright.pings.rolling import SHORT_FACT, refresh_rolling_facts
from martwright.pings.uncharged import uncharged_subscription_pings
from tests.rows import DEC, FEB, JAN, NOV, OCT, make_charge, on, make_ping
from tests.tables import raw, tuples


def test_all_time_counters_report_delta_since_previous_reading(run_on):
    pings = [
        make_ping(
            1,
            "2023-10-05",
            {"counts": {"a": 10}, "counts_monthly": {"b": 4}, "other": 1},
        ),
        make_ping(2, "2023-11-30", {"counts": {"a": 20}}),
        make_ping(3, "2023-11-30", {"counts": {"a": -1, "text": "5", "list": [1]}}),
        make_ping(4, "2023-12-01", {"counts": {"a": 25}}),
        make_ping(5, "2024-01-01", {"counts": {"a": 3}}),
    ]
    assert [
        row[2:] for row in tuples(run_on(ping_metric_monthly, usage_pings=pings * 2))
    ] == [
        (OCT, "counts.a", "all", 10, 10),
        (OCT, "counts_monthly.b", "28d", 4, 4),
        (DEC, "counts.a", "all", 25, 15),
        (JAN, "counts.a", "all", 3, 0),
    ]


def test_counter_smoothing_interpolates_gaps_using_daily_rate(run_on):
    readings = {"2023-10-31": 100, "2023-12-10": 110, "2024-01-10": -1}
    pings = [
        make_ping(n, day, {"counts": {"issues": n}}) for day, n in readings.items()
    ]
    monthly_df = run_on(ping_counter_smoothing, usage_pings=pings)
    assert [
        row[3:] for row in tuples(monthly_df.filter("metrics_path = 'counts.issues'"))
    ] == [
        (OCT, 100, None, None),
        (NOV, None, None, 8),
        (DEC, 110, 10, 8),
        (JAN, None, None, None),
    ]


def test_fleet_estimates_scale_usage_by_subscription_or_seat_reporting_rate(run_on):
    charges = [
        make_charge("A", 1, "2024-01-01", license_md5="a", quantity=2),
        make_charge("B", 1, "2024-01-01", license_md5="b", quantity=5),
        make_charge("late", 1, "2024-01-02", license_md5="c"),
    ]
    pings = [
        make_ping(
            n,
            "2024-01-09",
            {"usage_by_stage_monthly": {"x": n}},
            host_id=n,
            license_md5=license_md5,
        )
        for n, license_md5 in enumerate("aac", start=1)
    ]
    estimates_df = run_on(
        ping_fleet_estimates, usage_pings=pings, subscription_charges=charges
    )
    assert [row[2:] for row in tuples(estimates_df)] == [
        ("seats", 3, 2, 5, 2 / 7, 11),
        ("subscriptions", 3, 1, 1, 0.5, 6),
    ]


def test_license_expires_at_midnight_and_weeks_start_on_sunday(run_on):
    license_fields = {"edition": "EEP", "license_expires_on": on("2023-12-31")}
    pings = [
        make_ping(1, "2023-12-30", {}, edition="CE", app_version="7.10.2-PRE"),
        make_ping(2, "2023-12-31", {}, **license_fields),
        make_ping(3, "2024-01-01", {}, app_version="next", **license_fields),
        make_ping(4, "2024-01-02", {}, app_version="%VERSION%"),
    ]
    assert [
        row[2:] for row in tuples(run_on(ping_instance_dimension, usage_pings=pings))
    ] == [
        ("CE", "Core", 7, 10, True, False, True),
        ("EE", "Premium", 8, 0, False, True, False),
        ("EE", "Core", None, None, False, True, True),
    ]


def test_versions_are_compared_numerically(run_on):
    values_by_version = {"7.10.0": 1, "7.9.5": 0, "9.0.0": -1, "next": 1}
    pings = [
        make_ping(n, "2024-01-01", {"m": value}, host_id=n, app_version=version)
        for n, (version, value) in enumerate(values_by_version.items())
    ]
    actual = tuples(run_on(ping_metric_versions, usage_pings=pings))
    assert actual == [("m", "EE", False, "7.9", "7.10", 2)]


def test_expired_license_maps_to_nearest_active_renewal(run_on):
    charges = [
        make_charge(
            "A",
            1,
            "2021-01-01",
            "2022-01-01",
            license_md5="a",
            renewal_names="B || gone",
        ),
        make_charge("B", 1, "2022-01-01", "2023-01-01", renewal_names="D || C || A"),
        make_charge("C", 1, "2022-06-01", "2024-01-01", renewal_names="A"),
        make_charge("D", 1, "2023-01-01", "2024-01-01"),
    ]
    days = ["2021-12-31", "2022-07-01", "2023-01-01", "2024-01-01"]
    pings = [make_ping(n, day, {}, license_md5="a") for n, day in enumerate(days)]
    result_df = run_on(
        ping_active_subscription_map, usage_pings=pings, subscription_charges=charges
    )
    assert [row[2:] for row in tuples(result_df)] == [
        ("A", 0),
        ("B", 1),
        ("C", 2),
        (None, None),
    ]


def test_settings_are_split_across_tables_at_column_limit(run_on, warehouse):
    pings = [
        make_ping(
            1, "2024-01-01", {"settings": {"z": True, "b": "x", "skipped": None}}
        ),
        make_ping(2, "2024-01-01", {"settings": {"z": True, "a": 1}}, host_id=2),
    ]
    job = partial(ping_settings_wide, warehouse=warehouse.path, columns_per_table=2)
    assert tuples(run_on(job, usage_pings=pings)) == [
        ("a", None, 1, 2),
        ("a", "1", 1, 2),
        ("b", None, 1, 3),
        ("b", "x", 1, 3),
        ("z", "true", 2, 1),
    ]
    assert warehouse.table("settings_wide").read().columns == [
        "uuid",
        "host_id",
        "z",
        "a",
    ]
    assert tuples(warehouse.table("settings_wide_2").read()) == [
        ("u", 1, "x"),
        ("u", 2, None),
    ]


def test_uncharged_months_fall_back_to_latest_charged_month(run_on, warehouse):
    charges = [
        make_charge(
            "S", 10, "2023-11-15", "2023-12-01", license_sha256="x", quantity=3
        ),
        make_charge(
            "S", None, "2023-12-31", "2023-12-31", license_md5="y", quantity=None
        ),
        make_charge("never", 1, None, license_md5="z"),
    ]
    days = ["2023-10-31", "2023-12-20", "2024-01-05", "2024-02-01"]
    pings = [
        make_ping(n, d, {"active_user_count": n - 1}, license_md5="y")
        for n, d in enumerate(days)
    ]
    pings.append(make_ping(9, days[0], {}, host_id=2, license_md5="z"))
    job = partial(uncharged_subscription_pings, warehouse=warehouse.path)
    assert tuples(run_on(job, usage_pings=pings, subscription_charges=charges)) == [
        ("u", 1, OCT, "S", 0, None, None, DEC, 3, 10, 120),
        ("u", 1, JAN, "S", 2, None, 1, DEC, 3, 10, 120),
    ]
    stored_df = (
        warehouse.table("subscription_ping_months")
        .read()
        .filter("NOT is_missing_charge")
    )
    assert tuples(stored_df, "ping_month", "ping_id") == [(NOV, None), (DEC, 1)]


def test_rolling_facts_upsert_rows_apply_retention_and_track_source_schema(warehouse):
    days = [
        "2022-12-31",
        "2023-01-01",
        "2023-07-31",
        "2023-08-01",
        "2024-01-31",
        "2024-02-01",
    ]
    pings_df = raw(
        "usage_pings",
        *[make_ping(n, d, {"counts": {"a": n - 2}}) for n, d in enumerate(days)],
    )
    assert (
        "zone"
        in refresh_rolling_facts(
            pings_df.withColumn("zone", F.lit("north")), warehouse, JAN
        ).columns
    )
    for _ in range(2):
        fact_df = refresh_rolling_facts(pings_df, warehouse, FEB)
        assert "zone" not in fact_df.columns
        assert tuples(
            fact_df, "ping_id", "metric_value", "has_timed_out", "in_six_months"
        ) == [
            (1, 0, True, False),
            (2, 0, False, False),
            (3, 1, False, True),
            (4, 2, False, True),
        ]
    assert tuples(warehouse.table(SHORT_FACT).read(), "ping_id") == [(3,), (4,)]


def test_reset_counter_counts_from_zero_and_unchanged_counter_is_inactive(run_on):
    pings = [
        make_ping(
            n,
            str(month),
            {"usage_by_stage": {"plan": {"x": value}}, "active_user_count": 8},
        )
        for n, (month, value) in enumerate([(OCT, 5), (NOV, 5), (DEC, 9), (JAN, 2)])
    ]
    assert tuples(run_on(ping_stage_adoption, usage_pings=pings)) == [
        (OCT, "plan", 1, 1, 8, 5),
        (NOV, "plan", 1, 0, 0, 0),
        (DEC, "plan", 1, 1, 8, 4),
        (JAN, "plan", 1, 1, 8, 2),
    ]


def test_topology_preserves_nodes_without_services_and_pings_without_nodes(run_on):
    nodes = [{"cpus": 4, "services": ["web", "web"]}, {"services": []}]
    # The last payload is deliberately truncated.
    payloads = [{"topology": {"nodes": nodes}}, {}, "{"]
    pings = [make_ping(n, str(JAN), payload) for n, payload in enumerate(payloads)]
    assert tuples(run_on(ping_topology_services, usage_pings=pings * 2)) == [
        (0, 0, 0, 2, 4, "web"),
        (0, 0, 1, 2, 4, "web"),
        (0, 1, None, 2, None, None),
        (1, None, None, 0, None, None),
    ]


def test_ip_country_map_uses_matching_range_with_highest_start(run_on):
    ranges = [
        {"first_ip": 0, "last_ip": 256, "cidr_block": "outer", "country_code": "XA"},
        {"first_ip": 5, "last_ip": 5, "cidr_block": "inner"},
    ]
    addresses = ["0.0.0.5", "0.0.1.0", "0.0.1.1", "0.0.0.256", "::1"]
    pings = [
        make_ping(n, str(DEC), {}, source_ip=address)
        for n, address in enumerate(addresses)
    ]
    inner_hash, outer_hash = (
        hashlib.sha256(f"{ip}ip-salt".encode()).hexdigest() for ip in addresses[:2]
    )
    actual = tuples(run_on(ip_country_map, usage_pings=pings, ip_ranges=ranges))
    assert set(actual) == {(inner_hash, "inner", None), (outer_hash, "outer", "XA")}


def test_subscription_health_uses_largest_installation(run_on):
    payloads = [
        {"active_user_count": 9, "license_billable_users": 3},
        {"active_user_count": 8},
        {},
    ]
    pings = [
        make_ping(n, f"2024-01-0{n}", payload, license_md5="a")
        for n, payload in enumerate(payloads, start=1)
    ]
    charges = [make_charge("S", 1, "2023-11-02", license_md5="a", quantity=4)]
    health_df = run_on(
        subscription_health_metrics, usage_pings=pings, subscription_charges=charges
    )
    actual = tuples(health_df, "snapshot_month", "ping_id", "license_utilization")
    assert actual == [(DEC, None, None), (JAN, 1, 0.75)]


def test_stage_usage_uses_latest_reported_value_per_metric(run_on):
    stage_payloads = [
        {"plan": {"x": 5, "deep": {"y": 2}}, "other": {"z": 1}},
        {"plan": {"x": 1, "w": 0}},
    ]
    pings = [
        make_ping(
            n,
            str(JAN),
            {"usage_by_stage_monthly": payload},
            license_md5="a",
            license_sha256="b",
        )
        for n, payload in enumerate(stage_payloads)
    ]
    charges = [make_charge("S", 1, None, license_md5="a", license_sha256="b")]
    usage_df = run_on(
        account_stage_usage, usage_pings=pings, subscription_charges=charges
    )
    assert tuples(usage_df) == [("a", JAN, 2, 0, 0, 2, 3, 0, 0, 0, 0)]
