"""Tests for reports built from external system data, using small hand-calculated examples."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.finance.ledger import (
    age_receivables,
    build_balance_sheet,
    compute_scheduled_revenue,
)
from martwright.marketing.account_matching import (
    match_namespaces_to_accounts,
    match_users_to_accounts,
)
from martwright.marketing.attribution import (
    attribute_linearly,
    summarize_qualifications,
)
from martwright.marketing.contact_mart import bucket_days, marketing_contact_mart
from martwright.namespaces.membership import resolve_effective_access
from martwright.namespaces.quota import compute_storage_usage
from martwright.people.headcount import rolling_headcount
from martwright.people.hiring import build_funnel_stages, build_scorecard
from martwright.people.org_chart import build_management_chains
from martwright.people.promotions import compute_promotion_rates
from martwright.revenue.movement import GRAINS, arr_delta_parent_month
from martwright.sales.accounts import build_account_year_summary
from martwright.sales.coverage import open_deals_per_quarter_day, fit_quarter_curves
from martwright.sales.management_cut import build_management_rollup
from martwright.sales.targets import allocate_daily_targets, build_daily_ramp_status
from tests.tables import create_df, raw, tuples, write_raw_tables

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))
CHARGE = {
    "charge_id": "c",
    "subscription_name": "S",
    "subscription_version": 1,
    "subscription_status": "Active",
    "charge_type": "Recurring",
    "rate_plan_name": "SaaS",
    "product_tier": "Premium",
    "account_id": "a",
    "namespace_id": 10,
    "license_md5": "licence",
    "quantity": 5,
    "mrr": Decimal(100),
    "term_start_date": date(2022, 6, 1),
    "term_end_date": date(2024, 6, 1),
    "effective_start_date": date(2022, 6, 1),
    "effective_end_date": date(2024, 6, 1),
}


@pytest.mark.parametrize("grain", GRAINS)
def test_arr_deltas_sum_to_ending_arr_at_every_grain(spark, hostile_dir, grain):
    deltas = arr_delta_parent_month(spark, hostile_dir, grain=grain)
    checks = deltas.groupBy(*GRAINS[grain]).agg(
        F.sum(F.col("end_arr") - F.col("beg_arr")) == F.max_by("end_arr", "arr_month"),
        F.count_if(F.col("change_type") == "New"),
    )
    assert {row[-2:] for row in checks.collect()} == {(True, 1)}


def test_balance_sheet_converts_currency_by_account_rate_type():
    ledger_lines = create_df(
        """subsidiary_id int, account_code string, rate_type string, period_month date,
        amount double""",
        *[
            (1, rate_type, rate_type, JAN, 10.0)
            for rate_type in ("current", "average", "historical")
        ],
        (1, "historical", "historical", MAR, 1.0),
    )
    rates = create_df(
        """subsidiary_id int, period_month date, current_rate double, average_rate double,
        historical_rate double""",
        *[
            (1, month, 2.0 * n, 3.0 * n, 5.0 * n)
            for n, month in enumerate([JAN, FEB, MAR], 1)
        ],
    )
    balance_sheet = build_balance_sheet(ledger_lines, rates)
    assert balance_sheet.count() == 9
    closing_balances = balance_sheet.where(F.col("period_month") == MAR)
    assert tuples(
        closing_balances, "account_code", "activity", "balance", "converted_balance"
    ) == [
        ("average", 0, 10, 30),
        ("current", 0, 10, 60),
        ("historical", 1, 11, 65),
    ]


def test_scheduled_revenue_is_reported_from_booking_until_recognition():
    schedule = create_df(
        "product_tier string, booked_month date, revenue_month date, amount decimal(18,2)",
        *[(None, FEB, month, Decimal(5)) for month in (JAN, FEB, APR)],
    )
    waterfall = compute_scheduled_revenue(schedule, APR)
    assert tuples(waterfall, "as_of_month", "months_ahead") == [
        (FEB, 0),
        (FEB, 2),
        (MAR, 1),
    ]


def test_each_aging_bucket_lists_all_overdue_invoices_for_customer():
    invoices = create_df(
        "customer_id int, invoice_number int, amount double, due_date date",
        *[
            (1, 10, 1.0, JAN),
            (1, 9, None, FEB),
            (1, 8, 4.0, date(2024, 3, 2)),
            (2, 7, 8.0, JAN),
        ],
    )
    aging = age_receivables(
        invoices, create_df("customer_id int, customer_name string", (1, "A")), APR
    )
    assert tuples(aging, "day_range", "open_amount", "open_invoices") == [
        ("2: 30-60", 0, "9, 10"),
        ("4: >90", 1, "9, 10"),
    ]


def test_linear_attribution_splits_arr_across_touchpoints_and_campaigns():
    deals = create_df("deal_id int, net_arr double", (1, 100.0), (2, 7.0))
    touchpoints = create_df(
        "deal_id int, campaign_id int", (1, 1), (1, 1), (1, 2), (1, None), (3, 1)
    )
    attribution = attribute_linearly(deals, touchpoints)
    assert tuples(
        attribution, "campaign_id", "linear_net_arr", "per_campaign_net_arr"
    ) == [
        (None, 25, None),
        (1, 50, 50),
        (2, 25, 50),
    ]


def test_linear_attribution_handles_duplicates_and_nulls():
    deals = create_df(
        "deal_id long, net_arr double", (1, 9.0), (1, 3.0), (2, None), (None, 5.0)
    )
    touchpoints = create_df(
        "deal_id int, campaign_id int", (1, 1), (1, 1), (1, 2), (2, None), (None, 1)
    )
    assert tuples(attribute_linearly(deals, touchpoints)) == [
        (1, 1, 2, 3, 2, 2, 1.5),
        (1, 1, 2, 3, 2, 6, 4.5),
        (1, 2, 1, 3, 2, 1, 1.5),
        (1, 2, 1, 3, 2, 3, 4.5),
        (2, None, 1, 1, 0, None, None),
    ]
    assert tuples(attribute_linearly(deals, touchpoints.limit(0))) == []


def test_qualifications_are_deduplicated_across_leads_and_contacts():
    schema = "person_id int, event_date date"
    leads = create_df(schema, (1, FEB), (1, FEB))
    contacts = create_df(schema, (1, FEB), (1, MAR))
    touchpoints = create_df(
        f"{schema}, touchpoint_id int",
        (1, JAN, 1),
        (1, APR, 1),
        (1, FEB, 2),
        (2, JAN, 3),
    )
    assert tuples(summarize_qualifications(leads, contacts, touchpoints)) == [
        (1, FEB, MAR, 1, 1, 2, 1, 2)
    ]


def test_account_matching_weights_creator_above_regular_user():
    # Synthetic email addresses.
    users = raw(
        "app_users",
        {"id": 1, "email": "x@A.example "},
        {"id": 2, "email": "y@b.example"},
    )
    accounts = raw(
        "crm_accounts",
        *[
            {"account_id": n, "web_domain": f"{n}.example", "is_deleted": False}
            for n in "ab"
        ],
    )
    members = create_df(
        "namespace_id int, user_id bigint, role string",
        *[
            (1, 1, "creator"),
            (1, 2, "user"),
            (1, 2, "user"),
            (1, 3, "user"),
            (2, 3, "user"),
        ],
    )
    (best_match,) = tuples(
        match_namespaces_to_accounts(members, match_users_to_accounts(users, accounts))
    )
    assert best_match == (
        1,
        "a",
        pytest.approx(1 / 3),
        pytest.approx(1 / 3),
        pytest.approx(100 / 3),
        2,
    )


def test_descendants_inherit_grants_once_in_cyclic_hierarchy():
    earlier = datetime(2024, 1, 1)
    later = datetime(2024, 2, 1)
    namespaces = create_df(
        "id int, parent_id int, created_at timestamp_ntz",
        (1, 2, earlier),
        (2, 1, later),
        (3, 2, None),
    )
    grants = create_df(
        "namespace_id int, user_id int, access_level int, granted_at timestamp_ntz",
        *[(1, 7, 30, earlier), (3, 7, 50, earlier), (99, 7, 50, earlier)],
    )
    assert tuples(resolve_effective_access(namespaces, grants)) == [
        (1, 7, 30, earlier, 1, "Direct"),
        (2, 7, 30, later, 1, "Inherited"),
        (3, 7, 50, None, 2, "Direct"),
    ]


def test_storage_quota_applies_per_repository_and_rolls_up_to_root_namespace():
    namespaces = create_df("id int, parent_id int", (1, None), (2, 1))
    repositories = create_df(
        "namespace_id int, stored_bytes bigint", (1, 2), (2, 13), (9, 99)
    )
    assert tuples(compute_storage_usage(repositories, namespaces, free_bytes=10)) == [
        (1, 2, 1, 15, 3)
    ]


def test_headcount_includes_separation_date_and_suppresses_small_groups():
    employees = create_df(
        "hired_on date, left_on date, team string",
        *[(date(2020, 1, 1), None, "big")] * 4,
        (date(2024, 1, 2), date(2024, 1, 31), None),
    )
    report = rolling_headcount(employees, ["team"], JAN, FEB).where(
        "breakout_value <> 'big'"
    )
    columns = ["breakout_value", "report_month", "headcount_end", "rolling_headcount"]
    assert tuples(report, *columns, "rolling_separations") == [
        ("Unknown", JAN, None, 0.5, 1),
        ("Unknown", FEB, None, 0.25, 1),
        ("all", JAN, 5, 4.5, 1),
        ("all", FEB, 4, 4.25, 1),
    ]


def test_promotion_rates_use_twelve_month_window_and_distinct_headcount():
    employees = create_df("employee_id int, division string", (1, "sales"), (2, "idle"))
    pay_records = create_df(
        "employee_id int, record_id int, effective_at timestamp_ntz, pay double",
        (1, 1, datetime(2020, 1, 1), 100.0),
        (1, 2, datetime(2023, 2, 1), 110.0),
        (1, 3, datetime(2023, 3, 1), 165.0),
    )
    assert tuples(compute_promotion_rates(employees, pay_records, JAN, FEB)) == [
        ("idle", JAN, 0, 0, None, None),
        ("idle", FEB, 0, 0, None, None),
        ("sales", JAN, 1, 2, 2, pytest.approx(0.3)),
        ("sales", FEB, 1, 1, 1, pytest.approx(0.5)),
    ]


def test_promotion_rates_handle_duplicates_and_nulls():
    employees = create_df(
        "employee_id int, division string",
        *[
            (1, "twice"),
            (1, "twice"),
            (2, "undated"),
            (3, None),
            (None, "nobody"),
            (4, "unpaid"),
        ],
    )
    pay_records = create_df(
        "employee_id int, record_id int, effective_at timestamp_ntz, pay double",
        *[(n, 1, datetime(2023, 12, 1), 100.0) for n in (1, 3, 4, 5, None)],
        *[(n, 3, datetime(2024, 2, 1), 150.0) for n in (1, 1, 3, 4, 5, None)],
        *[
            (2, 1, None, 100.0),
            (2, 2, None, 100.0),
            (2, 3, datetime(2024, 2, 1), 125.0),
        ],
        (4, 2, datetime(2024, 2, 1), None),
    )
    assert tuples(compute_promotion_rates(employees, pay_records, JAN, FEB)) == [
        *[
            (division, month, 0, 0, None, None)
            for division in (None, "nobody")
            for month in (JAN, FEB)
        ],
        ("twice", JAN, 1, 0, 0, None),
        ("twice", FEB, 1, 2, 2, 0.5),
        ("undated", JAN, 1, 0, 0, None),
        ("undated", FEB, 1, 1, 1, 0.25),
        ("unpaid", JAN, 1, 0, 0, None),
        ("unpaid", FEB, 1, 0, 0, None),
    ]
    without_records = compute_promotion_rates(employees, pay_records.limit(0), JAN, JAN)
    assert (
        tuples(without_records, "headcount", "promotions", "median_raise")
        == [(0, 0, None)] * 5
    )
    assert (
        tuples(compute_promotion_rates(employees.limit(0), pay_records, JAN, FEB)) == []
    )


def test_management_levels_are_numbered_from_root():
    employees = create_df(
        "employee_id int, manager_id int, role_name string",
        *[(1, None, "chief"), (2, 1, "lead"), (3, 2, "rep"), (4, 4, "own manager")],
    )
    assert tuples(build_management_chains(employees, levels=2)) == [
        (1, "chief", 0, None, "", None, None),
        (2, "lead", 1, "chief", "chief", "chief", None),
        (3, "rep", 2, "lead", "chief > lead", "chief", "lead"),
    ]


def test_management_chain_deeper_than_level_columns_is_not_truncated():
    rows = [(n, n - 1 if n else None, role) for n, role in enumerate("abcdefghijklmn")]
    chains = build_management_chains(
        create_df("employee_id int, manager_id int, role_name string", *rows)
    )
    assert tuples(chains)[-1] == (
        13,
        "n",
        13,
        "m",
        " > ".join("abcdefghijklm"),
        *"abcde",
    )


def test_hiring_funnel_deduplicates_repeated_stages():
    entries = [("Screen", 1), ("Interview", 3), ("Screen", 4), ("Hired", 10)]
    events = create_df(
        "application_id int, stage_name string, entered_at timestamp_ntz",
        *[(1, stage, datetime(2024, 1, day)) for stage, day in entries],
    )
    funnel = build_funnel_stages(events, "Hired")
    assert tuples(
        funnel, "stage_number", "next_stage", "days_in_stage", "is_hired"
    ) == [
        (1, "Interview", 2, True),
        (2, "Hired", 7, True),
        (3, None, None, True),
    ]


def test_scorecard_baseline_excludes_bottom_decile():
    metrics = create_df(
        "report_month date, metric_name string, metric_value double",
        *[(JAN, "hires", float(value)) for value in range(11)],
        *[(JAN, "all equal", 3.0)] * 2,
    )
    baselines = build_scorecard(metrics).select("metric_name", "p25", "p100").distinct()
    assert tuples(baselines) == [("all equal", None, None), ("hires", 4, 10)]


def test_daily_targets_are_backfilled_with_period_to_date_totals():
    targets = create_df(
        "rep int, target_month date, monthly_target int", (1, FEB, 29 * 31)
    )
    daily_targets = allocate_daily_targets(targets, "rep", JAN)
    target_columns = [
        "daily_target",
        "wtd_target",
        "mtd_target",
        "qtd_target",
        "ytd_target",
    ]
    fiscal_year_boundary = daily_targets.where(
        F.col("target_date").isin(date(2024, 1, 31), FEB)
    )
    assert daily_targets.count() == 60
    assert tuples(fiscal_year_boundary, *target_columns) == [
        (29, 116, 899, 899, 899),
        (31, 147, 31, 31, 31),
    ]


def test_start_after_monthly_cutoff_extends_ramp_by_one_month():
    reps = create_df(
        "owner_id int, started_on date, left_on date",
        *[(1, date(2024, 1, 13), MAR), (2, date(2024, 1, 14), MAR)],
    )
    activity = create_df(
        "owner_id int, report_date date, opportunity_id int", *[(1, MAR, 5)] * 2
    )
    last_day_status = build_daily_ramp_status(reps, activity).where(
        F.col("report_date") == MAR
    )
    assert tuples(last_day_status, "ramp_status", "deals_touched") == [
        ("Active", 1),
        ("Ramping", 0),
    ]


def test_rollup_distinguishes_subtotals_from_null_groups():
    deals = create_df(
        "quarter_start date, geo string, account_id int, net_arr int, is_won boolean",
        *[(FEB, None, 1, 30, True), (FEB, None, 1, 99, False)],
    )
    targets = create_df(
        "quarter_start date, geo string, target_arr int", (FEB, "EMEA", 60)
    )
    assert tuples(
        build_management_rollup(deals, targets, ["geo"]).drop("quarter_start")
    ) == [
        (0, None, 30, 0, None, 0.5, 1),
        (0, "EMEA", 0, 60, 0, None, 0),
        (1, "Total", 30, 60, 0.5, 0.5, 1),
    ]


def test_coverage_curves_match_least_squares_fit_of_closed_quarters(spark, sample_dir):
    daily_pipeline = open_deals_per_quarter_day(spark, sample_dir).checkpoint()
    amer_pdf = daily_pipeline.where("geo = 'AMER'").toPandas()
    amer_pdf = amer_pdf.sort_values("snapshot_date").astype(
        {"won_net_arr": float, "open_net_arr": float}
    )
    remaining_arr = (
        amer_pdf.won_net_arr.where(amer_pdf.quarter_day == 90).bfill()
        - amer_pdf.won_net_arr
    )
    observed_coverage = (amer_pdf.open_net_arr / remaining_arr)[remaining_arr > 0]
    coefficients = np.polyfit(
        amer_pdf.quarter_day[observed_coverage.index], observed_coverage, 4
    )

    curves = fit_quarter_curves(daily_pipeline).checkpoint()
    assert (
        curves.count() == (daily_pipeline.select("geo").distinct().count() + 1) * 2 * 92
    )
    fitted = curves.where("geo = 'AMER' AND curve_name = 'coverage'")
    actual = [value for _, value in tuples(fitted, "quarter_day", "fitted_value")]
    assert actual == pytest.approx(np.polyval(coefficients, range(-1, 91)), abs=1e-6)


def test_underdetermined_curve_fit_returns_null():
    daily_pipeline = create_df(
        "geo string, snapshot_date date, quarter_day int, open_net_arr int, won_net_arr int",
        *[("EMEA", date(2024, 1, 29 + n), 88 + n, 5, n) for n in range(3)],
    )
    curves = (
        fit_quarter_curves(daily_pipeline)
        .where("geo = 'EMEA'")
        .drop("geo", "quarter_day")
        .distinct()
    )
    assert tuples(curves) == [("coverage", None, 2), ("linearity", None, 3)]


def test_bucket_days_accepts_custom_boundaries():
    days = create_df("days int", (7,), (8,), (31,), (None,))
    labels = [
        label
        for _, label in tuples(days.select("days", bucket_days(F.col("days"), [30, 7])))
    ]
    assert labels == [None, "up to 7 days", "up to 30 days", "over 30 days"]


def test_account_year_summary_includes_bookings_revenue_and_renewals():
    deal = {
        "account_id": "a",
        "is_deleted": False,
        "net_arr": Decimal(1200),
        "order_type": "New",
    }
    versions = raw(
        "opportunity_versions",
        deal
        | {
            "opportunity_id": "1",
            "stage_name": "Closed Won",
            "close_date": date(2022, 5, 1),
        },
        deal | {"opportunity_id": "2", "stage_name": "1-Discovery", "close_date": MAR},
    )
    accounts = raw("crm_accounts", {"account_id": "a", "is_deleted": False})
    summary = build_account_year_summary(
        accounts, versions, raw("subscription_charges", CHARGE), FEB
    )
    arr_columns = ["new_net_arr", "open_net_arr", "premium_arr", "prior_year_end_arr"]
    assert tuples(
        summary, "fiscal_year", *arr_columns, "renewable_arr", "next_renewable_arr"
    ) == [
        (2023, 1200, 0, 1200, 0, 0, 0),
        (2024, 0, 0, 1200, 1200, 0, 1200),
        (2025, 0, 1200, 0, 1200, 1200, 0),
    ]


def test_contact_mart_aggregates_users_by_normalized_email(spark, tmp_path):
    # Synthetic users.
    users = [
        {"id": 1, "email": "Kim@firm.example", "created_at": datetime(2024, 1, 2)},
        {"id": 2, "email": "kim@firm.example ", "job_title": "CTO"},
        {"id": 3, "email": "spam@firm.example", "user_state": "banned"},
        {"id": 4, "email": "new@inbox.example"},
    ]
    snapshots = [
        {
            "id": 10,
            "owner_id": 1,
            "plan_name": plan,
            "_task_instance": day,
            "_uploaded_at": 0,
        }
        for plan, day in [("trial", "20240115"), ("premium", "20240131")]
    ]
    base_event = {"id": 1, "created_at": datetime(2024, 1, 31)}
    data_dir = write_raw_tables(
        tmp_path,
        app_users=users,
        namespace_copies=snapshots,
        subscription_charges=[CHARGE],
        ci_builds=[base_event | {"user_id": 2, "namespace_id": 10}],
        usage_pings=[
            base_event
            | {"license_md5": "licence", "payload": '{"active_user_count": 9}'}
        ],
    )
    kim, new_contact = sorted(marketing_contact_mart(spark, data_dir).collect())
    expected = {
        "contact_email": "kim@firm.example",
        "it_role": "IT Decision Maker",
        "owns_premium_plan": True,
        "days_since_trial_band": "up to 60 days",
        "paid_subscriptions": 1,
        "arr": 1200,
        "self_managed_users": 9,
        "adopted_stages": "verify",
        "days_since_sign_up": 30,
    }
    assert {name: kim[name] for name in expected} == expected
    assert (
        new_contact.owned_namespaces,
        new_contact.arr,
        new_contact.adopted_stages,
    ) == (0, 0, "")
