"""Tests for the ledger, sales target, lead and touchpoint jobs against hand-calculated results."""

from decimal import Decimal

import pytest

from martwright.finance.budgets import UNCLASSIFIED, budget_against_actuals
from martwright.finance.income_statement import income_statement_run
from martwright.marketing.leads import lead_to_revenue
from martwright.marketing.touchpoints import touchpoint_attribution_models
from martwright.sales.velocity import sales_velocity_against_targets
from tests.rows import DEC, FEB, JAN, NOV, make_account, at, make_deal, on
from tests.tables import tuples

RATE_RECORD = {"record_type": "rate", "from_subsidiary": "North", "to_subsidiary": "HQ"}
DEPARTMENT_RECORD = {"record_type": "department", "sales_geo": "EMEA"}
REFERENCE_RECORDS = [
    {"record_type": "account", "record_name": "Sales", "account_number": "4000"},
    {"record_type": "account", "record_name": "Pay", "account_number": "6010.1"},
    {"record_type": "account", "record_name": "Beyond", "account_number": "6999.1"},
    DEPARTMENT_RECORD | {"record_name": "Top", "department_id": 1},
    DEPARTMENT_RECORD
    | {"record_name": "Team", "department_id": 2, "parent_department_id": 1},
    RATE_RECORD | {"period_month": DEC, "average_rate": Decimal("0.5")},
    RATE_RECORD | {"period_month": JAN},
]


def make_ledger_lines(*lines):
    columns = [
        "account_number",
        "department_id",
        "period_month",
        "subsidiary",
        "budget_category",
    ]
    rows = [
        dict(
            zip(columns, rest),
            line_id=n,
            transaction_id=1,
            amount=Decimal(amount),
            is_deleted=False,
        )
        for n, (amount, *rest) in enumerate(lines)
    ]
    return [*rows, *rows, rows[0] | {"line_id": 99, "is_deleted": True}]


def make_touchpoint(touchpoint_id, day, person_id=1, deal_id=None, is_deleted=False):
    return {
        "touchpoint_id": touchpoint_id,
        "person_id": person_id,
        "opportunity_id": deal_id,
        "touched_at": day and at(f"2024-01-{day:02} 12:00"),
        "is_deleted": is_deleted,
    }


def test_income_statement_rounds_after_summing_and_negates_income(run_on):
    lines = make_ledger_lines(
        *[("-0.01", "4000", 2, DEC, "North")] * 3,
        (5, "6010.1", None, JAN, "North"),
        (7, "6010.1", 9, FEB, "HQ"),
        (9, "6010.1", 9, FEB, "North"),
        (9, "6999.1", 9, FEB, "HQ"),
        (9, "6010.1", 9, FEB, "HQ", "Plan"),
    )
    assert tuples(
        run_on(income_statement_run, ledger_lines=lines, ledger_setup=REFERENCE_RECORDS)
    ) == [
        (
            1,
            "4000",
            2,
            DEC,
            "1-income",
            "4000 - Sales",
            "N/A",
            "Team",
            "FY24-Q4",
            Decimal("0.02"),
        ),
        (
            1,
            "6010.1",
            None,
            JAN,
            "3-expense",
            "6010.1 - Pay",
            None,
            None,
            "FY24-Q4",
            None,
        ),
        (1, "6010.1", 9, FEB, "3-expense", "6010.1 - Pay", None, None, "FY25-Q1", 7),
    ]


def test_actuals_join_every_budget_and_cumulative_variance_resets_in_february(run_on):
    lines = make_ledger_lines(
        (10, "6010.1", 2, DEC, "North"),
        (99, "6010.1", 2, JAN, "North"),
        (8, "6010.1", 2, JAN, "HQ", "Plan"),
        (1, "6010.1", 2, FEB, "HQ"),
        (3, "6010.1", None, FEB, "HQ", "Board"),
        (9, "4000", 2, FEB, "HQ", "Unused"),
    )
    result_df = run_on(
        budget_against_actuals, ledger_lines=lines, ledger_setup=REFERENCE_RECORDS
    )
    assert tuples(result_df.drop("fiscal_quarter", "variance")) == [
        (None, FEB, "Board", UNCLASSIFIED, 2025, 0, 3, -3, 0),
        (None, FEB, "Plan", UNCLASSIFIED, 2025, 0, 0, 0, 0),
        (2, DEC, "Board", "Top", 2024, 5, 0, 5, 0),
        (2, DEC, "Plan", "Top", 2024, 5, 0, 5, 0),
        (2, JAN, "Board", "Top", 2024, 0, 0, 5, 1),
        (2, JAN, "Plan", "Top", 2024, 0, 8, -3, 1),
        (2, FEB, "Board", "Top", 2025, 1, 0, 1, 0),
        (2, FEB, "Plan", "Top", 2025, 1, 0, 1, 0),
    ]


def test_sales_velocity_tracks_stage_and_close_quarter_changes_against_targets(run_on):
    versions = [
        make_deal("d", "2023-01-01", "3-Evaluation", 30, "2023-11-05"),
        make_deal("d", "2024-01-30", "4-Proposal", 30, "2023-11-05"),
        make_deal(
            "d", "2024-01-31", "4-Proposal", 30, "2024-02-01", account_id="unknown"
        ),
        make_deal(
            "e",
            "2024-01-30 23:59",
            "Closed Won",
            40,
            "2024-01-31",
            order_type="Renewal",
        ),
        make_deal("f", "2023-01-01", "10-Duplicate", 9, "2023-11-05"),
    ]
    velocity_df = run_on(
        sales_velocity_against_targets,
        opportunity_versions=versions,
        crm_accounts=[make_account("a", geo="EMEA")],
        ledger_lines=make_ledger_lines(
            (100, "9000", 2, JAN, "HQ", "Plan"), (7, "9000", 2, JAN, "HQ")
        ),
        ledger_setup=REFERENCE_RECORDS,
    )
    assert tuples(
        velocity_df.filter("snapshot_date NOT BETWEEN '2023-05-02' AND '2024-01-29'")
    ) == [
        (NOV, "EMEA", on("2023-05-01"), -185, 0, 30, 30, 0, 100, 0.3),
        (NOV, "EMEA", on("2024-01-30"), 89, 40, 30, 30, 30, 100, 0.5),
        (NOV, "EMEA", on("2024-01-31"), 90, 40, 0, 0, 0, 100, 0),
        (FEB, "Unknown", on("2024-01-30"), -1, 0, 0, 0, 0, 0, None),
        (FEB, "Unknown", on("2024-01-31"), 0, 0, 30, 30, 30, 0, None),
    ]


def test_attribution_weights_milestones_and_splits_remainder_across_earlier_touchpoints(
    run_on,
):
    touchpoints = [make_touchpoint(day, day, deal_id="d") for day in range(1, 7)]
    touchpoints += [
        make_touchpoint(7, 2),
        make_touchpoint(8, 2),
        make_touchpoint(9, 9),
        make_touchpoint(10, 9, 2, "unknown"),
    ]
    touchpoints += [make_touchpoint(11, None), make_touchpoint(12, 1, is_deleted=True)]
    weights_df = run_on(
        touchpoint_attribution_models,
        marketing_touchpoints=touchpoints * 2,
        crm_people=[{"person_id": 1, "created_at": at("2024-01-03 12:00")}],
        opportunity_versions=[
            make_deal(
                "d",
                "2024-01-05",
                "1-Discovery",
                200,
                "2024-03-01",
                created_date=on("2024-01-05"),
            )
        ],
    )
    expected = [
        (1, 1, 0.4, 0.3, 60),
        (2, 0, 0.2, 0.05, 10),
        (3, 0, 0.4, 0.3, 60),
        (4, 0, 0, 0.05, 10),
        (5, 0, 0, 0.3, 60),
        (6, 0, 0, 0, 0),
        (7, 1, 0.5, None, None),
        (8, 0, 0.5, None, None),
        (9, 0, 0, None, None),
        (10, 1, 1, 1, None),
    ]
    actual = tuples(
        weights_df, "touchpoint_id", "first_weight", "u_weight", "w_weight", "w_net_arr"
    )
    assert actual == list(map(pytest.approx, expected))


def test_leads_full_outer_join_deals_on_account_family(run_on):
    leads = [(1, "a", "2023-05-31"), (2, "b", "2023-06-01"), (3, "a", "2023-06-02")]
    leads.append((4, None, None))
    people = [
        {
            "person_id": person_id,
            "account_id": account_id,
            "qualified_at": day and at(day),
        }
        for person_id, account_id, day in leads
    ]
    versions = [
        make_deal("d", "2023-06-01", "Closed Won", 5, "2023-06-01"),
        make_deal("e", "2023-06-01", "Closed Won", 5, "2023-06-01", account_id=None),
        make_deal("f", "2023-06-01", "Closed Won", 5, "2023-06-01", account_id="c"),
        make_deal("g", "2023-06-01", "Closed Won", 5, "2023-06-01", is_deleted=True),
    ]
    result_df = run_on(
        lead_to_revenue,
        crm_people=people,
        crm_accounts=[
            make_account("a", "p"),
            make_account("b", "p"),
            make_account("c", "q"),
        ],
        opportunity_versions=versions,
        marketing_touchpoints=[
            make_touchpoint(1, 1),
            make_touchpoint(1, 1),
            make_touchpoint(2, None),
            make_touchpoint(3, 1, deal_id="d"),
        ],
    )
    columns = ["family_id", "touch_count", "mql_order_type", "is_first_order_available"]
    assert tuples(result_df, "person_id", "opportunity_id", *columns) == [
        (None, "e", None, None, None, True),
        (None, "f", "q", None, None, False),
        (1, "d", "p", 2, "New", False),
        (2, "d", "p", 0, None, False),
        (3, "d", "p", 0, "Growth", False),
        (4, None, None, 0, None, True),
    ]
