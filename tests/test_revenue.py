"""Tests for recurring revenue models, using charges with hand-calculated expected results."""

import hashlib
from decimal import Decimal

from martwright.revenue.deal_matching import subscription_opportunity_match
from martwright.revenue.discounts import discount_mart
from martwright.revenue.lineage import subscription_renewal_lineage
from martwright.revenue.movement import arr_change_reasons, arr_delta_parent_month
from martwright.revenue.mrr import arr_mart, mrr_fact
from martwright.revenue.renewals import VERSIONS_PER_SLICE, available_to_renew
from martwright.revenue.restatements import arr_restatements
from martwright.revenue.retention import (
    account_retention_reasons,
    parent_account_retention,
    subscription_lineage_retention,
)
from martwright.revenue.segmentation import arr_segmentation
from tests.rows import (
    DEC,
    FEB,
    JAN,
    NOV,
    OCT,
    make_account,
    at,
    make_charge,
    make_deal,
    on,
)
from tests.tables import tuples

ACCOUNT_HIERARCHY = [
    make_account("a", "p"),
    make_account("b", "p"),
    make_account("alone"),
]


def test_mrr_includes_charge_start_month_and_excludes_end_month(run_on):
    true_up = {
        "product_tier": "Trueup",
        "charge_type": "OneTime",
        "tcv": Decimal("-0.05"),
    }
    charges = [
        make_charge("ends", 10, "2023-10-31", "2023-12-31", charge_id="c"),
        make_charge("open", 7, "2024-01-31", subscription_status="Expired"),
        make_charge("true-up", None, "2023-10-31", "2023-12-01", **true_up),
        make_charge("open true-up", None, "2023-10-31", **true_up),
        make_charge("draft", 1, "2023-10-01", subscription_status="Draft"),
        make_charge("free", 0, "2023-10-01"),
        make_charge("never starts", 1, None),
        make_charge("within a month", 1, "2023-10-01", "2023-10-31"),
    ]
    fact = run_on(mrr_fact, subscription_charges=charges)
    assert tuples(fact, "subscription_name", "mrr_month", "quantity", "arr") == [
        ("ends", OCT, 1, 120),
        ("ends", NOV, 1, 120),
        ("open", JAN, 1, 84),
        ("true-up", OCT, 0, Decimal("-0.36")),
        ("true-up", NOV, 0, Decimal("-0.36")),
    ]
    assert (hashlib.md5(b"20231001-c").hexdigest(),) in tuples(fact, "mrr_id")


def test_account_arr_is_split_by_delivery_type_and_bucketed_with_inclusive_bounds(
    run_on,
):
    charges = [
        make_charge(
            "S", 100, "2023-11-01", "2024-01-01", rate_plan_name="Self-Managed saas"
        ),
        make_charge(
            "T", 25, "2023-12-01", rate_plan_name="SELF-MANAGED", product_tier="Basic"
        ),
        make_charge(
            "U",
            -26,
            "2024-01-01",
            rate_plan_name="Credit",
            product_tier=None,
            quantity=None,
        ),
        make_charge("below", "20.83", "2024-01-01", account_id="alone"),
        make_charge("above", "20.84", "2024-01-01", account_id="b"),
        make_charge("superseded", 9, "2023-01-01", subscription_status="Expired"),
        make_charge("stranger", 9, "2023-01-01", account_id="unknown"),
    ]
    below_threshold = Decimal("249.96")
    above_threshold = Decimal("250.08")
    assert tuples(
        run_on(arr_mart, subscription_charges=charges, crm_accounts=ACCOUNT_HIERARCHY)
    ) == [
        (NOV, "a", "p", 1200, 1200, 0, 0, 1, "Premium", 0, 4),
        (DEC, "a", "p", 1500, 1200, 300, 0, 2, "Basic,Premium", 1, 4),
        (JAN, "a", "p", -12, 0, 300, -312, 1, "Basic", 2, 0),
        (
            JAN,
            "alone",
            None,
            below_threshold,
            below_threshold,
            0,
            0,
            1,
            "Premium",
            0,
            1,
        ),
        (JAN, "b", "p", above_threshold, above_threshold, 0, 0, 1, "Premium", 0, 2),
    ]


def test_parent_account_arr_deltas_are_classified_by_change_type(run_on):
    charges = [
        make_charge("S", 10, "2023-06-01", "2023-09-01"),
        make_charge("T", 5, "2023-06-01", "2023-08-01", account_id="b"),
        make_charge("U", 1, "2023-11-01", "2023-12-01"),
        make_charge("V", 1, "2023-11-01", account_id="alone"),
    ]
    deltas = run_on(
        arr_delta_parent_month,
        subscription_charges=charges,
        crm_accounts=ACCOUNT_HIERARCHY,
    )
    assert [row[2:] for row in tuples(deltas)] == [
        (0, 180, 0, 2, "New"),
        (180, 180, 2, 2, "No Impact"),
        (180, 120, 2, 1, "Contraction"),
        (120, 0, 1, 0, "Churn"),
        (0, 0, 0, 0, "No Impact"),
        (0, 12, 0, 1, "Expansion"),
        (12, 0, 1, 0, "Churn"),
    ]


def test_arr_change_is_attributed_to_seats_then_tier_or_price(run_on):
    charges = [
        make_charge("S", 10, "2023-10-01", "2023-11-01", quantity=2),
        make_charge("S", 18, "2023-11-01", "2023-12-01", quantity=3),
        make_charge(
            "S", 50, "2023-12-01", "2024-01-01", quantity=7, product_tier="Ultimate"
        ),
    ]
    assert tuples(run_on(arr_change_reasons, subscription_charges=charges)) == [
        ("S", OCT, 2, 120, 0, 0, 0),
        ("S", NOV, 1, 60, 12, 0, 36),
        ("S", DEC, 4, 288, Decimal("13.71"), 96, 0),
        ("S", JAN, -7, -600, 0, 0, 0),
    ]


def test_available_to_renew_counts_each_term_once(run_on):
    terms_by_subscription = {
        "amended": [("2022-01-01", "2023-01-01"), ("2022-01-20", "2023-01-20")],
        "backed out": [("2023-02-01", "2024-02-01"), ("2022-02-01", "2023-02-01")],
        "extended": [("2022-02-01", "2023-02-01"), ("2023-02-01", "2024-01-01")],
        "renewed": [("2023-01-01", "2024-01-01"), ("2024-01-01", "2024-02-01")],
    }
    charges = [
        make_charge(name, version, *term, subscription_version=version)
        for name, terms in terms_by_subscription.items()
        for version, term in enumerate(terms, start=1)
    ]
    assert tuples(run_on(available_to_renew, subscription_charges=charges)) == [
        ("amended", 2, on("2023-01-01"), 2023, 24),
        ("backed out", 2, on("2023-02-01"), 2024, 24),
        ("extended", 2, JAN, 2024, 24),
        ("renewed", 1, JAN, 2024, 12),
        ("renewed", 2, FEB, 2025, 24),
    ]


def test_term_rollback_supersedes_previous_fourteen_versions_across_slices(run_on):
    first_version = VERSIONS_PER_SLICE - 8
    charges = [
        make_charge(
            "S", 1, f"{year}-03-01", f"{year + 1}-03-01", subscription_version=version
        )
        for version, year in enumerate([*range(2001, 2016), 1990], start=first_version)
    ]
    renewable_versions = tuples(
        run_on(available_to_renew, subscription_charges=charges), "subscription_version"
    )
    assert renewable_versions == [(first_version,), (first_version + 15,)]


def test_late_bookings_and_backdated_amendments_restate_closed_months(run_on):
    def make_version(version, mrr, booked_at, status):
        overrides = {"subscription_version": version, "subscription_status": status}
        return make_charge(
            "S", mrr, "2023-10-01", created_at=at(booked_at), **overrides
        )

    charges = [
        make_version(1, 10, "2023-11-30 23:59", "Expired"),
        make_version(2, 15, "2024-01-01", "Active"),
        make_version(3, 99, "2024-01-02", "Draft"),
    ]
    assert tuples(run_on(arr_restatements, subscription_charges=charges)) == [
        ("S", OCT, 0, 180, 180),
        ("S", NOV, 120, 180, 60),
        ("S", DEC, 120, 180, 60),
        ("S", JAN, 180, 180, 0),
    ]


def test_year_over_year_change_is_attributed_to_seats_price_or_product(run_on):
    next_year_by_account = {
        "both": (30, 3, "Premium"),
        "price": (8, 2, "Premium"),
        "product": (20, 2, "Ultimate"),
        "reduced": (2, 1, "Starter"),
        "seats": (20, 4, "Premium"),
    }
    charges = [
        make_charge(name, 10, "2023-01-01", "2023-02-01", account_id=name, quantity=2)
        for name in [*next_year_by_account, "gone"]
    ] + [
        make_charge(
            name, mrr, "2024-01-01", account_id=name, quantity=seats, product_tier=tier
        )
        for name, (mrr, seats, tier) in next_year_by_account.items()
    ]
    assert tuples(run_on(account_retention_reasons, subscription_charges=charges)) == [
        (
            "both",
            JAN,
            10,
            30,
            "Upgraded",
            "Price and Seats",
            "Maintained",
            "Expansion",
            5,
        ),
        ("gone", JAN, 10, 0, "Cancelled", "Cancelled", "Cancelled", "Cancelled", None),
        ("price", JAN, 10, 8, "Downgraded", "Price", "Maintained", "Maintained", -1),
        ("product", JAN, 10, 20, "Upgraded", "Product", "Upgraded", "Maintained", 5),
        (
            "reduced",
            JAN,
            10,
            2,
            "Downgraded",
            "Product and Seats",
            "Downgraded",
            "Contraction",
            -3,
        ),
        ("seats", JAN, 10, 20, "Upgraded", "Seats", "Maintained", "Expansion", 0),
    ]


def test_parent_account_retention_compares_arr_year_over_year(run_on):
    charges = [
        make_charge(
            "S", 10, "2022-10-01", "2024-01-01", term_end_date=on("2024-02-15")
        ),
        make_charge("T", 5, "2023-11-01", "2023-12-01", account_id="b"),
        make_charge("U", 2, "2022-12-01", "2023-01-01"),
    ]
    retention = run_on(
        parent_account_retention,
        subscription_charges=charges,
        crm_accounts=ACCOUNT_HIERARCHY,
    )
    assert tuples(retention) == [
        ("p", OCT, 120, 120, 120, 0, "Maintained", FEB, DEC),
        ("p", NOV, 120, 180, 120, 1, "Upgraded", FEB, DEC),
        ("p", DEC, 144, 120, 120, -1, "Downgraded", FEB, DEC),
        ("p", JAN, 120, 0, 0, -1, "Cancelled", FEB, DEC),
    ]


def test_renewals_are_matched_by_slug_and_counted_once_in_cyclic_lineage(run_on):
    charges = [
        make_charge(
            "Deal #1", 10, "2023-01-01", "2023-02-01", renewal_names="c || B || unknown"
        ),
        make_charge("B", 3, "2024-01-01", renewal_names="deal  #1"),
        make_charge("C", 4, "2023-12-01"),
    ]
    assert tuples(
        run_on(subscription_renewal_lineage, subscription_charges=charges)
    ) == [
        ("b", "deal--1,c", 2, "deal--1", 1, on("2023-01-01")),
        ("c", "", 0, "b", 2, JAN),
        ("deal--1", "b,c", 2, "b", 1, JAN),
    ]
    retention = run_on(subscription_lineage_retention, subscription_charges=charges)
    assert tuples(retention) == [("deal--1", JAN, 10, 7, 7, "Downgraded")]


def test_discount_mart_uses_list_price_and_flags_education_plans(run_on):
    invoice_fields = {"invoice_number": "I", "list_price": Decimal(10), "quantity": 2}
    charges = [
        make_charge("S", 15, "2024-01-05", rate_plan_name="edu", **invoice_fields),
        make_charge("T", 20, "2024-01-05", rate_plan_name="EDU", **invoice_fields),
        make_charge("uninvoiced", 20, "2024-01-05"),
    ]
    accounts = [make_account("a", is_deleted=False)]
    assert tuples(
        run_on(discount_mart, subscription_charges=charges, crm_accounts=accounts)
    ) == [
        ("S", "Premium", JAN, 180, 2, 240, 90, 0.25, False),
        ("T", "Premium", JAN, 240, 2, 240, 120, 0, True),
    ]


def test_entities_are_ranked_by_their_latest_month_arr_with_ties(run_on):
    charges = [
        make_charge("S", "416.66", "2021-01-01", "2021-02-01"),
        make_charge("T", "416.66", "2023-12-01", account_id="b"),
        make_charge("U", "0.01", "2023-12-01", account_id="b"),
        make_charge("too new", 9, "2024-01-01"),
    ]
    segments = run_on(
        arr_segmentation, subscription_charges=charges, crm_accounts=ACCOUNT_HIERARCHY
    )
    assert tuples(segments, "entity_id", "arr_rank", "arr_segment") == [
        ("S", 1, "Under 5K"),
        ("T", 1, "Under 5K"),
        ("U", 3, "Under 5K"),
        ("a", 2, "Under 5K"),
        ("b", 1, "5K to 50K"),
        ("p", 1, "5K to 50K"),
    ]


def test_invoice_matches_highest_scoring_deal_with_smallest_id_as_tiebreaker(run_on):
    charges = [
        make_charge(n, 1, str(JAN), invoice_number=n, tcv=Decimal(9), quantity=25)
        for n in "IJ"
    ]
    candidates = [("a", "25 seats", 8), ("b", "Firm 25 seats", 8), ("c", "Firm", 9)]
    won_deal = make_deal("", str(JAN), "Closed Won", 1, str(JAN), invoice_number="I")
    versions = [
        won_deal
        | {
            "opportunity_id": deal_id,
            "opportunity_name": name,
            "amount": Decimal(amount),
        }
        for deal_id, name, amount in candidates
    ]
    inputs = {"subscription_charges": charges, "opportunity_versions": versions}
    matches = tuples(run_on(subscription_opportunity_match, **inputs))
    assert matches == [("I", "I", 3, "b", 5), ("J", "J", 0, None, None)]
