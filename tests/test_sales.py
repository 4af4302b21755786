"""Tests for deal and account history, using hand-calculated examples."""

from martwright.sales.accounts import merged_account_map
from martwright.sales.coverage import open_deals_per_quarter_day
from martwright.sales.movement import (
    deal_quarter_movement,
    deal_stage_dates,
    open_deal_deltas,
)
from martwright.sales.snapshots import opportunity_daily_snapshot
from tests.rows import JAN, NOV, OCT, make_account, make_deal, on
from tests.tables import tuples

LAST_DAYS = [on(f"2024-01-{day}") for day in (29, 30, 31)]
DEAL_WON_AT_PERIOD_END = [
    make_deal("d", "2024-01-29 08:00", "1-Discovery", 5, "2024-05-01"),
    make_deal("d", "2024-01-29 09:00", "Developing", 10, "2024-02-01"),
    make_deal("d", "2024-01-30 23:59", "1-Discovery", 30, "2024-01-31"),
    make_deal("d", "2024-01-31 00:00", "Closed Won", 20, "2024-01-31"),
]


def test_merged_accounts_map_to_master_record_and_deleted_account_to_unknown_member(
    run_on,
):
    merges = {"a": "b", "b": "c", "c": None, "loop": "loop", "purged": "C"}
    accounts = [
        make_account(n, master_record_id=master_id, is_deleted=True)
        for n, master_id in merges.items()
    ]
    assert tuples(run_on(merged_account_map, crm_accounts=accounts)) == [
        ("a", "c", 2, True, "c"),
        ("b", "c", 1, True, "c"),
        ("c", "c", 0, False, "-1"),
    ]


def test_stage_date_uses_first_entry_and_falls_back_to_created_date(run_on):
    versions = [
        *DEAL_WON_AT_PERIOD_END,
        make_deal("e", str(JAN), "Closed Lost", 1, str(JAN), created_date=OCT),
    ]
    columns = ["stage_1_date", "stage_2_date", "lost_date", "won_date", "stages_hit"]
    assert tuples(
        run_on(deal_stage_dates, opportunity_versions=versions * 2), *columns
    ) == [
        (None, None, OCT, None, 1),
        (LAST_DAYS[0], LAST_DAYS[0], None, LAST_DAYS[2], 3),
    ]


def test_daily_snapshots_and_deltas_use_latest_version_per_day(run_on):
    snapshots = run_on(
        opportunity_daily_snapshot, opportunity_versions=DEAL_WON_AT_PERIOD_END * 2
    )
    actual = tuples(
        snapshots, "snapshot_date", "net_arr", "net_arr_drift", "is_month_end"
    )
    assert actual == list(
        zip(LAST_DAYS, (10, 30, 20), (10, -10, 0), (False, False, True))
    )
    deltas = run_on(open_deal_deltas, opportunity_versions=DEAL_WON_AT_PERIOD_END * 2)
    actual = tuples(deltas, "report_date", "deal_status", "delta_net_arr")
    assert actual == list(zip(LAST_DAYS, ("Open", "Open", "Won"), (10, 20, -20)))


def test_coverage_is_open_arr_divided_by_arr_won_in_rest_of_quarter(run_on):
    assert tuples(
        run_on(open_deals_per_quarter_day, opportunity_versions=DEAL_WON_AT_PERIOD_END)
    ) == [
        (LAST_DAYS[0], "Unknown", 88, 0, 10, 0, 0, 0),
        (LAST_DAYS[1], "Unknown", 89, 30, 0, 0, 0, 1.5),
        (LAST_DAYS[2], "Unknown", 90, 0, 0, 0, 20, None),
    ]


def test_deal_is_classified_as_starting_through_day_5_and_slipped_from_day_75(run_on):
    # In this quarter, 7 November is day 5 and 16 January is day 75.
    entry_exit_dates = {
        "a": ("2023-11-07", "2024-01-17"),
        "b": ("2023-11-08", "2024-01-16"),
    }
    versions = [
        make_deal(
            deal_id,
            change_date,
            "2-Scoping",
            1,
            close_date,
            created_date=OCT,
            is_web_purchase=False,
        )
        for deal_id, change_dates in entry_exit_dates.items()
        for change_date, close_date in zip(change_dates, ("2024-01-31", "2024-02-01"))
    ]
    assert tuples(run_on(deal_quarter_movement, opportunity_versions=versions)) == [
        ("a", NOV, on("2023-11-07"), on("2024-01-16"), 1, 1, "1. Starting", "Slipped"),
        (
            "b",
            NOV,
            on("2023-11-08"),
            on("2024-01-15"),
            1,
            1,
            "3. Pulled in",
            "Pushed Out",
        ),
    ]
