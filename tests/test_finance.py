"""Tests for cloud costs and the fiscal calendar against hand-calculated results."""

from decimal import Decimal

from pyspark.sql import functions as F

from martwright.finance.cloud_costs import cloud_cost_allocation, cloud_unit_costs
from martwright.finance.fiscal_calendar import fiscal_date_dimension
from tests.rows import JAN, at, make_event, on
from tests.tables import tuples


def make_cost_record(
    amount, project_id, sku_description="other", role=None, **overrides
):
    return {
        "project_id": project_id,
        "sku": {"description": sku_description},
        "resource_labels": [{"label_key": "Role", "label_value": role}] if role else [],
        "usage_start_time": at("2024-01-01 23:00"),
        "gross_cost": Decimal(amount),
        "exported_at": at("2024-01-03"),
    } | overrides


def test_every_cost_is_allocated_once_and_in_full(run_on):
    storage = {"service": {"description": "Object Storage"}}
    lines = [
        make_cost_record(
            110,
            "prod-main",
            "Network Egress",
            credits=[{"amount": Decimal(-10)}],
            **storage
        ),
        make_cost_record(3, "staging", "Network Egress", **storage),
        make_cost_record(7, "prod-runners", role="DB-main"),
        *[make_cost_record(1, None, exported_at=at("2024-01-02"))] * 3,
        *[make_cost_record(1, None)] * 2,
    ]
    assert tuples(run_on(cloud_cost_allocation, cloud_billing=lines)) == [
        (JAN, None, "unallocated", 2),
        (JAN, "prod-main", "proxy", 24),
        (JAN, "prod-main", "repository network", 76),
        (JAN, "prod-runners", "database+runners", 7),
        (JAN, "staging", "packages", 1.5),
        (JAN, "staging", "registry", 1.5),
    ]


def test_unit_costs_convert_usage_to_pricing_units(run_on):
    lines = [
        *[
            make_cost_record(
                3, "p", "Storage egress", usage_amount=2.0**31, usage_unit="bytes"
            )
        ]
        * 2,
        make_cost_record(
            2, "p", "Instance core", usage_amount=1800.0, usage_unit="seconds"
        ),
        make_cost_record(5, "p", "Catalog", usage_amount=0.0, usage_unit="calls"),
    ]
    assert tuples(run_on(cloud_unit_costs, cloud_billing=lines)) == [
        (JAN, "Compute", "hours", 0.5, 2, 4),
        (JAN, "Data Transfer", "GiB", 4, 6, 1.5),
        (JAN, "Other", "calls", 0, 5, None),
    ]


def test_fiscal_year_starts_in_february_and_quarters_end_on_day_90(run_on):
    calendar_df = run_on(
        fiscal_date_dimension, web_events=[make_event("page_view", "2024-01-15")]
    )
    bounds_df = calendar_df.agg(F.min("date_day"), F.max("date_day"))
    assert tuples(bounds_df) == [(on("2009-11-01"), on("2064-01-14"))]
    days_df = calendar_df.filter(F.col("date_id").isin(20231101, 20240131, 20240201))
    columns = "date_id", "fiscal_quarter_name", "month_of_fiscal_year", "days_in_month"
    assert tuples(days_df, *columns, "quarter_day_normalised") == [
        (20231101, "FY24-Q4", 10, 30, -1),
        (20240131, "FY24-Q4", 12, 31, 90),
        (20240201, "FY25-Q1", 1, 29, 1),
    ]
