"""Factories for synthetic raw rows with simple defaults, used in hand-computed test cases."""

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import count

from martwright.functions.dates import to_epoch

OCT, NOV, DEC = (date(2023, month, 1) for month in (10, 11, 12))
JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
at = datetime.fromisoformat
on = date.fromisoformat
_id_counter = count(1000)


def make_charge(
    name: str, mrr, start: str | None, end: str | None = None, **overrides
) -> dict:
    """Return a recurring charge row for the active subscription version."""
    start_date = start and on(start)
    end_date = end and on(end)
    return {
        "charge_id": f"c{next(_id_counter)}",
        "subscription_name": name,
        "subscription_version": 1,
        "subscription_status": "Active",
        "charge_type": "Recurring",
        "rate_plan_name": "SaaS",
        "product_tier": "Premium",
        "account_id": "a",
        "quantity": 1,
        "mrr": None if mrr is None else Decimal(mrr),
        "effective_start_date": start_date,
        "effective_end_date": end_date,
        "term_start_date": start_date,
        "term_end_date": end_date,
    } | overrides


def make_account(
    account_id: str, ultimate_parent_id: str | None = None, **overrides
) -> dict:
    """Return a CRM account row."""
    return {
        "account_id": account_id,
        "ultimate_parent_account_id": ultimate_parent_id,
    } | overrides


def make_deal(
    deal_id: str, modified: str, stage: str, net_arr, closes_on: str, **overrides
) -> dict:
    """Return a row for one version of a CRM opportunity."""
    return {
        "opportunity_id": deal_id,
        "system_modstamp": at(modified),
        "stage_name": stage,
        "net_arr": Decimal(net_arr),
        "close_date": on(closes_on),
        "account_id": "a",
        "order_type": "New",
        "is_deleted": False,
    } | overrides


def make_ping(ping_id: int, created: str, payload: dict | str, **overrides) -> dict:
    """Return a ping row for the default installation."""
    return {
        "id": ping_id,
        "uuid": "u",
        "host_id": 1,
        "created_at": at(created),
        "app_version": "8.0.0",
        "payload": payload if isinstance(payload, str) else json.dumps(payload),
    } | overrides


def make_note(issue_id: int, created: str, text: str, **overrides) -> dict:
    """Return a system note row for an issue, with an auto-incrementing ID."""
    return {
        "id": next(_id_counter),
        "noteable_type": "Issue",
        "noteable_id": issue_id,
        "is_system": True,
        "created_at": at(created),
        "note_text": text,
    } | overrides


def make_event(kind: str, time: str, **overrides) -> dict:
    """Return a browser event row for the default visitor session, with an auto-incrementing ID."""
    return {
        "event_id": f"e{next(_id_counter):09}",
        "app_id": "app",
        "v_tracker": "js",
        "event_type": kind,
        "derived_tstamp": at(time).isoformat(" ", "milliseconds"),
        "collector_tstamp": at(time),
        "uploaded_at": at(time),
        "domain_userid": "v",
        "domain_sessionid": "s",
        "page_urlhost": "www.example.com",
    } | overrides


def make_namespace(
    namespace_id: int, parent: int | None, snapshot_date: str, **overrides
) -> dict:
    """Return a namespace row for the given daily snapshot."""
    return {
        "id": namespace_id,
        "parent_id": parent,
        "namespace_path": f"n{namespace_id}",
        "visibility_level": "private",
        "_task_instance": f"copy{on(snapshot_date):%Y%m%d}",
        "_uploaded_at": to_epoch(on(snapshot_date)),
    } | overrides


def build(namespace_id: int, created: str | None, **overrides) -> dict:
    """Return a row for a build that has a single version."""
    return {
        "id": next(_id_counter),
        "namespace_id": namespace_id,
        "created_at": created and at(created),
        "updated_at": at(created or "2024-01-01"),
        "_uploaded_at": 0,
    } | overrides
