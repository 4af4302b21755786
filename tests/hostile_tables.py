"""Generate small edge-case raw tables that satisfy only the source tables' data contracts.

Values are sampled from small pools of edge cases, so ties, cycles, nulls and boundary values are
common. Tables are skewed, with about a third of the rows on one hot key. All names, addresses and
malformed strings are synthetic.
"""

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

from martwright.functions.dates import start_of_day, to_epoch
from martwright.staging.billing import LICENSE_COLUMNS
from tests.tables import write_raw_tables

END_TIME = datetime(2024, 2, 1)
ACCOUNT_IDS = [f"001Zq00000000{number:02d}IAA" for number in range(30)]
SUBSCRIPTIONS = [f"S-{number}" for number in range(24)] + [
    "Big  Order #1",
    "big order #1",
    "Größe",
]
EMAILS = [
    "a@x.example",
    " A@X.example ",
    "b-c@inbox.example",
    "d@my.freemail.example",
    "",
    " ",
]
TEXTS = [
    "",
    " padded ",
    'say "hi", \\ twice',
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "Größe 🚀",
    "null",
]
TITLES = [
    "CTO",
    "Founder,cfo",
    "doctor",
    "VP, Engineering",
    "engineering manager",
    *TEXTS[:4],
]
IP_ADDRESSES = [
    "10.0.0.0",
    "10.0.1.5",
    "010.0.1.5",
    "10.0.255.255",
    "10.0.1.256",
    "11.0.0.1",
    "::1",
]
AMOUNTS = [
    "0",
    "0.01",
    "-20.00",
    "20.00",
    "33.33",
    "250.00",
    "416.67",
    "5000",
    "100000.00",
]
SEGMENTS = [
    "SMB",
    "mid market",
    "MIDMARKET",
    "PUBSEC",
    "very  LARGE-ish",
    "unknown",
    "",
]
RATE_PLANS = ["SaaS - 2 Year", "SAAS self-managed", "Self-Managed (EDU)", "Support edu"]
SNAPSHOT_DATES = [
    "20230228",
    "20230615",
    "20230630",
    "20230915",
    "20231031",
    "20240131",
]
EDGE_CASE_DATES = ["1970-01-02", "2023-02-30", "2021-12-31", "2022-06-01"]
QUERY_STRINGS = [
    "plan_id=premium&utm_source=a%20b",
    "x_utm_source=1",
    "utm_source=&utm_source=b",
]
LAPSED_LICENCE = {
    "subscription_name": "A lapsed one",
    "subscription_status": "Cancelled",
    "charge_type": "Recurring",
    "license_md5": "3",
    "effective_start_date": date(2023, 6, 30),
    "effective_end_date": date(2023, 9, 1),
}
LEDGER_ACCOUNTS = "3999 4000 4999.1 5000 5999.1 6010.1 6999 6999.1 9000".split()
LEDGER_PERIODS = [date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1)]
STAGES = (
    "0-Pending Acceptance|1-Discovery|Developing|2-Scoping|7 - Closing|Closed Won|Closed Won|"
    "Closed Lost|8-Closed Lost|9-Unqualified|10-Duplicate"
).split("|")
PATHS = (
    "/  /a/b/issues /a/b/c/issues/7 /a/issues/7 /a/b/tree/x/settings/y //a /a/b/-/jobs/3 "
    "/2024/01/02/post.html /a/settings/ /subscriptions/new Größe/1 /a/b/merge_requests/12 "
    "/subscriptions/x-1/success/create_subscription"
).split(" ")
NOTES = (
    'added ~"bug" ~"Bug" labels|removed ~"bug" label|added ~"severity::2" label|closed|closed |'
    'removed ~"severity::2" ~"severity::1" labels|added ~"severity::1" label|reopened|hi|'
    'added ~"priority::low" ~"priority::high" labels|added ~"priority::urgent" label|a@x.example|'
    "assigned to @u1 and @u2, @x and unassigned @u3 unassigned @u4|Reassigned to @u1|"
    "unassigned @u2\n@u1"
).split("|")
OPTIONS = (
    "image: a|image: 'b: c'| image: z|image: ''|retry: 10|retry: 9|retry: x|timeout: 1234567890|"
    "timeout: '007'|environment: prod\r|Image: q|image:|---"
).split("|")


class EdgeCaseRandom(random.Random):
    """Random value generator biased towards edge cases."""

    def maybe(self, *values: Any) -> Any:
        """Return one of the values at random, or None 8% of the time."""
        return None if self.random() < 0.08 else self.choice(values)

    def hot(self, values: Sequence) -> Any:
        """Return the first value (the hot key) a third of the time; otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def day(self, days_back: int, days_ahead: int = 0) -> date:
        """Return a random date, biased towards month boundaries."""
        day = END_TIME.date() + timedelta(days=self.randint(-days_back, days_ahead))
        return self.choice(
            [day, day, day.replace(day=1), day.replace(day=1) - timedelta(days=1)]
        )

    def time(self, days_back: int, days_ahead: int = 0) -> datetime:
        """Return a random timestamp, biased towards day boundaries."""
        seconds = self.choice([0, 1800, 3600.001, 86399.999, self.randrange(86400)])
        return start_of_day(self.day(days_back, days_ahead)) + timedelta(
            seconds=seconds
        )

    def amount(self) -> Decimal | None:
        """Return a random monetary amount, or occasionally None."""
        return self.maybe(*map(Decimal, AMOUNTS))

    def json(self, document: Any) -> str | None:
        """Serialize to JSON, sometimes truncated, with trailing characters or the wrong shape."""
        text = json.dumps(document, ensure_ascii=self.random() < 0.5)
        return self.maybe(
            *[text] * 20, text[:-1], text + "}", text + " x", "", "null", "[]"
        )

    def licenses(self) -> dict[str, str | None]:
        """Return two independently sampled license hashes, which may not match."""
        return {name: self.maybe(str(self.hot(range(12)))) for name in LICENSE_COLUMNS}


def _make_user(dice: EdgeCaseRandom, number: int) -> dict:
    emails = [*EMAILS, *[f"p{number % 25}@D{number % 4}.example"] * 9, "no-at", "a@b@c"]
    return {
        "id": dice.hot(range(1, 50)),
        "username": dice.maybe(f"u{number % 9}"),
        "full_name": dice.maybe(*TEXTS),
        "email": dice.maybe(*emails),
        "notification_email": dice.choice([None, None, dice.choice(emails)]),
        "job_title": dice.maybe(*TITLES),
        "user_state": dice.maybe(*["active"] * 12, "blocked", "banned", ""),
        "sign_in_count": dice.maybe(0, 1, 2, 3),
        "last_sign_in_ip": dice.maybe(*IP_ADDRESSES),
        "created_at": dice.maybe(dice.time(1200), dice.time(40)),
        "last_activity_on": dice.maybe(dice.day(900), dice.day(40)),
        "updated_at": dice.time(90),
        "_uploaded_at": to_epoch(dice.time(700)) - number,
    }


def _make_build(dice: EdgeCaseRandom, number: int) -> dict:
    started_at = dice.time(400)
    duration = timedelta(seconds=dice.choice([-5, 0, 0.002, 24_000, 90_000.5]))
    return {
        "id": 2**40 + dice.hot(range(300)) ** 7,
        "namespace_id": dice.maybe(dice.hot(range(1, 45))),
        "user_id": dice.maybe(dice.hot(range(1, 55))),
        "is_shared_runner": dice.maybe(True, False),
        "build_name": dice.maybe("build", "lint"),
        "build_status": dice.maybe("failed", "success"),
        "failure_reason": dice.maybe(0, 1, 21, 99),
        "build_options": dice.maybe("\n".join(dice.sample(OPTIONS, dice.randrange(5)))),
        "created_at": dice.maybe(dice.time(400)),
        "started_at": dice.maybe(started_at),
        "finished_at": dice.maybe(started_at + duration),
        "updated_at": dice.time(90),
        "_uploaded_at": to_epoch(dice.time(90)) - number,
    }


def _make_namespace_snapshot(dice: EdgeCaseRandom, number: int) -> dict:
    namespace_id = dice.hot(range(1, 40))
    day = dice.choice(SNAPSHOT_DATES)
    parent_id = (
        None
        if namespace_id in (1, 25)
        else {30: 32, 36: 99}.get(namespace_id, namespace_id - 1)
    )
    return {
        "id": namespace_id,
        "parent_id": dice.choice([*[parent_id] * 30, None, 1, namespace_id]),
        "owner_id": dice.maybe(namespace_id),
        "namespace_path": f"group-{namespace_id % 30}",
        "visibility_level": dice.choice(["public", "internal", "private"]),
        "plan_name": dice.maybe("free", "trial", "premium", "ultimate"),
        "minutes_limit": dice.maybe(0, 400),
        "extra_minutes_limit": dice.maybe(0, 9),
        "created_at": dice.maybe(datetime(2023, 1, namespace_id % 28 + 1)),
        "_uploaded_at": to_epoch(datetime.strptime(day, "%Y%m%d"))
        + dice.choice([0, number]),
        "_task_instance": f"{dice.choice('zzza') if day == SNAPSHOT_DATES[-1] else 'zz'}__{day}",
    }


def _make_note(dice: EdgeCaseRandom, number: int) -> dict:
    link = f"https://crm.example.com/{dice.choice(ACCOUNT_IDS)[: dice.choice([15, 16, 18])]}"
    request = f'{link} {link} ~"customer priority::{number % 12}"'
    redirect = (
        f"{dice.choice(['moved to', 'marked as a duplicate of'])} #{dice.randrange(45)}"
    )
    return {
        "id": number,
        "noteable_type": dice.choice(
            ["Issue", "Issue", "Issue", "MergeRequest", "Epic"]
        ),
        "noteable_id": dice.hot(range(40)),
        "namespace_id": dice.maybe(dice.hot(range(1, 45))),
        "author_id": dice.maybe(dice.hot(range(55))),
        "is_system": dice.random() < 0.6,
        "created_at": dice.choice([dice.time(200), dice.time(5)]),
        "note_text": dice.maybe(*NOTES, redirect, link, request),
    }


def _make_account(dice: EdgeCaseRandom, number: int) -> dict:
    master_record_ids = [
        None,
        None,
        ACCOUNT_IDS[number - 1],
        ACCOUNT_IDS[number - 1],
        dice.choice(ACCOUNT_IDS),
    ]
    return {
        "account_id": ACCOUNT_IDS[number],
        "account_name": dice.choice(TEXTS),
        "ultimate_parent_account_id": dice.maybe(dice.hot(ACCOUNT_IDS[:8])),
        "master_record_id": dice.choice([*master_record_ids * 4, "purged"]),
        "is_deleted": dice.random() < 0.2,
        "sales_segment": dice.maybe(*SEGMENTS),
        "geo": dice.maybe("AMER", "", "Unknown"),
        "industry": dice.maybe("Banking", "", "-1"),
        "employee_count": dice.maybe(0, 5, 900),
        "web_domain": dice.maybe(f" d{number % 5}.EXAMPLE"),
        "account_notes": dice.maybe(*TEXTS),
        "created_at": dice.time(900),
        "system_modstamp": dice.time(3),
    }


def _make_charge(dice: EdgeCaseRandom, number: int) -> dict:
    renewals = " || ".join(
        dice.sample([*SUBSCRIPTIONS, "s-3", "unknown", ""], dice.randint(1, 2))
    )
    return {
        "charge_id": f"c{number}",
        "subscription_name": dice.hot(SUBSCRIPTIONS),
        "subscription_version": dice.randint(1, 18),
        "subscription_status": dice.choice(
            ["Active", "Active", "Cancelled", "Expired", "Draft"]
        ),
        "renewal_names": renewals if dice.random() < 0.08 else None,
        "term_start_date": dice.maybe(dice.day(900)),
        "term_end_date": dice.maybe(dice.day(300, 400)),
        "account_id": dice.maybe(dice.hot([*ACCOUNT_IDS, "unknown"])),
        "namespace_id": dice.maybe(dice.hot(range(1, 45))),
        **dice.licenses(),
        "rate_plan_name": dice.choice(RATE_PLANS),
        "product_tier": dice.maybe(
            "Starter", "Premium", "Ultimate", "Trueup", "Support"
        ),
        "charge_type": dice.choice(["Recurring"] * 4 + ["OneTime"]),
        "quantity": dice.maybe(0, 1, 3, 7, 8, 12, -2),
        **{name: dice.amount() for name in ("list_price", "mrr", "tcv")},
        "effective_start_date": dice.maybe(dice.day(900, 20)),
        "effective_end_date": dice.maybe(dice.day(500, 200)),
        "invoice_number": dice.maybe(f"I{dice.hot(range(9))}"),
        "created_at": dice.time(900),
    } | (LAPSED_LICENCE if number < 2 else {})


def _make_deal(dice: EdgeCaseRandom, number: int) -> dict:
    modified_at = dice.time(500, 5) + timedelta(microseconds=number)
    return {
        "opportunity_id": f"deal-{dice.hot(range(70))}",
        "system_modstamp": modified_at,
        "account_id": dice.maybe(dice.hot([*ACCOUNT_IDS, "unknown"])),
        "owner_id": f"rep-{dice.hot(range(14))}",
        "opportunity_name": dice.choice(["A - 12 Seats", "3 Seats", "é7-1", "B 80"]),
        "stage_name": dice.choice(STAGES),
        "order_type": dice.maybe("New", "Growth", ""),
        "net_arr": dice.amount(),
        "amount": dice.amount(),
        "created_date": dice.day(70),
        "close_date": modified_at.date()
        + timedelta(days=dice.choice([-40, 0, 10, 100, 200])),
        "is_web_purchase": dice.random() < 0.1,
        "invoice_number": dice.maybe(f"I{dice.hot(range(9))}"),
        "is_deleted": dice.random() < 0.1,
    }


def _make_ping(dice: EdgeCaseRandom, number: int) -> dict:
    def make_counters(*names: str) -> dict:
        values = [0, -1, -5, "7", 2.5, True, [1], 2**40, *dice.sample(range(90), 12)]
        return {name: dice.maybe(*values) for name in names if dice.random() < 0.9}

    nodes = [
        {"cpus": 2, "services": ["web", "web", None]},
        {"services": []},
        {"cpus": 8},
    ]
    payload = {
        "active_user_count": dice.maybe(0, 5, 5, 80),
        **make_counters("license_user_count", "license_billable_users"),
        "settings": {
            "ldap": dice.maybe(True, False),
            "LDAP": 1,
            "uuid": "é",
            **make_counters("a b"),
        },
        "counts": make_counters("ci_builds", "issues", "merge_requests"),
        "counts_monthly": dice.choice([make_counters("deployments"), 3]),
        "usage_by_stage": {
            "plan": make_counters("boards", "epics"),
            "größe": make_counters("x"),
            "flat": 1,
        },
        "usage_by_stage_monthly": {
            "manage": make_counters("events"),
            "create": {
                "editor": {"web": make_counters("users")},
                **make_counters("reviews"),
            },
            **make_counters("flat"),
        },
        "topology": dice.choice(
            [{}, {"nodes": dice.sample(nodes, dice.randrange(4))}, [[{}]]]
        ),
    }
    return {
        "id": number,
        "uuid": dice.maybe(f"uuid-{dice.hot(range(9))}"),
        "host_id": dice.maybe(1, 1, 2),
        "created_at": dice.time(330),
        "source_ip": dice.maybe(*IP_ADDRESSES),
        "app_version": dice.maybe(
            "7.9.1", "7.10.0-ee", "10.0.0-PRE", "%VERSION%", "v8", "8.01"
        ),
        "edition": dice.maybe("CE", "EE Free", "EE", "EEP", "EEU", "x"),
        **dice.licenses(),
        "license_expires_on": dice.maybe(dice.day(330)),
        "payload": dice.json(payload),
    }


def _make_contexts(dice: EdgeCaseRandom) -> str | None:
    entries = {
        "example/web_page/1-0-0": {"id": dice.maybe(f"page-{dice.hot(range(60))}")},
        "example/standard/1-0-5": {
            "namespace_id": dice.maybe(1, 2**40),
            "plan": dice.maybe(""),
        },
        "example/performance_timing/1-0-0": {
            "navigationStart": 5,
            "loadEventEnd": dice.maybe(0, 9, 700),
        },
        "Example/Experiment/1": {
            "experiment": "é",
            "migration_keys": dice.maybe([], ["b", "a"]),
        },
    }
    schemas = dice.sample(list(entries), 3) + dice.sample(
        list(entries), dice.choice([0, 0, 1])
    )
    return dice.json(
        {"data": [{"schema": schema, "data": entries[schema]} for schema in schemas]}
    )


def _make_event(dice: EdgeCaseRandom, number: int) -> dict:
    collector_ts = dice.choice(
        [dice.time(120), END_TIME - timedelta(minutes=15 * dice.randrange(1, 200))]
    )
    derived_ts = collector_ts.isoformat(" ", "milliseconds")
    edge_case_timestamps = [
        *[f"{day} 00:00:00.000" for day in EDGE_CASE_DATES],
        derived_ts[:19],
        "junk",
    ]
    fields = {"formId": dice.maybe("", "f"), "targetUrl": "u", "timing": dice.maybe(8)}
    return {
        "event_id": f"e{dice.choice([*[number] * 9, number - 1, 0])}",
        "app_id": dice.maybe("app", "www"),
        "v_tracker": dice.maybe("js-3", "js-3", "rb-1", "py"),
        "event_type": dice.maybe("page_view", "page_ping", "struct", "unstruct"),
        "event_name": dice.maybe("link_click", "submit_form", "track_timing"),
        "collector_tstamp": collector_ts,
        "derived_tstamp": dice.maybe(*[derived_ts] * 30, *edge_case_timestamps),
        "domain_userid": dice.maybe(dice.hot(["robot", "", "v1", "v2"])),
        "domain_sessionid": dice.maybe(f"s{dice.hot(range(30))}"),
        "user_id": dice.maybe(None, 1, 2),
        "page_urlhost": dice.maybe("a", "a", "A", "", "LocalHost"),
        "page_urlpath": dice.maybe(*PATHS),
        "page_urlquery": dice.maybe(*QUERY_STRINGS),
        "refr_urlhost": dice.maybe("www.example.com"),
        "se_category": dice.maybe("checkout", ""),
        "se_action": dice.maybe("click_button"),
        "se_label": dice.maybe("continue_billing", "confirm_purchase", ""),
        "br_family": dice.maybe("Browser", ""),
        "contexts": _make_contexts(dice),
        "unstruct_event": dice.json({"data": {"data": fields}}),
        "uploaded_at": collector_ts
        + timedelta(days=dice.choice([0, 0, 0, 1, 20, 60, 61])),
    } | ({} if number % 3 else {"se_action": "render", "se_label": "plan_step"})


def _make_log_line(dice: EdgeCaseRandom, number: int) -> dict:
    entry = {
        "time": dice.maybe("2024-01-30T23:59:59.999Z", "2024-01-31T00:00:00Z", "junk"),
        "correlation_id": dice.maybe(f"r{dice.hot(range(40))}"),
        "msg": dice.choice(["access", "blob downloaded", "no access"]),
        "root_repo": dice.maybe(f"group-{dice.hot(range(33))}"),
        "vars_name": dice.maybe("image", "größe"),
        "digest": dice.maybe("sha256:1", "sha256:2"),
        "size_bytes": dice.maybe(1, 2**33, "12", "many"),
        "remote_ip": dice.maybe(*IP_ADDRESSES),
    }
    line = dice.json(entry) or json.dumps([entry])
    escaped_line = line.replace("access", dice.choice(["access", "\\u0061ccess"]))
    return {"dt": date(2024, 1, 30 + number % 2), "log_line": escaped_line}


def _make_cost(dice: EdgeCaseRandom, number: int) -> dict:
    labels = [
        [],
        [("Role", "DB-1")],
        [("role", "runner"), ("role", "db-2")],
        [(None, None)],
    ]
    credits = [[], [("c", None)], [("c", Decimal("-0.000001"))] * 2]
    return {
        "billing_account_id": "b",
        "service": ("s", dice.maybe("OBJECT storage", "Compute")),
        "sku": dice.maybe(("k", "Egress")),
        "project_id": dice.maybe("Prod-Main", "prod-runners"),
        "resource_labels": dice.maybe(*labels),
        "usage_start_time": END_TIME - timedelta(days=40),
        "gross_cost": Decimal("0.333333"),
        "credits": dice.maybe(*credits),
        "invoice_month": dice.maybe(*["202312"] * 9, "202313"),
        "exported_at": END_TIME - timedelta(days=(1, 31, 35)[number % 3]),
    }


def _make_ip_block(dice: EdgeCaseRandom, number: int) -> dict:
    offset, size, scope = [(0, 65536, "west"), (256, 256, "east"), (260, 2, None)][
        number
    ]
    first_ip = (10 << 24) + offset
    return {
        "first_ip": first_ip,
        "last_ip": first_ip + size - 1,
        "cidr_block": f"block-{number}",
        "country_code": dice.maybe("XA"),
        "cloud_scope": scope,
    }


def _make_person(dice: EdgeCaseRandom, number: int) -> dict:
    return {
        "person_id": number,
        "account_id": dice.maybe(
            dice.hot(ACCOUNT_IDS[:20]), dice.hot(ACCOUNT_IDS[:20]), "unknown"
        ),
        "lead_source": dice.maybe("Web", ""),
        "created_at": dice.maybe(dice.time(400)),
        "qualified_at": dice.maybe(dice.time(900, 200)),
    }


def _make_touchpoint(dice: EdgeCaseRandom, number: int) -> dict:
    return {
        "touchpoint_id": number,
        "person_id": dice.hot(range(70)),
        "opportunity_id": dice.choice(
            [None, None, "", _make_deal(dice, number)["opportunity_id"]]
        ),
        "campaign_id": dice.maybe(1, 2),
        "touched_at": dice.maybe(dice.time(700)),
        "is_deleted": dice.random() < 0.1,
    }


def _make_ledger_line(dice: EdgeCaseRandom, number: int) -> dict:
    return {
        "line_id": number,
        "transaction_id": dice.hot(range(5)),
        "period_month": dice.maybe(*LEDGER_PERIODS),
        "subsidiary": dice.choice(["HQ", "HQ", "North", "South"]),
        "account_number": dice.maybe(*LEDGER_ACCOUNTS, "6500"),
        "department_id": dice.maybe(dice.hot(range(6))),
        "amount": dice.amount(),
        "is_deleted": dice.random() < 0.1,
        "budget_category": dice.choice([None, None, None, "Plan", "Plan", ""]),
    }


def _make_ledger_record(dice: EdgeCaseRandom, number: int) -> dict:
    record_type = ("account", "department", "rate")[number % 3]
    index = number // 3
    fields_by_type = {
        "account": {
            "account_number": LEDGER_ACCOUNTS[index],
            "cost_category": dice.maybe("Staff"),
        },
        "department": {
            "department_id": index if index < 5 else None,
            "parent_department_id": [None, 0, 1, 99][index % 4],
            "sales_geo": ["AMER", "", None, "Nowhere"][index % 4],
        },
        "rate": {
            "period_month": LEDGER_PERIODS[index % 3],
            "from_subsidiary": ["North", "South", "HQ"][index // 3],
            "to_subsidiary": "North" if index == 4 else "HQ",
            "average_rate": Decimal("0.5") * index or None,
        },
    }
    common_fields = {
        "record_key": f"k{number}",
        "record_type": record_type,
        "record_name": f"{record_type} {index}",
    }
    return common_fields | fields_by_type[record_type]


# Table name -> (row factory, row count, deduplication key, whether to inject duplicate rows).
TABLE_SPECS = {
    "app_users": (_make_user, 160, ["id", "_uploaded_at"], True),
    "ci_builds": (_make_build, 600, ["id", "_uploaded_at"], True),
    "cloud_billing": (_make_cost, 400, [], True),
    "crm_accounts": (_make_account, len(ACCOUNT_IDS), [], False),
    "ip_ranges": (_make_ip_block, 3, [], False),
    "issue_notes": (_make_note, 700, [], True),
    "namespace_copies": (_make_namespace_snapshot, 1200, ["id", "_uploaded_at"], False),
    "opportunity_versions": (
        _make_deal,
        400,
        ["opportunity_id", "system_modstamp"],
        True,
    ),
    "registry_logs": (_make_log_line, 400, [], True),
    "subscription_charges": (_make_charge, 400, [], False),
    "usage_pings": (_make_ping, 300, [], True),
    "web_events": (_make_event, 1500, [], True),
    "crm_people": (_make_person, 60, [], False),
    "marketing_touchpoints": (_make_touchpoint, 900, [], True),
    "ledger_lines": (_make_ledger_line, 900, [], True),
    "ledger_setup": (_make_ledger_record, 3 * len(LEDGER_ACCOUNTS), [], False),
}


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Generate all raw tables, write them to ``output_dir`` and return its path."""
    dice, tables = EdgeCaseRandom(seed), {}
    for name, (make_row, row_count, key_columns, add_duplicates) in TABLE_SPECS.items():
        rows = [make_row(dice, number) for number in range(row_count)]
        if key_columns:
            rows = list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
        tables[name] = rows + rows[::10] if add_duplicates else rows
    return write_raw_tables(output_dir, **tables)
