"""Tests for mailing lists and feature requests with hand-computed results. All users and URLs are synthetic."""

from martwright.marketing.feature_requests import user_request_priority
from martwright.marketing.mailing_list import marketing_contact_list
from tests.rows import make_account, at, make_charge, make_namespace, make_note
from tests.tables import tuples

BUSINESS = "Business email domain"
PERSONAL = "Personal email domain"


def make_user(user_id, email, **overrides):
    return {"id": user_id, "email": email, "updated_at": at("2024-01-01")} | overrides


def test_contact_list_deduplicates_emails_by_audience_priority(run_on):
    users = [
        make_user(1, "ana@firm.example", job_title="CTO"),
        make_user(
            2,
            "x@firm.example",
            notification_email=" ANA@firm.example",
            job_title="Director",
        ),
        make_user(3, "bo@postbox.example", job_title="Engineering Manager"),
        make_user(4, "cy@eu.freemail.example", job_title="Founder, CTO"),
        make_user(5, "di@test-firm.example", job_title="Developer"),
        make_user(6, "ed+news@firm.example"),
        make_user(7, "sysadmin@firm.example"),
        make_user(8, "two@signs@firm.example"),
        make_user(9, None),
    ]
    owner_plans = [
        (1, "premium"),
        (2, "free"),
        (2, "ultimate"),
        (3, "ultimate"),
        (4, "trial"),
    ]
    snapshots = [
        make_namespace(namespace_id, None, "2024-01-31", owner_id=owner, plan_name=plan)
        for namespace_id, (owner, plan) in enumerate(owner_plans)
    ]
    assert tuples(
        run_on(marketing_contact_list, app_users=users, namespace_copies=snapshots)
    ) == [
        ("ana@firm.example", 2, "Free Owner", BUSINESS, None),
        ("bo@postbox.example", 3, "Paid Owner", PERSONAL, "IT Manager"),
        ("cy@eu.freemail.example", 4, "Member", PERSONAL, "IT Decision Maker"),
        ("di@test-firm.example", 5, "Member", BUSINESS, "IT Individual Contributor"),
    ]


def test_request_priority_weights_known_accounts_by_latest_priority(run_on):
    short_id = "A" + "0" * 14
    churned_id = "1" * 18
    unknown_id = "2" * 18
    paying_id = short_id + "BAA"
    notes = [
        make_note(1, "2024-01-01", f"crm.example.com/{paying_id} customer priority::9"),
        make_note(1, "2024-01-02", f"crm.example.com/{short_id} customer priority::3"),
        make_note(
            1,
            "2024-01-03",
            f"crm.example.com/{churned_id} and crm.example.com/{unknown_id}",
        ),
        make_note(
            2,
            "2024-01-03",
            f"crm.example.com/{paying_id}",
            noteable_type="MergeRequest",
        ),
    ]
    charges = [
        make_charge("covers", 10, "2024-01-01", account_id=paying_id),
        make_charge("starts later", 99, "2024-01-02", account_id=paying_id),
        make_charge("has ended", 99, "2023-01-01", "2024-01-01", account_id=churned_id),
    ]
    tables = {
        "crm_accounts": [make_account(paying_id), make_account(churned_id)],
        "subscription_charges": charges,
    }
    priorities_df = run_on(user_request_priority, issue_notes=notes, **tables)
    assert tuples(priorities_df) == [("Issue", 1, 2, 4, 120, 360)]
