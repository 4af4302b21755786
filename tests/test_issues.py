"""Tests for issue labels, assignments, redirects, backlog and reply SLAs using synthetic notes."""

from martwright.issues.assignments import assignment_events
from martwright.issues.backlog import open_issue_daily
from martwright.issues.labels import label_states
from martwright.issues.redirects import issue_redirect_map
from martwright.issues.service_levels import support_first_reply_sla
from tests.rows import at, make_note
from tests.tables import tuples

DAY_1, DAY_2 = "2024-01-01", "2024-01-02"


def test_label_ties_resolve_to_added_and_names_are_case_sensitive(run_on):
    notes = [
        make_note(1, DAY_1, 'added ~"bug" ~"Bug" labels'),
        make_note(1, DAY_1, 'removed ~"bug" label'),
        make_note(1, DAY_2, 'removed ~"Bug" ~"never added" labels'),
        make_note(1, DAY_2, 'added ~"by hand" label', is_system=False),
    ]
    assert [row[2:] for row in tuples(run_on(label_states, issue_notes=notes * 2))] == [
        ("Bug", at(DAY_1), at(DAY_2), "removed"),
        ("bug", at(DAY_1), None, "added"),
        ("never added", None, at(DAY_2), "removed"),
    ]


def test_mentions_are_ranked_per_segment_and_resolved_to_unblocked_users(run_on):
    names = {1: "ann", 2: "bo", 3: "bo", 4: "spam"}
    users = [
        {"id": n, "username": name, "user_state": "active"} for n, name in names.items()
    ]
    users[3]["user_state"] = "blocked"
    mr_fields = {"noteable_type": "MergeRequest"}
    notes = [
        make_note(
            9,
            DAY_1,
            "assigned to @who, @ann and @spam and unassigned @bo",
            id=1,
            **mr_fields,
        ),
        make_note(9, DAY_1, "Reassigned to @ann", id=2, **mr_fields),
        make_note(9, DAY_1, "Reassigned to @ann", id=3, author_id=4, **mr_fields),
        make_note(9, DAY_1, "assigned to @ann", id=4),
    ]
    events_df = run_on(assignment_events, issue_notes=notes * 2, app_users=users)
    assert [row[:4] for row in tuples(events_df)] == [
        (1, "assigned", 1, 1),
        (1, "unassigned", 0, 2),
        (1, "unassigned", 0, 3),
        (2, "reassigned", 0, 1),
    ]


def test_redirects_prefer_moves_over_duplicates_and_exclude_broken_chains(run_on):
    notes = [
        make_note(1, DAY_1, "moved to #4"),
        make_note(1, DAY_1, "moved to #2"),
        make_note(1, DAY_2, "marked as a duplicate of #4"),
        make_note(2, DAY_1, "marked as a duplicate of #3"),
        make_note(3, DAY_1, "moved to #1", is_system=False),
        make_note(4, DAY_1, "moved to #4"),
        make_note(5, DAY_1, "moved to #99"),
    ]
    assert tuples(run_on(issue_redirect_map, issue_notes=notes)) == [
        (1, 3, "1,2,3", True),
        (2, 3, "2,3", True),
        (3, 3, "3", False),
    ]


def test_backlog_applies_closure_next_day_and_severity_same_day(run_on):
    notes = [
        make_note(1, "2024-01-28 23:59", "hello", is_system=False),
        make_note(1, "2024-01-29 08:00", 'added ~"severity::3" ~"severity::1" labels'),
        make_note(1, "2024-01-29 09:00", "closed"),
        make_note(1, "2024-01-30 09:00", 'removed ~"severity::1" label'),
        make_note(1, "2024-01-30 09:00", "reopened"),
        make_note(2, "2022-02-01 12:00", "too old"),
    ]
    assert [row[2:] for row in tuples(run_on(open_issue_daily, issue_notes=notes))] == [
        ("open", 0, "No Severity"),
        ("open", 1, "S1"),
        ("closed", None, "S3"),
        ("open", 3, "S3"),
    ]


def test_reply_sla_thresholds_are_inclusive_and_extended_over_weekends(run_on):
    # 5 January 2024 is a Friday.
    tickets = [
        ("urgent", "01 10:00", "01 10:30:59", True),
        ("urgent", "01 10:00", "01 10:31", False),
        ("high", "05 19:59", "06 10:00", False),
        ("high", "05 20:00", "08 00:00", True),
        ("low", "06 10:00", "30 10:00", True),
        ("urgent", "06 10:00", "06 11:00", False),
        ("urgent", "07 10:00", "10 10:00", True),
    ]
    notes = []
    for ticket_id, (priority, opened_at, replied_at, _) in enumerate(tickets):
        notes += [
            make_note(
                ticket_id, f"2024-01-{opened_at}", "help", author_id=1, is_system=False
            ),
            make_note(
                ticket_id,
                f"2024-01-{opened_at}",
                "anyone?",
                author_id=1,
                is_system=False,
            ),
            make_note(
                ticket_id,
                f"2024-01-{opened_at}",
                f'added ~"priority::{priority}" label',
                author_id=2,
            ),
            make_note(
                ticket_id, f"2024-01-{replied_at}", "here", author_id=2, is_system=False
            ),
        ]
    replies_df = run_on(support_first_reply_sla, issue_notes=notes)
    assert tuples(replies_df, "ticket_id", "sla_met") == list(
        enumerate(row[3] for row in tickets)
    )
