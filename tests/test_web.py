"""Tests for web sessions, payloads, funnels and channel attribution using synthetic events."""

import json

from martwright.marketing.channels import web_channel_attribution
from martwright.web.funnels import (
    CHECKOUT_STEPS,
    checkout_step_funnel,
    purchase_session_funnel,
)
from martwright.web.pages import page_stage_events
from martwright.web.payloads import experiment_contexts, unstructured_event_unpack
from martwright.web.sessions import web_page_views, web_sessions
from tests.rows import DEC, JAN, at, make_event
from tests.tables import get_final_physical_plan, tuples

SUBSCRIPTION_SUCCESS_PAGE = {
    "page_urlpath": "/subscriptions/x-1/success/create_subscription"
}


def make_hour_timestamp(hour):
    return f"2024-01-01 {hour:02}:00"


def make_contexts_json(*contexts):
    data = [
        {"schema": f"example/{name}/1-0-0", "data": fields} for name, fields in contexts
    ]
    return json.dumps({"data": data})


def test_sessions_are_numbered_and_stitched_to_latest_user_per_visitor(run_on):
    duplicate_event = make_event(
        "page_view", make_hour_timestamp(5), page_urlpath="/twice"
    )
    events = [
        make_event("page_ping", make_hour_timestamp(1), user_id=7),
        make_event(
            "page_view",
            make_hour_timestamp(2),
            page_urlpath="/in",
            refr_urlhost="search",
        ),
        make_event("page_view", make_hour_timestamp(2), page_urlpath="/out"),
        make_event("struct", make_hour_timestamp(4)),
        *[duplicate_event] * 2,
        make_event("page_view", "1970-01-01"),
        make_event("page_view", make_hour_timestamp(6), domain_sessionid="t"),
        make_event(
            "page_ping",
            make_hour_timestamp(7),
            domain_sessionid="only a ping",
            user_id=8,
        ),
        make_event(
            "page_view",
            make_hour_timestamp(8),
            domain_sessionid="u",
            domain_userid=None,
            user_id=9,
        ),
    ]
    assert tuples(run_on(web_sessions, web_events=events)) == [
        (
            "s",
            "v",
            8,
            1,
            at(make_hour_timestamp(1)),
            at(make_hour_timestamp(2)),
            2,
            30,
            False,
            "/in",
            "/out",
            "search",
        ),
        (
            "t",
            "v",
            8,
            2,
            at(make_hour_timestamp(6)),
            at(make_hour_timestamp(6)),
            1,
            0,
            True,
            None,
            None,
            None,
        ),
        (
            "u",
            None,
            None,
            None,
            at(make_hour_timestamp(8)),
            at(make_hour_timestamp(8)),
            1,
            0,
            True,
            None,
            None,
            None,
        ),
    ]


def test_sessions_handle_duplicate_and_null_ids(run_on):
    def make_page_view(session_id, hour, **overrides):
        return make_event(
            "page_view",
            make_hour_timestamp(hour),
            domain_sessionid=session_id,
            **overrides,
        )

    session_ids = [f"s{n:02}" for n in range(30)]
    events = [
        *[make_page_view(session_id, 2) for session_id in session_ids],
        *[
            make_page_view(session_id, 1, event_id=f"in three sessions {n // 3}")
            for n, session_id in enumerate(session_ids)
        ],
        *[
            make_page_view(session_id, 3, event_id=session_id)
            for session_id in session_ids
        ],
        *[
            make_event(
                "struct", "1970-01-01", event_id=session_id, domain_sessionid=None
            )
            for session_id in session_ids
        ],
        *[make_page_view("without ids", 4, event_id=None)] * 2,
        make_page_view(None, 5, user_id=7),
    ]
    columns = ["domain_sessionid", "session_index", "page_views", "stitched_user_id"]
    assert tuples(run_on(web_sessions, web_events=events), *columns) == [
        *[
            (session_id, session_index, 1, 7)
            for session_index, session_id in enumerate(session_ids, 1)
        ],
        ("without ids", 31, 2, 7),
    ]
    assert tuples(run_on(web_sessions)) == []


def test_session_numbering_does_not_aggregate_sessions_twice(run_on):
    sessions_df = run_on(
        web_sessions,
        web_events=[make_event("page_view", make_hour_timestamp(1), user_id=7)],
    )
    assert (
        get_final_physical_plan(sessions_df).count("hashpartitioning(domain_sessionid")
        <= 1
    )


def test_page_views_aggregate_page_pings_and_load_time(run_on):
    def make_page_event(event_type, timestamp, page_view_id, load_event_end=None):
        timing = (
            "performance_timing",
            {"navigationStart": 100, "loadEventEnd": load_event_end},
        )
        return make_event(
            event_type,
            timestamp,
            contexts=make_contexts_json(("web_page", {"id": page_view_id}), timing),
        )

    events = [
        make_page_event("page_view", make_hour_timestamp(2), "b", 350),
        *[
            make_page_event("page_ping", make_hour_timestamp(hour), "b")
            for hour in (1, 3)
        ],
        make_page_event("page_view", make_hour_timestamp(2), "a", 99),
        make_page_event("page_ping", make_hour_timestamp(1), "unseen"),
    ]
    assert tuples(run_on(web_page_views, web_events=events)) == [
        (
            "a",
            "s",
            None,
            at(make_hour_timestamp(2)),
            at(make_hour_timestamp(2)),
            0,
            None,
            2,
        ),
        (
            "b",
            "s",
            None,
            at(make_hour_timestamp(1)),
            at(make_hour_timestamp(3)),
            60,
            250,
            1,
        ),
    ]


def test_payload_must_be_single_valid_json_document(run_on):
    valid_json = '{"data": {"data": {"targetUrl": "/x"}}}'
    # All but the first two payloads are deliberately malformed.
    payloads = [
        valid_json,
        '{"k": 1, "k": 2, ' + valid_json[1:],
        f"{valid_json},{valid_json}",
        f"{valid_json},0] junk",
        "1,2",
    ]
    events = [
        make_event(
            "unstruct",
            make_hour_timestamp(1),
            event_name="link_click",
            unstruct_event=payload,
        )
        for payload in payloads
    ]
    unpacked_df = run_on(unstructured_event_unpack, web_events=events)
    actual = [
        row[1:] for row in tuples(unpacked_df, "event_id", "lc_target_url", "is_bad")
    ]
    assert actual == [("/x", False)] * 2 + [(None, True)] * 3


def test_event_yields_one_row_per_distinct_experiment(run_on):
    experiment_a = ("experiment", {"experiment": "a", "migration_keys": ["y", "x"]})
    contexts_json = make_contexts_json(
        experiment_a,
        experiment_a,
        ("Experiment", {"experiment": "b", "migration_keys": []}),
    )
    events = [
        make_event("struct", make_hour_timestamp(1), contexts=payload)
        for payload in (contexts_json, f"{contexts_json},{contexts_json}")
    ]
    experiments_df = run_on(experiment_contexts, web_events=events)
    assert tuples(experiments_df, "experiment_name", "migration_keys") == [
        ("a", "y, x"),
        ("b", ""),
    ]


def test_purchase_session_requires_start_from_pricing_page(run_on):
    start_page = {
        "page_urlpath": "/subscriptions/new",
        "refr_urlhost": "www.example.com",
    }
    events = [
        make_event(
            "page_view",
            make_hour_timestamp(2),
            page_urlquery="plan_id=premium",
            **start_page,
        ),
        make_event("page_view", make_hour_timestamp(1), **SUBSCRIPTION_SUCCESS_PAGE),
        make_event(
            "struct",
            make_hour_timestamp(3),
            se_category="checkout",
            se_action="click_button",
        ),
        make_event(
            "page_view",
            make_hour_timestamp(2),
            page_urlquery="plan_id=free",
            domain_sessionid="t",
            **start_page,
        ),
        make_event(
            "page_view",
            make_hour_timestamp(3),
            domain_sessionid="t",
            **SUBSCRIPTION_SUCCESS_PAGE,
        ),
    ]
    actual = tuples(run_on(purchase_session_funnel, web_events=events))
    assert actual == [
        ("s", at(make_hour_timestamp(2)), at(make_hour_timestamp(1)), True, 1)
    ]


def test_checkout_funnel_counts_only_steps_completed_in_order(run_on):
    step_times_by_session = {
        "over new year": [
            "2023-12-31 23:59",
            make_hour_timestamp(1),
            make_hour_timestamp(1),
        ],
        "confirmed too early": [
            make_hour_timestamp(1),
            make_hour_timestamp(3),
            make_hour_timestamp(2),
        ],
        "skipped billing": [make_hour_timestamp(1), None, make_hour_timestamp(2)],
        "never saw the plan": [None, make_hour_timestamp(1), make_hour_timestamp(2)],
    }
    checkout_fields = {"se_category": "checkout"}
    events = [
        make_event(
            "struct",
            timestamp,
            domain_sessionid=session_id,
            se_action=action,
            se_label=label,
            **checkout_fields,
        )
        for session_id, step_times in step_times_by_session.items()
        for timestamp, (action, label) in zip(step_times, CHECKOUT_STEPS.values())
        if timestamp
    ]
    assert tuples(
        run_on(checkout_step_funnel, web_events=events).drop("step_name")
    ) == [
        (DEC, 1, 1, 0, None),
        (DEC, 2, 1, 0, 1),
        (DEC, 3, 1, 0, 1),
        (JAN, 1, 2, 0, None),
        (JAN, 2, 1, 1, 0.5),
        (JAN, 3, 0, 1, 0),
    ]


def test_purchase_is_attributed_to_touchpoints_since_previous_purchase(run_on):
    email_touch = {"page_urlquery": "utm_source=mail"}
    search_touch = {"refr_urlhost": "search.example.org"}
    views = [
        email_touch,
        email_touch,
        email_touch,
        search_touch,
        SUBSCRIPTION_SUCCESS_PAGE,
        SUBSCRIPTION_SUCCESS_PAGE,
        search_touch | SUBSCRIPTION_SUCCESS_PAGE,
        email_touch,
    ]
    events = [
        make_event("page_view", make_hour_timestamp(hour), **view)
        for hour, view in enumerate(views)
    ]
    events += [
        make_event("page_view", make_hour_timestamp(9), domain_userid=None, **view)
        for view in (email_touch, SUBSCRIPTION_SUCCESS_PAGE)
    ]
    assert tuples(run_on(web_channel_attribution, web_events=events)) == [
        (JAN, "Direct", 0, 2, 2, 2),
        (JAN, "Email", 3, 1, 0, 0.75),
        (JAN, "Organic Search", 2, 1, 2, 1.25),
    ]


def test_page_path_yields_one_row_per_fully_matching_rule(run_on):
    paths = [
        "/a/b/issues/7",
        "/a/issues",
        "/a/b/tree/x/settings/y",
        "/a/b/Issues",
        None,
    ]
    events = [
        make_event("page_view", make_hour_timestamp(1), page_urlpath=path)
        for path in paths
    ]
    assert tuples(
        run_on(page_stage_events, web_events=events), "page_urlpath", "rule_name"
    ) == [
        (paths[0], "issue_viewed"),
        (paths[0], "item_viewed"),
        (paths[2], "files_viewed"),
    ]
