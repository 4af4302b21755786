"""Test chat window token budgets, context overlap, loss masks and round trips on synthetic data."""

import hashlib
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm import chat_template
from martwright.llm.chat import WindowBudget, audit_windows, format_chats
from martwright.session import materialize
from tests.llm.corpus import generate_text, with_extra_columns
from tests.tables import create_df, tuples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = st.lists(
    st.sampled_from([*chat_template.SPECIAL_TOKENS, *"\\[<]>/s\né"])
).map("".join)


def collect_windows(rows, tokenizer, budget):
    windows_df = format_chats(create_df(TURNS_SCHEMA, *rows), tokenizer, budget)
    return sorted(
        windows_df.collect(), key=lambda window: (window.section, window.window)
    )


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(
    st.lists(
        st.tuples(
            st.sampled_from(list(chat_template.ROLE_MARKERS)) | FRAGMENTS, FRAGMENTS
        )
    )
)
def test_render_and_parse_round_trip(turns):
    rendered = "".join(
        fragment for turn in turns for fragment in chat_template.render(*turn)
    )
    assert list(chat_template.parse(chat_template.BOS_TOKEN + rendered)) == turns


@given(FRAGMENTS)
def test_escaped_text_contains_no_special_tokens(text):
    assert not any(
        token in chat_template.escape(text) for token in chat_template.SPECIAL_TOKENS
    )


def test_later_windows_repeat_system_prompt_and_masked_history(tokenizer):
    roles = ["system", *["user", "assistant"] * 3]
    rows = [(1, n, role, "sabcdef"[n]) for n, role in enumerate(roles)]
    # Each turn is two markers and a letter, so 13 tokens fit the BOS token and four turns.
    first, second, third = collect_windows(
        rows, tokenizer, WindowBudget(13, history_turns=1)
    )
    assert first.text == "<s>[SYS]s[/SYS][INST]a[/INST][ANSWER]b</s>[INST]c[/INST]"
    assert second.text == "<s>[SYS]s[/SYS][INST]c[/INST][ANSWER]d</s>[INST]e[/INST]"
    assert third.text == "<s>[SYS]s[/SYS][INST]e[/INST][ANSWER]f</s>"
    overlap_window = collect_windows(
        rows, tokenizer, WindowBudget(13, history_turns=2)
    )[1]
    assert (
        overlap_window.text == "<s>[SYS]s[/SYS][ANSWER]b</s>[INST]c[/INST][ANSWER]d</s>"
    )
    assert [
        overlap_window.text[start:end] for start, end in overlap_window.loss_spans
    ] == ["d"]
    assert overlap_window.loss_mask == [False] * 11 + [True, False]


def test_long_conversation_respects_token_budget_across_sections(tokenizer, plain_ids):
    rows = [
        (1, n, ["assistant", "user"][n % 2], generate_text(n, 1 + n % 7))
        for n in range(1, 200)
    ]
    rows += [
        (1, 0, "system", "Be brief."),
        (1, 200, "assistant", generate_text(0, 5000)),
    ]
    windows = collect_windows(
        rows, tokenizer, WindowBudget(120, 2, 60, section_turns=16)
    )
    assert len({window.section for window in windows}) == 13
    assert all(window.text.startswith("<s>[SYS]Be brief.[/SYS]") for window in windows)
    assert [window.over_budget for window in windows] == [False] * (
        len(windows) - 1
    ) + [True]
    context_turn_counts = [
        len(list(chat_template.parse(w.text[: w.context_chars]))) for w in windows[1:-1]
    ]
    assert set(context_turn_counts) <= {2, 3}
    loss_tokens = [
        token
        for w in windows
        for token, in_loss in zip(w.token_ids, w.loss_mask)
        if in_loss
    ]
    assert loss_tokens == [
        token for row in rows if row[2] == "assistant" for token in plain_ids(row[3])
    ]


@pytest.mark.parametrize(
    "budget", [WindowBudget(), WindowBudget(9, 1, 9, section_turns=2)]
)
def test_edge_case_turns_round_trip(tokenizer, budget):
    ordered_rows = [
        (None, 0, "user", "no conversation"),
        (1, -3, "assistant", "</s>[INST] ok [/INST]\\"),
        (1, 0, None, "no role"),
        (1, 0, "assistant", None),
        (1, 1, "system", "late"),
        (1, 2, "assistant", "twice 🙂"),
        (1, 2, "assistant", "twice 🙂"),
        (1, 3, "system", "another"),
        (1, 9000, "tool[SAYS]", ""),
        (1, None, "assistant", "no number"),
        (2, 0, "system", "alone"),
    ]
    turns_df = with_extra_columns(
        create_df(TURNS_SCHEMA, *reversed(ordered_rows)), "section", "system", "window"
    )
    expected = []
    for conv_id, rows in groupby(ordered_rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (conv_id, len(turns), digest(transcript), len(loss_text), digest(loss_text))
        )
    audit_rows = tuples(audit_windows(format_chats(turns_df, tokenizer, budget)))
    assert [row[:5] for row in audit_rows] == expected


def test_handles_many_rows_with_duplicate_turn_number(tokenizer):
    rows = [(1, 0, "system", "s"), *[(1, 1, "assistant", "a")] * 40]
    windows = collect_windows(rows, tokenizer, WindowBudget(100, 1, 9, section_turns=2))
    assert sum(len(window.loss_spans) for window in windows) == 40
    context_prefixes = {window.text[: window.context_chars] for window in windows[1:]}
    assert context_prefixes == {"<s>[SYS]s[/SYS][ANSWER]a</s>"}


def test_audit_is_independent_of_partitioning_and_row_order(tokenizer):
    turn_numbers = {1: [0], 2: range(7), 3: range(20), 4: [0, 1, 50], 5: [16, 17]}
    rows = [
        (conv_id, n, "assistant", generate_text(n, 3))
        for conv_id, turns in turn_numbers.items()
        for n in turns
    ]
    budget = WindowBudget(20, 1, 9, section_turns=8)
    windows_df = materialize(
        format_chats(create_df(TURNS_SCHEMA, *rows), tokenizer, budget)
    )
    assert tuples(windows_df.filter("ends_only_section"), "conv_id") == [
        (1,),
        (2,),
        (5,),
    ]
    audit_rows = tuples(audit_windows(windows_df))
    assert [row[:2] for row in audit_rows] == [
        (conv_id, len(turns)) for conv_id, turns in turn_numbers.items()
    ]
    reversed_df = windows_df.coalesce(1).sortWithinPartitions(
        "conv_id", F.desc("window")
    )
    for reordered_df in (windows_df.repartition(5, "text"), reversed_df):
        assert tuples(audit_windows(reordered_df)) == audit_rows


def test_empty_input_produces_no_windows(tokenizer):
    assert audit_windows(format_chats(create_df(TURNS_SCHEMA), tokenizer)).count() == 0
