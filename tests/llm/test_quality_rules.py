"""Tests for quality measures against a Python reference, and for each rule on synthetic text."""

from collections import Counter

import pytest

from martwright.llm import queries
from martwright.llm.quality_rules import RULES, Rule, drop_low_quality, measure_quality
from martwright.sources.raw import RawTables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.tables import get_final_physical_plan, tuples

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def brute_force_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated),
    )


def test_counts_match_brute_force_on_edge_case_rows():
    rows = [
        *EDGE_CASE_ROWS,
        (10, "a a a a a"),
        (11, "a a a a a a"),
        (12, "x a b c d e f y y a b c d e f z A b c d e"),
        (13, "one\n\n\n \n \none\none \n<#>\n<#>"),
        (14, f"{generate_text(1, 20_000)}\n" * 2),
    ]
    quality_df = measure_quality(make_documents_df(*rows))
    assert Counter(tuples(quality_df, *COUNT_COLUMNS)) == Counter(
        brute_force_counts(*row) for row in rows
    )


def test_each_rule_rejects_violating_text():
    lines = [generate_text(n, 12) for n in range(8)]
    texts = {
        "n_words": generate_text(1, 9),
        "mean_word_length": " ".join(f"{n:020}" for n in range(20)),
        "symbol_ratio": generate_text(1, 40).replace(" ", "# "),
        "capital_ratio": generate_text(1, 40).upper(),
        "stop_word_ratio": " ".join(f"word{n}" for n in range(50)),
        "repeat_word_ratio": f"{generate_text(1, 20)} {generate_text(1, 20)}",
        "duplicate_line_ratio": "\nMore\nMore\nMore\n".join(lines),
        "bullet_line_ratio": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_ratio": "...\n".join(lines),
    }
    assert list(texts) == [rule.measure for rule in RULES]
    quality_df = measure_quality(
        make_documents_df(*enumerate([*texts.values(), "\n".join(lines)]))
    )
    expected = [
        *[(n, [name], False) for n, name in enumerate(texts)],
        (len(texts), [], True),
    ]
    assert tuples(quality_df, "doc_id", "broken_rules", "kept") == expected


def test_bounds_are_inclusive():
    phrase = "one two three four five"
    at_limit, over_limit = (
        f"{phrase} {generate_text(1, gap)} {phrase}" for gap in (40, 39)
    )
    docs_df = make_documents_df(
        (1, generate_text(1, 10)), (2, at_limit), (3, over_limit)
    )
    assert tuples(drop_low_quality(docs_df), "doc_id") == [(1,), (2,)]


def test_accepts_custom_rules_and_rejects_unknown_measures():
    docs_df = make_documents_df((1, "two words"), (2, "and now three"))
    assert tuples(
        drop_low_quality(docs_df, [Rule("n_words", at_most=2)]), "doc_id"
    ) == [(1,)]
    with pytest.raises(ValueError, match="Unknown measure"):
        drop_low_quality(docs_df, [Rule("beauty")])


def test_counts_insults_and_filters_them_with_custom_rule():
    docs_df = make_documents_df(
        (1, f"{generate_text(1, 30)} Idiot, you moron!"),
        (2, f"{generate_text(2, 30)} oxymoron"),
    )
    assert tuples(measure_quality(docs_df), "doc_id", "n_insults") == [(1, 2), (2, 0)]
    filtered_df = drop_low_quality(docs_df, [*RULES, Rule("n_insults", at_most=0)])
    assert tuples(filtered_df, "doc_id") == [(2,)]


def test_handles_column_name_collisions_and_empty_input():
    docs_df = with_extra_columns(
        make_documents_df((1, generate_text(1, 30)), (2, None)),
        "KEPT",
        "n_words",
        "words",
    )
    assert tuples(measure_quality(docs_df), "n_words", "kept") == [
        (0, False),
        (30, True),
    ]
    assert tuples(drop_low_quality(docs_df)) == tuples(docs_df)[:1]
    assert measure_quality(make_documents_df()).count() == 0


def test_sample_matches_brute_force_without_shuffle_or_python_udfs(
    spark, small_sample_dir, small_sample
):
    verdicts_df = queries.quality_verdicts(spark, small_sample_dir)
    assert not any(
        node in get_final_physical_plan(verdicts_df)
        for node in ("Exchange", "Python", "Arrow")
    )
    counts = [brute_force_counts(*row) for row in small_sample]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in counts]
    assert tuples(verdicts_df, *COUNT_COLUMNS, "base_failed") == expected


def test_verdicts_match_sample_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed")
    labels_df = RawTables(spark, sample_dir)["labels"]
    pairs = tuples(verdicts_df.join(labels_df, "doc_id"), "kept", "quality")
    assert sum(kept == quality for kept, quality in pairs) >= 0.98 * len(pairs)
