"""Tests for passage removal against brute force, and hash-based suffix sorting against sorted()."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.arrays import counts_to_offsets
from martwright.llm.suffix_dedup import (
    PassageSettings,
    strip_repeated_passages,
    find_repeated_passages,
)
from martwright.llm.suffix_sort import HASH_BASES, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    sort_in_corpus_order,
    generate_text,
    with_extra_columns,
)
from tests.tables import get_final_physical_plan, settings, tuples


def brute_force_suffix_dedup(rows, window):
    seen = set()
    for doc_id, text in sort_in_corpus_order(rows):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            seen.add(content[start : start + window])
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(content), spans, bytes(
            b for b, removed in zip(content, removal_mask) if not removed
        )


def assert_matches_brute_force(rows, config=PassageSettings()):
    results = find_repeated_passages(make_documents_df(*rows), config).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(row.removed_spans), row.kept_bytes)
        for row in results
    ]
    assert Counter(actual) == Counter(
        brute_force_suffix_dedup(rows, config.window_bytes)
    )


@given(
    st.lists(
        st.lists(st.tuples(*[st.integers(0, 2)] * 5), min_size=1),
        min_size=1,
        max_size=4,
    )
)
def test_sorts_groups_stably_and_returns_common_prefix_lengths(groups):
    rows = [(group_id, *row) for group_id, group in enumerate(groups) for row in group]
    symbols = np.array(rows, np.uint16)[:, 1:]
    order, lcp = sort_suffixes(
        symbols, counts_to_offsets([len(group) for group in groups])
    )
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)
    prefix_lengths = [
        max(n for n in range(7) if rows[a][:n] == rows[b][:n])
        for a, b in zip(order, order[1:])
    ]
    assert lcp.tolist() == [-1, *(n - 1 for n in prefix_lengths)]


def test_sort_detects_hash_collision_and_retries():
    # With base 1, the hash is the sum of the symbols, so these prefixes of length 2 collide.
    symbols = np.array([[2, 1, 3], [1, 2, 4]], np.uint16)
    group_offsets = np.array([0, 2])
    with pytest.raises(RuntimeError):
        sort_suffixes(symbols, group_offsets, bases=[1])
    assert sort_suffixes(symbols, group_offsets, bases=[1, HASH_BASES[0]])[
        0
    ].tolist() == [1, 0]


def test_deduplicates_identical_rows_without_partition_skew():
    text = generate_text(1, 60)
    rows = [*[(None, text)] * 400, (1, text[:150]), (2, generate_text(2, 60))]
    config = PassageSettings(shard_bytes=4000)
    assert_matches_brute_force(rows, config)
    deduped_df = strip_repeated_passages(make_documents_df(*rows), config)
    partition_sizes = [
        count for _, count in tuples(deduped_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == len(rows) and max(partition_sizes) < len(rows) / 2


def test_many_shards_scale_beyond_configured_shuffle_partitions():
    rows = [
        (n, f"{generate_text(n, 20)} {generate_text(n % 7, 30)}") for n in range(200)
    ]
    config = PassageSettings(shard_bytes=200)
    with settings({"spark.sql.shuffle.partitions": "2"}):
        assert_matches_brute_force(rows, config)
        deduped_df = strip_repeated_passages(make_documents_df(*rows), config)
        assert deduped_df.select(F.spark_partition_id()).distinct().count() > 2


def test_removes_100_byte_repeats_and_keeps_99_byte_repeats():
    passage = hashlib.shake_128(b"passage").hexdigest(50)
    docs_df = make_documents_df(
        (2, f"<{passage}>"),
        (1, passage),
        (3, f"({passage[:99]})"),
        (4, passage[:50]),
        (5, passage[50:]),
        (6, "x" * 101),
    )
    assert [text for _, text in tuples(strip_repeated_passages(docs_df))] == [
        passage,
        "<>",
        f"({passage[:99]})",
        passage[:50],
        passage[50:],
        "x",
    ]


def test_partial_utf8_character_is_dropped_from_text_but_not_from_kept_bytes():
    docs_df = make_documents_df((1, "abcé"), (2, "-abcè!"))
    config = PassageSettings(window_bytes=4)
    assert tuples(strip_repeated_passages(docs_df, config))[1] == (2, "-!")
    assert tuples(find_repeated_passages(docs_df, config), "doc_id", "kept_bytes")[
        1
    ] == (2, b"-\xa8!")


@pytest.mark.parametrize(
    "window, max_anchor_count", [(1, 1000), (9, 1000), (9, 2), (26, 3)]
)
def test_two_letter_alphabet_matches_brute_force(window, max_anchor_count):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("aaaab", k=rng.randrange(120)))) for n in range(80)]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        assert_matches_brute_force(rows, PassageSettings(window, 500, max_anchor_count))


@pytest.mark.parametrize("max_anchor_count", [50_000, 10])
def test_frequent_passage_matches_brute_force(max_anchor_count):
    passage = generate_text(0, 70)
    texts = [
        f"{generate_text(n, n % 9)} {replace_random_words(passage, n, n % 3)} {generate_text(n + 1, 5)}"
        for n in range(300)
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(rows, PassageSettings(max_anchor_count=max_anchor_count))


def test_edge_case_rows_match_brute_force():
    assert_matches_brute_force(
        [
            *EDGE_CASE_ROWS,
            (9, replace_random_words(generate_text(8, 40_000), 1, 50)),
            (10, "z" * 100_000),
        ]
    )


def test_preserves_extra_columns_and_handles_empty_input():
    docs_df = with_extra_columns(
        make_documents_df((1, None), (2, "b")), "row", "shard", "n_bytes", "checksum"
    )
    assert tuples(strip_repeated_passages(docs_df)) == tuples(docs_df)
    assert tuples(find_repeated_passages(docs_df), "n_bytes", "row") == [
        (0, "row"),
        (1, "row"),
    ]
    assert find_repeated_passages(make_documents_df()).count() == 0


def test_preserves_extra_columns_of_any_type():
    values = [
        "timestamp'2024-01-01 12:00'",
        "map('k', array(1.5))",
        "NULL",
        "INTERVAL 1 DAY",
    ]
    values += [
        "parse_json('[1]')",
        "array(named_struct('at', timestamp_ntz'2024-01-01 12:00'))",
    ]
    with settings({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        extra_columns = [f"{value} AS extra_{i}" for i, value in enumerate(values)]
        docs_df = make_documents_df((1, "a")).selectExpr("*", *extra_columns)
        assert (
            strip_repeated_passages(docs_df).toJSON().collect()
            == docs_df.toJSON().collect()
        )


def test_sample_matches_brute_force_with_single_file_scan(
    spark, small_sample_dir, small_sample
):
    result_df = queries.repeated_passages(spark, small_sample_dir)
    assert get_final_physical_plan(result_df).count("FileScan") == 1
    assert tuples(result_df) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_suffix_dedup(
            small_sample, 100
        )
    ]
