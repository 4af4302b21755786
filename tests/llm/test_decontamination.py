"""Test benchmark contamination detection and removal with synthetic benchmark items."""

import pytest

from martwright.llm import queries
from martwright.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.agreement import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.tables import get_final_physical_plan, create_df, settings, tuples

ITEMS_SCHEMA = "item_id bigint, text string"
TWELVE_WORDS = "a b c d e f g h i j k l"


@pytest.fixture
def benchmark():
    rows = [
        (10, TWELVE_WORDS),
        (10, TWELVE_WORDS),
        (9, "K, l: É!"),
        (None, "secret"),
        (7, "?!"),
    ]
    return create_df(ITEMS_SCHEMA, *rows, (6, None))


@pytest.fixture
def docs():
    return make_documents_df(
        (1, "> Intro: B-c_D e\nf g (h) i j k, the end."),
        (2, "b c d e f g h i j"),
        (3, f"{TWELVE_WORDS} É"),
        (4, "k l é"),
        (5, "A SECRET, a secret"),
    )


@pytest.mark.parametrize("max_bytes", [MAX_BROADCAST_BYTES, 0])
def test_finds_same_matches_with_and_without_broadcast(docs, benchmark, max_bytes):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_contamination(
            docs, benchmark, max_broadcast_bytes=max_bytes
        ).drop("text")
        plan = get_final_physical_plan(result_df)
    assert ("Broadcast" in plan) == (max_bytes > 0)
    assert "Python" not in plan and "Arrow" not in plan
    assert tuples(result_df) == [
        (1, 13, list(range(1, 11)), ["10"]),
        (2, 9, [], []),
        (3, 13, list(range(13)), ["10", "9"]),
        (4, 3, [], []),
        (5, 4, [1, 3], []),
    ]


def test_removes_contaminated_documents_or_spans(docs, benchmark):
    assert tuples(drop_contaminated(docs, benchmark), "doc_id") == [(2,), (4,)]
    clean_texts = [
        text for _, text in tuples(remove_contaminated_spans(docs, benchmark))
    ]
    assert clean_texts == [
        "> Intro: the end.",
        "b c d e f g h i j",
        "",
        "k l é",
        "A a ",
    ]


def test_edge_case_rows_are_matched_independently():
    long_doc_suffix = " ".join(generate_text(8, 40_000).split()[-10:])
    items_df = create_df(
        ITEMS_SCHEMA,
        (1, generate_text(5, 60)),
        (2, long_doc_suffix),
        (3, generate_text(4, 11)),
    )
    docs_df = with_extra_columns(
        make_documents_df(*EDGE_CASE_ROWS), "found", "row_key", "n_words", "hit_words"
    )
    result_df = find_contamination(
        docs_df, with_extra_columns(items_df, "length", "words")
    )
    hit_counts = [
        (doc_id, len(hits))
        for doc_id, hits in tuples(result_df, "doc_id", "hit_words")
        if hits
    ]
    assert hit_counts == [(None, 60), (4, 11), (4, 11), (5, 60), (8, 10)]
    clean_df = drop_contaminated(docs_df, items_df)
    assert (
        clean_df.columns == docs_df.columns
        and clean_df.count() == len(EDGE_CASE_ROWS) - 5
    )


def test_empty_tables(docs, benchmark):
    assert tuples(remove_contaminated_spans(docs, create_df(ITEMS_SCHEMA))) == tuples(
        docs
    )
    assert find_contamination(make_documents_df(), benchmark).count() == 0


def test_benchmark_overlap_matches_sql_on_sample(spark, small_sample_dir):
    assert assert_matches_sql(queries.benchmark_overlap, spark, small_sample_dir) > 0
