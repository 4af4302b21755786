"""Test the five-stage corpus pipeline on synthetic documents that exercise every stage."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from tests.tables import create_df, tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = generate_text(90, 20)


def write_tables(data_dir, rows):
    create_df(DOCUMENTS_SCHEMA, *rows).write.parquet(f"{data_dir}/documents.parquet")
    create_df("item_id bigint, text string", (1, BENCHMARK_TEXT)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, plain_ids):
    base_text = generate_text(1, 200)
    unique_text = generate_text(4, 100)
    excerpt = " ".join(base_text.split()[:60])
    texts = [
        base_text,
        "too short",
        replace_random_words(base_text, 1, 2),
        f"{unique_text}\n{excerpt}",
        excerpt,
    ]
    texts += [f"{generate_text(6, 50)} {BENCHMARK_TEXT}", None, generate_text(8, 900)]
    rows = [(n, text, "en", None, len(text or "")) for n, text in enumerate(texts, 1)]
    packed_df = corpus_pipeline.run_pipeline(
        spark, write_tables(tmp_path, rows), f"{tmp_path}/stages"
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    rows_by_stage = [tuples(stage_df) for stage_df in stage_dfs[:-1]]
    ids_by_stage = [[row[0] for row in stage_rows] for stage_rows in rows_by_stage]
    assert ids_by_stage == [
        [1, 3, 4, 5, 6, 8],
        [1, 4, 5, 6, 8],
        [1, 4, 6, 8],
        [1, 4, 8],
    ]
    assert rows_by_stage[-1] == [
        rows[0],
        (4, f"{unique_text}\n", "en", None, len(unique_text) + 1),
        rows[7],
    ]
    token_counts = tuples(packed_df.groupBy("doc_id").sum("length"))
    assert token_counts == [
        (doc_id, len(plain_ids(text)) + 1) for doc_id, text, *_ in rows_by_stage[-1]
    ]


@pytest.mark.parametrize("place, n_kept", list(enumerate([6, 11, 9, 11])))
def test_stage_handles_edge_cases_and_preserves_schema(spark, tmp_path, place, n_kept):
    docs_df = with_extra_columns(
        make_documents_df(*EDGE_CASE_ROWS), "was_empty", "kept", "row", "found"
    )
    result_df = corpus_pipeline.STAGES[place][1](
        spark, docs_df, write_tables(tmp_path, [])
    )
    rows = tuples(result_df)
    assert (
        result_df.dtypes == docs_df.dtypes
        and len(rows) == n_kept
        and set(rows) <= set(tuples(docs_df))
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_tables(tmp_path, [])).count() == 0
