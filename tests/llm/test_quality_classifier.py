"""Tests for k-NN scoring against a brute-force search, and for accuracy on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import queries
from martwright.llm.quality_classifier import embed, fit_knn, score_quality
from martwright.sources.raw import RawTables
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.tables import create_df, tuples

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_low_quality_text(seed):
    return generate_text(seed, 50).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model():
    rows = [
        (100 + n, generate_text(n, 50) if n % 2 else generate_low_quality_text(n))
        for n in range(60)
    ]
    edge_case_labels = [(None, 1), (2, None), (1, 0), (4, 1), (4, 0), (999, 1)]
    labels_df = create_df(
        LABELS_SCHEMA, *[(100 + n, n % 2) for n in range(60)], *edge_case_labels
    )
    docs_df = with_extra_columns(
        make_documents_df(*rows, *EDGE_CASE_ROWS), "label", "vector"
    )
    return fit_knn(docs_df, with_extra_columns(labels_df, "text"), 100, neighbours=35)


def test_scores_match_brute_force_knn(model):
    texts = [
        generate_text(500, 80),
        generate_low_quality_text(501),
        f"{generate_text(502, 25)} {generate_low_quality_text(503)}",
    ]
    expected = []
    for vector in embed(pa.array(texts), model.projection):
        nearest = sorted(zip(model.vectors @ vector, model.labels), reverse=True)[:35]
        weights, labels = zip(*nearest)
        expected.append(np.average(labels, weights=np.maximum(weights, 0)))
    scores = tuples(
        score_quality(make_documents_df(*enumerate(texts)), model), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(expected, abs=1e-5)
    assert expected[0] > 0.9 and expected[1] < 0.1


def test_scores_all_edge_case_rows(model):
    assert sorted(set(model.labels.tolist())) == [0, 0.5, 1] and len(model.labels) == 62
    scored = score_quality(
        with_extra_columns(make_documents_df(*EDGE_CASE_ROWS), "score"), model
    ).collect()
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    blank_text_scores = [row.score for row in scored if row.doc_id in (1, 2, 3)]
    assert blank_text_scores == pytest.approx([model.labels.mean()] * 3)
    assert score_quality(make_documents_df(), model).count() == 0


def test_max_examples_limits_training_set_size():
    docs_df = make_documents_df(*[(n // 2, generate_text(n, 20)) for n in range(40)])
    labels_df = create_df(LABELS_SCHEMA, *[(n, 1) for n in range(20)])
    assert fit_knn(docs_df, labels_df, max_examples=5).vectors.shape == (5, 48)


def test_duplicate_rows_do_not_displace_other_training_examples():
    docs_df = make_documents_df(
        *[(0, generate_low_quality_text(0))] * 50,
        *[(n, generate_text(n, 20)) for n in (1, 2, 3)],
    )
    labels_df = create_df(LABELS_SCHEMA, (0, 0), (1, 1), (2, 1), (3, 1))
    assert fit_knn(docs_df, labels_df, max_examples=5).labels.tolist() == [0, 1, 1, 1]


def test_score_defaults_to_one_half_without_labels():
    docs_df = make_documents_df((1, "some text"))
    assert tuples(
        score_quality(docs_df, fit_knn(docs_df, create_df(LABELS_SCHEMA))), "score"
    ) == [(0.5,)]


def test_predicts_held_out_labels(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    labels_df = RawTables(spark, sample_dir)["labels"]
    predicted, quality = np.array(
        tuples(scores_df.join(labels_df, "doc_id"), "predicted", "quality")
    ).T
    assert (
        predicted[quality == 1].mean() >= 0.98
        and predicted[quality == 0].mean() <= 0.15
    )
