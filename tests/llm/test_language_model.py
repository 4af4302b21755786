"""Test the HMM against brute-force state path enumeration, and scores against unigram counts."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest

from martwright.llm import queries
from martwright.llm.hmm import HiddenMarkovModel
from martwright.llm.language_model import (
    END,
    FIRST_WORD,
    RARE,
    score_texts,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    ascii_lowercase,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.tables import tuples

SEQUENCES = [[0, 2], [1], [3, 3, 0, 1], [2, 1]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array(list(map(len, SEQUENCES)))


@pytest.fixture
def hmm():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )


def paths(model, symbols):
    """Yield each hidden state path and its joint probability with the observed symbols."""
    for path in product(range(len(model.start)), repeat=len(symbols)):
        transition_prob = math.prod(
            model.transition[transition] for transition in zip(path, path[1:])
        )
        yield path, model.start[path[0]] * transition_prob * model.emission[
            symbols, path
        ].prod()


def likelihood(model, symbols):
    return sum(probability for _, probability in paths(model, symbols))


def tokenize(text):
    return [*split_words(ascii_lowercase(text)), ""]


def test_forward_algorithm_matches_brute_force(hmm):
    expected = [math.log10(likelihood(hmm, sequence)) for sequence in SEQUENCES]
    assert hmm.log10_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(expected)


def test_expected_counts_match_brute_force(hmm):
    start_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((4, 3))
    for sequence in SEQUENCES:
        total = likelihood(hmm, sequence)
        for path, probability in paths(hmm, sequence):
            start_counts[path[0]] += probability / total
            for transition in zip(path, path[1:]):
                transition_counts[transition] += probability / total
            for emission in zip(sequence, path):
                emission_counts[emission] += probability / total
    expected = np.concatenate(
        [start_counts, transition_counts.ravel(), emission_counts.ravel()]
    )
    assert hmm.expected_counts(SYMBOLS, LENGTHS) == pytest.approx(expected)


def test_em_iterations_never_decrease_likelihood(hmm):
    log_likelihoods = []
    for _ in range(5):
        log_likelihoods.append(hmm.log10_likelihoods(SYMBOLS, LENGTHS).sum())
        hmm = hmm.reestimated(
            100 * hmm.expected_counts(SYMBOLS, LENGTHS), np.full(4, 1e-6)
        )
    assert log_likelihoods == sorted(log_likelihoods)


def test_scores_match_unigram_counts_when_most_words_are_rare():
    train_df = with_extra_columns(make_documents_df(*EDGE_CASE_ROWS), "token", "count")
    model = train_language_model(
        train_df, 2, iterations=2, frequent_words=9, piece_tokens=100
    )
    counts = Counter(token for _, text in EDGE_CASE_ROWS for token in tokenize(text))
    assert (model.n_tokens, model.n_types) == (counts.total(), len(counts))

    short_text = f"THE unseen {generate_text(4, 1)}"
    rows = [*EDGE_CASE_ROWS, (20, short_text)]
    scored_rows = tuples(
        score_texts(with_extra_columns(make_documents_df(*rows), "row", "score"), model)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def compute_unigram_baseline(doc_id, text):
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            np.count_nonzero(token_counts),
            round(score, 4),
        )

    actual = [(*row[:3], round(row[3], 4)) for row in scored_rows]
    assert Counter(actual) == Counter(compute_unigram_baseline(*row) for row in rows)
    assert all(-math.inf < row[4] < 0 for row in scored_rows)

    frequent_words = model.vocabulary.words.to_pylist()
    rare_counts = [
        count + 0.5
        for token, count in counts.items()
        if token and token not in frequent_words
    ]
    within_class_prob = (
        0.5 * (counts[generate_text(4, 1)] + 0.5) / (sum(rare_counts) + 0.5) ** 2
    )
    symbols = [FIRST_WORD + frequent_words.index("the"), RARE, RARE, END]
    expected = math.log10(likelihood(model.states, symbols) * within_class_prob)
    assert scored_rows[-1][4] == pytest.approx(expected)


def test_model_is_independent_of_partitioning():
    docs_df = make_documents_df(*[(n, generate_text(n, 30)) for n in range(20)])
    single_partition_hmm, multi_partition_hmm = (
        train_language_model(docs_df.repartition(n), iterations=2).states
        for n in (1, 5)
    )
    assert multi_partition_hmm.emission == pytest.approx(single_partition_hmm.emission)


def test_empty_tables():
    model = train_language_model(make_documents_df(), iterations=1)
    assert score_texts(make_documents_df(), model).count() == 0
    ((*baseline, score),) = tuples(
        score_texts(make_documents_df((1, "new words")), model)
    )
    assert baseline == pytest.approx([1, 3, 0, 0]) and -math.inf < score < 0


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, sample_dir):
    scores_df = queries.language_model_scores(spark, sample_dir)
    totals_df = scores_df.groupBy("held_out", "train_tokens").sum(
        "n_tokens", "base_score", "score"
    )
    (_, train_tokens, train_split_tokens, *_), (*_, base_score, score) = tuples(
        totals_df
    )
    assert train_tokens == train_split_tokens and score > 0.95 * base_score
