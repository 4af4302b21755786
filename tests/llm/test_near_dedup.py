"""Tests for near-duplicate detection against an all-pairs reference, and for its algorithms."""

import random
from itertools import combinations

import numpy as np
import pytest

from martwright.llm import queries
from martwright.llm.arrays import GOLDEN_GAMMA, mix64
from martwright.llm.components import EDGE_SCHEMA, connected_components
from martwright.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from martwright.llm.superminhash import FRACTION_BITS, EMPTY_SLOT, compute_signatures
from tests.agreement import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    ascii_lowercase,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.tables import create_df, settings, tuples


def shingles(text):
    words = split_words(ascii_lowercase(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_near_dedup(rows):
    sets = {doc_id: shingles(text) for doc_id, text in sorted(rows)}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [(n, len(sets[n]), min(groups[n]), n == min(groups[n])) for n in sets]


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def signature_without_early_stopping(elements, size):
    signature = [int(EMPTY_SLOT)] * size
    for element in elements:
        slots = list(range(size))
        draws = mix64(
            element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        for rank, draw in enumerate(draws):
            swap_index = rank + (draw % 2**32 * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            candidate = rank << FRACTION_BITS | draw >> (64 - FRACTION_BITS)
            signature[slots[rank]] = min(signature[slots[rank]], candidate)
    return signature


def test_early_stopping_does_not_change_signatures():
    sets = [random_hashes(count, count) for count in (0, 1, 3, 40, 500)]
    assert compute_signatures(sets, 32).tolist() == [
        signature_without_early_stopping(hashes, 32) for hashes in sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    pools = [random_hashes(seed, 40) for seed in range(600)]
    left, right = (
        compute_signatures([pool[i : i + 35] for pool in pools], 128) for i in (0, 5)
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.var() < 0.7 * 0.75 * 0.25 / 128


def test_threshold_is_inclusive_and_grouping_is_transitive():
    words = [f"w{n}" for n in range(60)]
    texts = [words[:39], words[5:44], words[10:49], words[16:55]]
    texts += [["A", "b"], ["a", "B"], ["É"], ["é"]]
    assert tuples(
        find_near_duplicate_groups(make_documents_df(*enumerate(map(" ".join, texts))))
    ) == [
        (0, 35, 0, True),
        (1, 35, 0, False),
        (2, 35, 0, False),
        (3, 35, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
    ]


@pytest.mark.parametrize("block_shingles", [250_000, 900])
def test_large_buckets_match_brute_force(block_shingles):
    original = generate_text(1, 120)
    passage = generate_text(2, 100)
    texts = [replace_random_words(original, n, 1 + n % 6) for n in range(90)]
    texts += [f"{passage} {generate_text(100 + n, 14 + n % 40)}" for n in range(90)]
    texts += [
        f"{passage} {generate_text(100 + n, 14 + n % 40)} again" for n in range(30, 40)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate([*texts, *texts[:20]]))
    config = NearDuplicateSettings(block_shingles=block_shingles)
    assert tuples(
        find_near_duplicate_groups(make_documents_df(*rows), config)
    ) == brute_force_near_dedup(rows)


def test_templated_documents_just_below_threshold_still_match_shorter_document():
    template = generate_text(1, 104)
    texts = [f"{template} {generate_text(100 + n, 20 + n % 12)}" for n in range(150)]
    rows = list(enumerate([*texts, f"{template} {generate_text(99, 12)}"]))
    groups_df = find_near_duplicate_groups(
        make_documents_df(*rows), NearDuplicateSettings(block_shingles=600)
    )
    assert tuples(groups_df) == brute_force_near_dedup(rows)


def test_long_chain_across_partitions_forms_one_component():
    ids = random.Random(0).sample(range(1, 10**6), 2000)
    edges_df = create_df(EDGE_SCHEMA, *zip(ids, ids[1:]), (-1, -2))
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components = dict(tuples(connected_components(edges_df)))
    assert components == dict.fromkeys(ids, min(ids)) | {-1: -2, -2: -2}


def test_edge_case_rows_get_expected_groups():
    docs_df = with_extra_columns(
        make_documents_df(*EDGE_CASE_ROWS, (9, generate_text(6, 60))),
        "kept",
        "dropped_id",
        "hub",
    )
    assert tuples(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id", "kept"
    ) == [
        *[(None, None, True)] * 2,
        *[(n, n, True) for n in (-7, 1, 2, 3, 4, 4, 5, 5, 8)],
        (9, 5, False),
    ]
    assert tuples(drop_near_duplicates(docs_df)) == tuples(docs_df)[:-1]


def test_empty_input_returns_no_groups():
    assert find_near_duplicate_groups(make_documents_df()).count() == 0


def test_sample_matches_sql(spark, sample_dir):
    assert assert_matches_sql(queries.near_duplicates, spark, sample_dir) > 0
