"""Tests comparing reusable operators with brute-force implementations on random, skewed input."""

import json
import random
from collections import deque
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.operators import joins, ordered
from martwright.operators.compare import compare_tables
from martwright.operators.curves import fit_polynomials, evaluate_polynomial
from martwright.operators.dedupe import (
    merge_at_cutover,
    drop_rows_with_duplicate_keys,
    latest_per_key,
)
from martwright.operators.flatten import flatten_json, extract_integer_leaves
from martwright.operators.hierarchy import compute_transitive_closure, trace_to_root
from martwright.operators.periods import (
    fill_missing_months,
    build_presence_periods,
    build_value_periods,
)
from tests.tables import create_df, tuples


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def readings(dice):
    values = [0.0, 1.0, 1.0001, -3.5, 1e12, *[dice.uniform(-50, 50) for _ in range(60)]]
    rows = [
        (dice.choice(["hot", "hot", "a", None]), n, dice.choice(values))
        for n in range(500)
    ]
    return create_df("key string, place int, value double", *rows, ("single", 0, 2.0))


@pytest.mark.parametrize("depth", [1, 4, 5, 16, 17, 70])
def test_trace_to_root_handles_any_depth_and_excludes_cycles_and_orphans(depth):
    chain = [(node, node - 1 or None) for node in range(1, depth + 1)]
    invalid_edges = [
        (101, 102),
        (102, 101),
        (103, 102),
        (104, 104),
        (105, 999),
        (106, 105),
    ]
    nodes_df = create_df("id int, parent int", *chain, *invalid_edges)
    paths_df = trace_to_root(nodes_df, "id", "parent", F.col("id"))
    expected = [(node, 1, node, list(range(1, node + 1))) for node, _ in chain]
    assert tuples(paths_df) == expected


def test_reparenting_splits_descendant_validity_periods():
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    nodes_df = create_df(
        "id int, parent int, valid_from date, valid_to date",
        (1, None, days[0], None),
        (2, None, days[0], days[2]),
        (3, 1, days[0], days[1]),
        (3, 2, days[1], None),
        (4, 3, days[0], None),
    )
    paths_df = trace_to_root(nodes_df, "id", "parent", F.col("id"), dated=True).filter(
        "id = 4"
    )
    assert tuples(paths_df, "path", "valid_from", "valid_to") == [
        ([1, 3, 4], days[0], days[1]),
        ([2, 3, 4], days[1], days[2]),
    ]


def test_transitive_closure_returns_shortest_distances(dice):
    edges = [(n, n + 1) for n in range(20)]
    edges += [tuple(dice.choices(range(40), k=2)) for _ in range(25)]
    expected = []
    for source in range(40):
        distances, queue = {source: 0}, deque([source])
        while queue:
            node = queue.popleft()
            for target in {dst for src, dst in edges if src == node} - set(distances):
                distances[target] = distances[node] + 1
                queue.append(target)
        expected += [
            (source, target, hops) for target, hops in distances.items() if hops
        ]
    assert tuples(
        compute_transitive_closure(create_df("a int, b int", *edges))
    ) == sorted(expected)


def test_bucketed_row_number_and_lag_match_window_functions(readings):
    window = Window.partitionBy("key").orderBy("place")
    bucket = F.floor(F.col("place") / 37)
    numbered_df = ordered.with_row_number(readings, "n", ["key"], ["place"], bucket)
    assert tuples(numbered_df) == tuples(
        readings.withColumn("n", F.row_number().over(window))
    )
    nullable_df = readings.withColumn(
        "value", F.when(F.col("value") > 0, F.col("value"))
    )
    lagged_df = ordered.with_lag(nullable_df, "p", "value", ["key"], ["place"], bucket)
    assert tuples(lagged_df) == tuples(
        nullable_df.withColumn("p", F.lag("value").over(window))
    )


def test_rank_matches_window_function(readings):
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    ranked_df = ordered.with_rank(readings, "rank", ["key"], "value")
    assert tuples(ranked_df) == tuples(readings.withColumn("rank", rank))


def test_ntiles_are_ordered_and_evenly_sized(readings):
    ntile_df = ordered.with_ntile(
        readings, "tile", ["key"], [F.desc("value"), "place"], 10
    )
    assert tuples(ntile_df.filter("key = 'single'"), "tile") == [(1,)]
    hot_key_df = ntile_df.filter("key = 'hot'").orderBy(F.desc("value"), "place")
    tiles = [row.tile for row in hot_key_df.collect()]
    sizes = np.bincount(tiles)[1:]
    assert tiles == sorted(tiles) and len(sizes) == 10 and np.ptp(sizes) <= 1


@pytest.mark.parametrize("few_keys", [False, True])
def test_percentiles_are_exact(readings, few_keys):
    percents = [0, 10, 50, 75, 100]
    rows = readings.collect()
    actual = ordered.compute_exact_percentiles(
        readings, ["key"], "value", percents, few_keys
    ).collect()
    assert len(actual) == 4
    for key, count, *percentiles in actual:
        sample = [row.value for row in rows if row.key == key]
        assert count == len(sample)
        assert percentiles == pytest.approx(np.percentile(sample, percents), rel=1e-12)


def test_lookup_matches_keys_of_different_integer_types():
    facts_df = create_df("k int", (1,), (2,), (None,))
    lookup_df = create_df(
        "k bigint, v string", (1, "one"), (None, "none"), (2**40, "huge")
    )
    assert tuples(joins.lookup(facts_df, lookup_df, "k")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert (None, "none") in tuples(
        joins.lookup(facts_df, lookup_df, "k", null_safe=True)
    )


def test_skewed_fan_out_join_matches_inner_join(readings):
    left_df = readings.select("key", "place")
    right_df = readings.select("key", "value").limit(30)
    joined_df = joins.skewed_fan_out_join(left_df, right_df, "key", block_rows=16)
    assert tuples(joined_df) == tuples(left_df.join(right_df, "key"))


@pytest.mark.parametrize("count", [1, 3])
def test_lead_values_span_buckets_of_any_size(dice, count):
    sizes = {None: 30, 1: 170, 2: 1}
    positions_by_key = {
        key: sorted(dice.sample(range(200), size)) for key, size in sizes.items()
    }
    df = create_df(
        "key int, at int",
        *[
            (key, pos)
            for key, positions in positions_by_key.items()
            for pos in positions
        ],
    )
    bucket = F.floor(F.col("at") / 10)
    assert tuples(
        ordered.with_lead_values(df, "next", "at", count, ["key"], ["at"], bucket)
    ) == [
        (key, pos, positions[i + 1 : i + 1 + count])
        for key, positions in positions_by_key.items()
        for i, pos in enumerate(positions)
    ]


def test_as_of_lookup_returns_latest_observation_at_or_before_event(dice):
    timestamps = [
        datetime(2023, 1, 1) + timedelta(days=11 * step) for step in range(30)
    ]
    observations = [
        (key, ts, dice.choice(["a", "b", None]))
        for key in (1, 2)
        for ts in timestamps[3:20:key]
    ]
    events = [
        (key, ts - timedelta(seconds=s))
        for key in (1, 2, 3)
        for ts in timestamps
        for s in (0, 1)
    ]
    expected = [
        (
            key,
            ts,
            [
                None,
                *[
                    plan
                    for k, observed_at, plan in observations
                    if k == key and observed_at <= ts
                ],
            ][-1],
        )
        for key, ts in sorted(events)
    ]
    observations_df = create_df(
        "key int, seen timestamp_ntz, plan string", *observations
    )
    events_df = create_df("key int, at timestamp_ntz", *events)
    assert (
        tuples(joins.as_of_lookup(events_df, observations_df, "key", "at", "seen"))
        == expected
    )


def test_range_lookup_prefers_innermost_range():
    ranges = [(0, 99), (10, 19), (12, 12), (150, 300)]
    expected = [
        (
            point,
            max((low for low, high in ranges if low <= point <= high), default=None),
        )
        for point in range(-1, 310)
    ]
    points_df = create_df("point bigint", *[(point,) for point, _ in expected])
    ranges_df = create_df("low bigint, high bigint", *ranges)
    result_df = joins.range_lookup(
        points_df, ranges_df, "point", "low", "high", cell_bits=4
    )
    assert tuples(result_df, "point", "low") == expected


def test_deduplication_orders_nulls_last():
    df = create_df("key int, at int", (1, None), (1, 5), (2, None))
    assert tuples(latest_per_key(df, ["key"], ["at"])) == [(1, 5), (2, None)]
    assert tuples(drop_rows_with_duplicate_keys(df, ["key"])) == [(2, None)]


def test_dropping_duplicate_keys_gives_same_result_with_gather_by(dice):
    keys = [*[None, 0] * 50, *range(900)]
    groups = [*[None, 0] * 20, *range(90)]
    rows = [(dice.choice(keys), dice.choice(groups), n % 3 > 0) for n in range(1000)]
    full_df = create_df("key int, group int, wanted boolean", *rows)
    subset_df = full_df.filter("wanted")
    result_df = drop_rows_with_duplicate_keys(
        subset_df, ["key"], full_df, gather_by="group"
    )
    assert tuples(result_df, *subset_df.columns) == tuples(
        drop_rows_with_duplicate_keys(subset_df, ["key"], full_df)
    )


def test_cutover_merge_prefers_system_of_record_over_newer_row():
    before, after, later = (datetime(2022, month, 1) for month in (5, 7, 8))
    old_df = create_df(
        "id int, at timestamp_ntz", (1, before), (1, later), (2, after), (2, later)
    )
    new_df = create_df("id int, at timestamp_ntz", (3, before), (3, after))
    assert tuples(merge_at_cutover(old_df, new_df, ["id"], "at", date(2022, 7, 1))) == [
        (1, before, "old", True),
        (2, later, "old", False),
        (3, after, "new", True),
    ]


def test_snapshot_gap_closes_presence_period_but_not_value_period():
    days = [date(2024, 1, day) for day in range(1, 7)]
    plans = {0: "a", 1: "a", 3: "a", 4: None, 5: None}
    snapshots_df = create_df(
        "id int, day date, plan string", *[(1, days[n], p) for n, p in plans.items()]
    )
    period_cols = ["valid_from", "valid_to"]
    value_periods_df = build_value_periods(snapshots_df, ["id"], "day", ["plan"])
    assert tuples(value_periods_df, *period_cols) == [
        (days[0], days[4]),
        (days[4], None),
    ]
    presence_periods_df = build_presence_periods(
        snapshots_df, ["id"], "day", ["plan"], days
    )
    assert tuples(presence_periods_df, *period_cols) == [
        (days[0], days[2]),
        (days[3], days[4]),
        (days[4], None),
    ]


def test_missing_months_are_filled_with_nulls():
    df = create_df(
        "id int, month date, n int", (1, date(2023, 11, 1), 5), (1, date(2024, 1, 1), 6)
    )
    filled_df = fill_missing_months(
        df, ["id"], "month", through=F.add_months("month", 1)
    )
    assert [n for _, _, n in tuples(filled_df)] == [5, None, 6, None]


def test_flatten_json_handles_any_depth_and_shape():
    nested_doc = json.loads('{"k":' * 300 + "1" + "}" * 300)
    # Also cover a top-level array, an unpaired surrogate and deliberately invalid inputs.
    payloads = [
        json.dumps(nested_doc),
        '[{"": null}]',
        '{"s": "\\ud800"}',
        '{"n": NaN}',
        "{",
        None,
        "7",
    ]
    documents_df = create_df("id int, text string", *enumerate(payloads))
    nodes_df = flatten_json(documents_df.withColumnRenamed("text", "json"), "json")
    assert tuples(nodes_df.groupBy("id").count()) == [(0, 300), (1, 2), (2, 1)]
    array_nodes = tuples(nodes_df.filter("id = 1"), "path", "value_type")
    assert array_nodes == [("[0]", "object"), ("[0].", "null")]
    assert tuples(extract_integer_leaves(documents_df, "text")) == [
        (0, ".".join("k" * 300), "k", "k", 1)
    ]


def test_deeply_nested_json_is_parsed_without_stack_overflow():
    nested_json = '{"k":' * 20_000 + "1" + "}" * 20_000
    # The second document is deliberately truncated.
    documents_df = create_df(
        "id int, text string", (1, nested_json), (2, nested_json[:-1])
    )
    assert tuples(extract_integer_leaves(documents_df, "text")) == [
        (1, ".".join("k" * 20_000), "k", "k", 1)
    ]


def test_polynomial_fit_matches_numpy(dice):
    points = [("k", dice.uniform(-1, 1), dice.gauss(0, 1)) for _ in range(50)]
    df = create_df("key string, x double, y double", *points, ("k", 0.0, None))
    fitted_df = fit_polynomials(df, ["key"], "x", "y", 3)
    expected = np.polyval(np.polyfit(*np.array([p[1:] for p in points]).T, 3), 0.3)
    actual = fitted_df.select(
        "point_count", evaluate_polynomial("coefficients", F.lit(0.3))
    ).first()
    assert actual == (50, pytest.approx(expected))


def test_tables_are_compared_as_multisets():
    left_df = create_df("x string", ("a",), ("a",), (None,))
    assert compare_tables(left_df, create_df("x string", ("a",), ("",), (None,))) == (
        3,
        3,
        2,
    )
