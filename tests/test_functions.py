"""Tests for column functions on edge cases where SQL dialects and naive implementations differ."""

import hashlib
import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions import dates, keys, numbers, payloads, rules, text
from tests import tables
from tests.tables import create_df

few_examples = settings(max_examples=8, deadline=None, database=None)


def values(expression, schema, *rows):
    return [row[0] for row in create_df(schema, *rows).select(expression).collect()]


def evaluate_on_strings(expression, *strings):
    return values(expression, "x string", *[(item,) for item in strings])


@pytest.mark.parametrize(
    "unit", ["second", "minute", "hour", "day", "week", "month", "year"]
)
def test_year_rollover_crosses_one_boundary_of_every_unit(unit):
    row = (datetime(2022, 12, 31, 23, 59, 59, 999_000), datetime(2023, 1, 1))
    boundary_count = dates.count_unit_boundaries(unit, "a", "b")
    assert values(boundary_count, "a timestamp_ntz, b timestamp_ntz", row) == [1]


def test_epoch_conversions_ignore_the_session_time_zone():
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    with tables.settings({"spark.sql.session.timeZone": "America/Los_Angeles"}):
        seconds = dates.to_epoch(dst_gap_time)
        assert values(dates.from_epoch("s"), "s bigint", (seconds,)) == [dst_gap_time]
        epoch_col = dates.epoch_seconds(dates.timestamp_literal(dst_gap_time))
        assert evaluate_on_strings(epoch_col, "") == [seconds]


def test_epoch_seconds_are_floored_before_1970():
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 500_000)
    assert values(dates.epoch_seconds("t"), "t timestamp_ntz", (timestamp,)) == [-1]


def test_fiscal_year_starts_on_february_first():
    fiscal = F.struct(
        dates.fiscal_year("d"), dates.fiscal_quarter("d"), dates.quarter_day("d")
    )
    days = [(date(2024, 1, 31),), (date(2024, 2, 1),), (date(2024, 5, 1),)]
    assert values(fiscal, "d date", *days) == [
        (2024, 4, 90),
        (2025, 1, 1),
        (2025, 2, -1),
    ]


def test_interval_expands_to_the_month_starts_it_contains():
    months = dates.month_starts_in_interval("a", "b", None, date(2024, 4, 1))
    intervals = [
        (date(2024, 1, 1), date(2024, 2, 1)),
        (date(2024, 1, 2), date(2024, 2, 2)),
        (date(2024, 3, 2), None),
        (None, None),
    ]
    actual = values(months, "a date, b date", *intervals)
    assert actual == [[date(2024, 1, 1)], [date(2024, 2, 1)], [date(2024, 4, 1)], None]


@few_examples
@given(
    st.lists(st.tuples(st.integers(-(2**62), 2**62), st.integers(-40, 40)), min_size=20)
)
def test_division_rounds_half_away_from_zero_without_precision_loss(pairs):
    def expected(numerator, denominator):
        exact = Fraction(numerator, denominator)
        return math.floor(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1)

    pairs = [*pairs, (5, 2), (-5, 2), (5, -2), (1, 0)]
    actual = values(numbers.divide_and_round("a", "b"), "a bigint, b bigint", *pairs)
    assert actual == [expected(a, b) if b else None for a, b in pairs]


def test_divide_money_rounds_to_cents():
    rows = [(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("100.00"), 3)]
    actual = values(numbers.divide_money("a", "n"), "a decimal(18,2), n int", *rows)
    assert actual == [Decimal("0.03"), Decimal("-0.03"), Decimal("33.33")]


def test_zero_divisors_and_nulls():
    rows = [(1, 0), (None, 0), (1, None), (1, 2)]
    assert values(numbers.safe_divide("a", "b"), "a int, b int", *rows) == [
        None,
        None,
        None,
        0.5,
    ]
    assert values(numbers.divide_or_zero("a", "b"), "a int, b int", *rows) == [
        0,
        None,
        None,
        0.5,
    ]
    assert values(numbers.strict_greatest("a", "b"), "a int, b int", *rows) == [
        1,
        None,
        None,
        2,
    ]


def test_round_to_bigint_does_not_truncate():
    actual = evaluate_on_strings(
        numbers.round_to_bigint("x"), "2.5", "-1.5", "1e3", "many", "9" * 30
    )
    assert actual == [3, -2, 1000, None, None]


@few_examples
@given(st.lists(st.floats(-1e15, 1e15), min_size=30))
def test_magnitude_buckets_are_monotonic(inputs):
    rows = [(number,) for number in sorted(inputs)]
    buckets = values(numbers.magnitude_bucket("x"), "x double", *rows)
    assert buckets == sorted(buckets)


def test_full_match_requires_entire_string_to_match():
    actual = evaluate_on_strings(text.full_match("x", "a|b"), "a", "ab", "a\n", None)
    assert actual == [True, False, False, None]


def test_slugify_normalizes_case_punctuation_and_repeated_spaces():
    assert evaluate_on_strings(text.slugify("x"), "Big  Order #1", " é🚀") == [
        "big-order--1",
        "---",
    ]


def test_ipv4_to_long_returns_null_for_malformed_addresses():
    actual = evaluate_on_strings(
        text.ipv4_to_long("x"), "1.0.0.255", "1.0.0.256", "1.0.0", " 1.0.0.1", "::1"
    )
    assert actual == [2**24 + 255, None, None, None, None]


def test_url_parameter_matches_exact_name():
    actual = evaluate_on_strings(
        text.url_parameter("x", "a"), "xa=1&a=b%20c&a=2", "a=", "b=1"
    )
    assert actual == ["b%20c", None, None]


def test_is_malformed_json_validates_entire_string():
    # Synthetic, deliberately malformed JSON strings.
    malformed = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        "{'a': 1}",
        " ",
    ]
    malformed += ['{"a":1},{"a":2}', "1,2", '{"a":1},0] junk', "1]", '"', "1,"]
    valid = ['{"a": 1}', '{"a": 1, "a": 2}', "[1, 2]", "null", "", None]
    actual = evaluate_on_strings(payloads.is_malformed_json("x"), *malformed, *valid)
    assert actual == [True] * len(malformed) + [False] * len(valid)


def test_counters_are_non_negative_json_integers():
    documents = [
        f'{{"n": {item}}}' for item in ("7", "0", "-1", '"7"', "7.0", "true", "null")
    ]
    actual = evaluate_on_strings(
        payloads.extract_counter(payloads.parse_payload("x"), "$.n"), *documents
    )
    assert actual == [7, 0, None, None, None, None, None]


def test_surrogate_key_treats_null_as_empty_but_content_hash_does_not():
    rows = [("a", None), ("a", "")]
    surrogate_keys = values(keys.surrogate_key("x", "y"), "x string, y string", *rows)
    assert surrogate_keys == [hashlib.md5(b"a-").hexdigest()] * 2
    assert (
        len(set(values(keys.content_hash("x", "y"), "x string, y string", *rows))) == 2
    )


def test_registers_crm_id_18_and_regexp_to_array_sql_functions(spark):
    keys.register_sql_functions(spark)
    row = spark.sql(
        """SELECT crm_id_18('Aaaaa0000ZABCDE'), crm_id_18('short'), crm_id_18(NULL),
            regexp_to_array('a1b22', '[0-9]+'), regexp_to_array(NULL, 'a')"""
    ).first()
    assert row == ("Aaaaa0000ZABCDEBQ5", "short", None, ["1", "22"], [])


def test_bucketize_respects_inclusive_and_exclusive_bounds():
    rows = [(250,), (251,), (None,)]
    buckets = {250: "small"}
    assert values(rules.bucketize_inclusive("x", buckets, "big"), "x int", *rows) == [
        "small",
        "big",
        None,
    ]
    assert values(rules.bucketize_exclusive("x", buckets, "big"), "x int", *rows) == [
        "big",
        "big",
        None,
    ]
