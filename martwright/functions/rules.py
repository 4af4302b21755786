"""Classification using caller-supplied ordered rules, buckets and code mappings."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column

Rule = tuple[Column, Any]


def first_match(rules: Iterable[Rule], default: Any = None) -> Column:
    """Return the label of the first matching (condition, label) rule; null counts as no match."""
    expr = None
    for condition, label in rules:
        expr = F.when(condition, label) if expr is None else expr.when(condition, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def matching_labels(rules: Iterable[Rule]) -> Column:
    """Return an array of the labels of all matching rules, in rule order."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for condition, label in rules])
    )


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree to support thousands of them."""
    operands = list(conditions) or [F.lit(False)]
    mid = len(operands) // 2
    return any_of(operands[:mid]) | any_of(operands[mid:]) if mid else operands[0]


def bucketize_exclusive(
    value: ColumnOrName, buckets: Mapping[int, Any], overflow: Any
) -> Column:
    """Return the label of the first bound > ``value``, else ``overflow``; null for null input."""
    number = as_column(value)
    rules = [(number < upper_bound, label) for upper_bound, label in buckets.items()]
    return first_match([*rules, (number.isNotNull(), overflow)])


def bucketize_inclusive(
    value: ColumnOrName, buckets: Mapping[int, Any], overflow: Any
) -> Column:
    """Return the label of the first bound >= ``value``, else ``overflow``; null for null input."""
    number = as_column(value)
    rules = [(number <= upper_bound, label) for upper_bound, label in buckets.items()]
    return first_match([*rules, (number.isNotNull(), overflow)])


def decode(
    code: ColumnOrName, labels: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map codes to labels using a small lookup table."""
    value = as_column(code)
    return first_match(
        [(value == key, label) for key, label in labels.items()], default
    )
