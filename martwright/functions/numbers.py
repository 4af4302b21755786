"""Division, rounding and money helpers, with the null and zero handling that reports rely on."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column

MONEY = "decimal(38,2)"
EXACT_INTEGER = "decimal(38,0)"


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def to_money(value: ColumnOrName) -> Column:
    """Cast a value to the decimal type used for all reported amounts."""
    return as_column(value).cast(MONEY)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return zero_if_null(F.sum(F.when(condition, as_column(value))))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null on division by zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning 0 on division by zero and null if either operand is null."""
    is_zero_division = (as_column(denominator) == 0) & as_column(numerator).isNotNull()
    return F.when(is_zero_division, 0.0).otherwise(safe_divide(numerator, denominator))


def divide_and_round(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers, rounding half away from zero; return null on division by zero.

    Rounding uses the remainder. Dividing first would round twice or lose precision in a double.
    """
    dividend = as_column(numerator).cast(EXACT_INTEGER)
    divisor = as_column(denominator).cast(EXACT_INTEGER)
    shifted = dividend * 2 + F.when(dividend < 0, -1).otherwise(1) * F.abs(divisor)
    return F.try_divide(shifted - F.try_mod(shifted, divisor * 2), divisor * 2).cast(
        EXACT_INTEGER
    )


def divide_money(amount: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide an amount by an integer, rounding exactly to cents; null on division by zero."""
    return to_money(divide_and_round(as_column(amount) * 100, divisor) / 100)


def round_to_bigint(value: ColumnOrName) -> Column:
    """Cast a number or numeric string to bigint, rounded rather than truncated; null if invalid."""
    return as_column(value).try_cast(EXACT_INTEGER).try_cast("bigint")


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def strict_greatest(*values: ColumnOrName) -> Column:
    """Return the greatest value, or null if any value is null (``greatest`` skips nulls)."""
    return F.when(reduce(and_, map(F.isnotnull, values)), F.greatest(*values))


def magnitude_bucket(value: ColumnOrName) -> Column:
    """Assign a value to an order-preserving logarithmic bucket about 0.1% wide.

    Sorting by bucket and then within each bucket gives a distributed sort without sampling.
    """
    number = as_column(value).cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number) * 1e9) * 1000)
