"""Least-squares polynomial fitting per key."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import zero_if_null


def fit_polynomials(
    points: DataFrame, keys: Sequence[str], x: str, y: str, degree: int
) -> DataFrame:
    """Fit a polynomial per key; return ``point_count`` and ``coefficients``, constant term first.

    The normal equations only need sums of powers. Spark aggregates those over any number of
    points, and a pandas UDF solves one small system per key. Points with a null coordinate are
    ignored. Keys with too few distinct ``x`` values to determine a fit get null coefficients.
    """

    @F.pandas_udf("array<double>")
    def solve_normal_equations(power_sums: pd.Series, moments: pd.Series) -> pd.Series:
        exponents = np.add.outer(range(degree + 1), range(degree + 1))
        systems = zip(power_sums, moments)
        return pd.Series(
            [np.linalg.lstsq(sums[exponents], rhs)[0] for sums, rhs in systems]
        )

    valid_x = F.when(F.isnotnull(y), F.col(x))
    power_sums = F.array(
        *[zero_if_null(F.sum(valid_x**n)) for n in range(2 * degree + 1)]
    )
    moments = F.array(
        *[zero_if_null(F.sum(valid_x**n * F.col(y))) for n in range(degree + 1)]
    )
    coefficients = F.when(
        F.count_distinct(valid_x) > degree, solve_normal_equations(power_sums, moments)
    )
    return points.groupBy(*keys).agg(
        F.count(valid_x).alias("point_count"), coefficients.alias("coefficients")
    )


def evaluate_polynomial(coefficients: str, x: Column) -> Column:
    """Evaluate a fitted polynomial at ``x`` using Horner's method."""
    return F.aggregate(
        F.reverse(coefficients), F.lit(0.0), lambda acc, coef: acc * x + coef
    )
