"""Exact comparison of two tables as multisets of rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import zero_if_null


class TableComparison(NamedTuple):
    """Row counts of two tables and of their symmetric difference, including duplicates."""

    left_rows: int
    right_rows: int
    differing_rows: int


def compare_tables(left: DataFrame, right: DataFrame) -> TableComparison:
    """Compare tables with the same columns in one shuffle; a two-way ``exceptAll`` needs two."""
    combined = left.withColumn("_is_left", F.lit(True)).unionByName(
        right.withColumn("_is_left", F.lit(False))
    )
    row_counts = combined.groupBy(*[F.col(f"`{name}`") for name in left.columns]).agg(
        F.count_if("_is_left").alias("_left"),
        F.count_if(~F.col("_is_left")).alias("_right"),
    )
    measures = [
        F.col("_left"),
        F.col("_right"),
        F.abs(F.col("_left") - F.col("_right")),
    ]
    return TableComparison(
        *row_counts.agg(*[zero_if_null(F.sum(measure)) for measure in measures]).first()
    )
