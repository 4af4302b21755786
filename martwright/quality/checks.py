"""Data tests. Each returns the failing rows, so a test passes when its result is empty."""

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.numbers import sum_if
from martwright.functions.rules import any_of
from martwright.operators.dedupe import find_duplicate_keys
from martwright.operators.joins import lookup
from martwright.session import materialize_with_checks


class DataTestFailure(Exception):
    """Raised when a table fails a blocking data test."""


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return rows.filter(F.col(column).isNull())


def check_unique(rows: DataFrame, *columns: str) -> DataFrame:
    """Return all rows with a duplicate non-null combination of ``columns``."""
    return lookup(rows, find_duplicate_keys(rows, columns), columns, "left_semi")


def check_accepted_values(
    rows: DataFrame, column: str, values: Collection[Any]
) -> DataFrame:
    """Return rows where ``column`` is non-null and not in ``values``."""
    return rows.filter(~F.col(column).isin(*values))


def check_referential_integrity(
    rows: DataFrame, column: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return rows whose non-null foreign key ``column`` has no match in ``parents``."""
    parent_ids = parents.select(F.col(parent_key).alias(column)).distinct()
    return lookup(
        rows.filter(F.col(column).isNotNull()), parent_ids, column, "left_anti"
    )


def check_condition(rows: DataFrame, condition: Column) -> DataFrame:
    """Return rows where ``condition`` is false; a null result passes."""
    return rows.filter(~condition)


def check_at_least_one(rows: DataFrame, column: str) -> DataFrame:
    """Return all rows if ``column`` is entirely null, otherwise no rows."""
    return rows.filter(rows.agg(F.count(column)).scalar() == 0)


def profile_key(rows: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and the number of rows with a null or duplicate key."""
    is_invalid = any_of(F.col(name).isNull() for name in key) | (F.col("_copies") > 1)
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("_copies"))
    return tuple(
        key_counts.agg(
            sum_if(F.lit(True), "_copies"), sum_if(is_invalid, "_copies")
        ).first()
    )


def require_columns(rows: DataFrame, columns: Collection[str], table: str) -> None:
    """Raise ``DataTestFailure`` if any of ``columns`` is missing."""
    if missing := sorted(set(columns) - set(rows.columns)):
        raise DataTestFailure(f"{table} lacks the columns {', '.join(missing)}.")


def require_key(rows: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise ``DataTestFailure`` unless the key is non-null and unique."""
    _, invalid_count = profile_key(rows, key)
    if invalid_count:
        raise DataTestFailure(
            f"{table} has {invalid_count} rows whose key {key} is null or repeated."
        )


def materialize_with_key_check(rows: DataFrame, key: str, table: str) -> DataFrame:
    """Materialize deduplicated rows, checking for null or duplicate keys in the same pass."""
    rows_with_counts = rows.withColumn(
        "_copies", F.count(key).over(Window.partitionBy(key))
    )
    materialized, (has_invalid_keys,) = materialize_with_checks(
        rows_with_counts, F.col("_copies") != 1
    )
    if has_invalid_keys:
        raise DataTestFailure(f"{table} has rows whose key {key} is null or repeated.")
    return materialized.drop("_copies")


def require_no_failures(failing_rows: DataFrame, message: str) -> None:
    """Raise ``DataTestFailure`` if a test has failing rows."""
    if count := failing_rows.count():
        raise DataTestFailure(f"{count} rows: {message}.")
