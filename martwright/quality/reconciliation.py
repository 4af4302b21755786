"""Reconciliation of warehouse tables against source row counts and golden records."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_of
from martwright.functions.rules import matching_labels, is_true
from martwright.functions.text import join_array
from martwright.operators.dedupe import deduplicate_by_key
from martwright.session import materialize, materialize_with_checks

log = logging.getLogger(__name__)


class GoldenComparisonResult(NamedTuple):
    """The pass/fail status of a golden record comparison and any unmatched records."""

    passed: bool
    unmatched: DataFrame


def reconcile_counts(
    source: DataFrame, warehouse: DataFrame, lookback_days: int = 8
) -> DataFrame:
    """Compare source and warehouse row counts by ``created_at`` date and recent ``updated_at`` date.

    A missed update shows as a missing row on its update date; the creation date narrows down the ids.
    """
    date_columns = [
        date_of(f"{event}_at").alias(f"{event}_date")
        for event in ("created", "updated")
    ]
    counts = materialize(
        source.select(*date_columns, F.lit(True).alias("in_source"))
        .union(warehouse.select(*date_columns, F.lit(False)))
        .groupBy("created_date", "updated_date")
        .agg(
            F.count_if("in_source").alias("source_count"),
            F.count_if(~F.col("in_source")).alias("warehouse_count"),
        )
    )
    latest_source_date = (
        counts.filter(F.col("source_count") > 0).agg(F.max("updated_date")).scalar()
    )
    deviation = F.col("source_count") - F.col("warehouse_count")
    recent_counts = counts.filter(
        F.col("updated_date") >= F.date_sub(latest_source_date, lookback_days)
    )
    return recent_counts.withColumns(
        {"deviation": deviation, "is_match": deviation == 0}
    )


def compare_with_golden(
    golden: DataFrame, model: DataFrame, key: Sequence[str]
) -> GoldenComparisonResult:
    """Check that each golden record is in the model, comparing all golden columns as strings.

    Nulls never match, so golden records must be fully populated. Unmatched records are reported by
    ``key``, with the columns that differ in the closest model row for that key.
    """
    string_struct = F.struct(
        *[F.col(name).cast("string").alias(name) for name in golden.columns]
    )
    expected = golden.select(*key, string_struct.alias("expected"))
    actual = model.select(*key, string_struct.alias("actual"))
    differing_columns = matching_labels(
        (~is_true(F.col("expected")[name] == F.col("actual")[name]), name)
        for name in golden.columns
    )
    comparisons = expected.join(actual, list(key), "left").withColumns(
        {
            "differing_columns": join_array(differing_columns),
            "differing_count": F.size(differing_columns),
        }
    )
    closest_matches = deduplicate_by_key(
        comparisons, [*key, "expected"], ["differing_count", "differing_columns"]
    )
    mismatches = closest_matches.filter(F.col("differing_count") > 0).drop(
        "expected", "actual"
    )
    unmatched, (has_mismatches,) = materialize_with_checks(mismatches, F.lit(True))
    if has_mismatches:
        log.error(
            "The golden record test failed: some records are missing or have changed."
        )
    return GoldenComparisonResult(not has_mismatches, unmatched)
