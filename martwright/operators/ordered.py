"""Lags, running totals, ranks and exact percentiles for keys too large for one task.

A window sorts all of a key's rows in one task. Here those rows are split into slices, defined by
a non-null expression that is non-decreasing in the sort order, such as the hour of a timestamp.
Slices are sorted in parallel, and only one or two rows per slice enter a window over the key.

Totals, ranks and percentiles read their input more than once, so materialize expensive inputs.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName
from martwright.functions.numbers import magnitude_bucket, zero_if_null
from martwright.operators.joins import lookup
from martwright.session import materialize

BANDS_PER_WIDE_BAND = 100


def cumulative_window(
    keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> WindowSpec:
    """Return a window from a key's first row through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


class SlicedWindows(NamedTuple):
    """Rows split into slices, and two ordered windows that together span each key.

    ``within`` covers one slice. ``across`` covers the first and last rows of all the key's slices,
    giving those boundary rows access to adjacent slices; its results are meaningless elsewhere.
    """

    rows: DataFrame
    within: WindowSpec
    across: WindowSpec


def build_sliced_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_by: Column,
) -> SlicedWindows:
    """Prepare rows for windows over slices; this adds the columns ``_slice`` and ``_inner``."""
    within_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
    interior_slice = F.when(
        F.lag("_slice").over(within_slice).isNotNull(),
        F.lead("_slice").over(within_slice),
    )
    sliced = rows.withColumn("_slice", slice_by).withColumn("_inner", interior_slice)
    return SlicedWindows(
        sliced, within_slice, Window.partitionBy(*keys, "_inner").orderBy(*order)
    )


def with_lag(
    rows: DataFrame,
    output_col: str,
    value_col: str,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_by: Column,
) -> DataFrame:
    """Add ``value_col`` from the key's previous row, or null for its first row."""
    sliced, within_slice, across_slices = build_sliced_windows(
        rows, keys, order, slice_by
    )
    slice_cols = {
        "_opens": F.row_number().over(within_slice) == 1,
        "_before": F.lag(value_col).over(within_slice),
    }
    lag_value = F.when(F.col("_opens"), F.lag(value_col).over(across_slices)).otherwise(
        F.col("_before")
    )
    return sliced.withColumns(slice_cols).select(
        *rows.columns, lag_value.alias(output_col)
    )


def with_lead_values(
    rows: DataFrame,
    output_col: str,
    value_col: ColumnOrName,
    num_rows: int,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_by: Column,
) -> DataFrame:
    """Add an array of the non-null ``value_col`` from up to ``num_rows`` following rows per key.

    Only the first and last ``num_rows`` rows of each slice share a window with other slices.
    """
    within_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
    across_slices = Window.partitionBy(*keys, "_inner").orderBy(*order)
    collected = F.collect_list(value_col)
    is_full = F.size("_ahead") == num_rows
    interior_slice = F.when(
        is_full & (F.row_number().over(within_slice) > num_rows), F.col("_slice")
    )
    lead_values = F.when(is_full, F.col("_ahead")).otherwise(
        collected.over(across_slices.rowsBetween(1, num_rows))
    )
    return (
        rows.withColumn("_slice", slice_by)
        .withColumn("_ahead", collected.over(within_slice.rowsBetween(1, num_rows)))
        .withColumn("_inner", interior_slice)
        .select(*rows.columns, lead_values.alias(output_col))
    )


def with_running_total(
    rows: DataFrame,
    output_col: str,
    value_col: ColumnOrName,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_by: Column,
) -> DataFrame:
    """Add the sum of ``value_col`` over the key's rows up to and including the current row."""
    sliced = rows.withColumn("_slice", slice_by)
    # A struct key makes the join null-safe and lets the join and the window share one shuffle.
    join_key = F.struct(*keys)
    slice_offset = F.sum("_sum").over(cumulative_window(keys, ["_slice"])) - F.col(
        "_sum"
    )
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum(zero_if_null(value_col)).alias("_sum"))
        .select("_slice", join_key.alias("_key"), slice_offset.alias("_carried"))
    )
    total = F.col("_carried") + F.sum(zero_if_null(value_col)).over(
        cumulative_window(["_slice", "_key"], order)
    )
    joined = sliced.withColumn("_key", join_key).join(offsets, ["_slice", "_key"])
    return joined.select(*rows.columns, total.alias(output_col))


def with_row_number(
    rows: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slice_by: Column,
) -> DataFrame:
    """Add a 1-based row number within each key."""
    return with_running_total(rows, output_col, F.lit(1), keys, order, slice_by)


def with_rank(
    rows: DataFrame, output_col: str, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add a descending rank: 1 plus the number of the key's rows with a greater non-null value."""
    cumulative_counts = with_running_total(
        rows.groupBy(*keys, value_col).count(),
        "_reached",
        "count",
        keys,
        [F.desc(value_col)],
        -magnitude_bucket(value_col),
    )
    ranks = cumulative_counts.select(
        *keys, value_col, (F.col("_reached") - F.col("count") + 1).alias(output_col)
    )
    return lookup(rows, ranks, [*keys, value_col], null_safe=True)


def _slice_by_range(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Use Spark's range partitions as slices, checkpointed because their bounds are sampled."""
    return materialize(
        rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )


def with_global_row_number(
    rows: DataFrame, output_col: str, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based row number across all rows. ``order`` must be unique."""
    sliced = _slice_by_range(rows.withColumn("_all", F.lit(0)), order)
    return with_row_number(sliced, output_col, ["_all"], order, F.col("_range")).drop(
        "_all", "_range"
    )


def with_ntile(
    rows: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    num_tiles: int,
) -> DataFrame:
    """Split each key's rows, in a unique ``order``, into tiles whose sizes differ by at most 1."""
    sliced = _slice_by_range(rows, [*keys, *order])
    numbered = with_row_number(sliced, "_number", keys, order, F.col("_range"))
    tile = (
        F.floor(
            (F.col("_number") - 1) * num_tiles / F.greatest("count", F.lit(num_tiles))
        )
        + 1
    )
    return lookup(numbered, sliced.groupBy(*keys).count(), keys, null_safe=True).select(
        *rows.columns, tile.cast("int").alias(output_col)
    )


def compute_exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    few_keys: bool = False,
) -> DataFrame:
    """Compute ``value_count`` and interpolated percentiles (e.g. ``p50``) of ``value_col`` per key.

    Spark's ``percentile`` holds a whole group in one task's memory. Here a histogram finds the
    narrow bands that contain the target positions, and only those bands are sorted.

    With ``few_keys`` the target bands, at most two per key and percentile, are broadcast, so the
    rows of all other bands are dropped before any shuffle. That makes it cheap to look for wide
    bands first, and to count narrow ones only within those.
    """
    banded = (
        rows.filter(F.col(value_col).isNotNull())
        .select(*keys, F.col(value_col).cast("double").alias("_value"))
        .withColumn("_band", magnitude_bucket("_value"))
        .withColumn("_wide_band", F.floor(F.col("_band") / BANDS_PER_WIDE_BAND))
    )
    levels = ["_wide_band", "_band", "_value"] if few_keys else ["_band", "_value"]
    positions = {
        percent: (F.col("_size") - 1) * percent / 100 for percent in percentiles
    }
    bounding_positions = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]

    def contains_position(position: Column) -> Column:
        return (position >= F.col("_before")) & (
            position < F.col("_before") + F.col("count")
        )

    def count_preceding(partition_cols: Sequence[str], order: str) -> Column:
        return F.sum("count").over(cumulative_window(partition_cols, [order])) - F.col(
            "count"
        )

    def interpolate(position: Column) -> Column:
        low = F.max(F.when(contains_position(F.floor(position)), F.col("_value")))
        high = F.max(F.when(contains_position(F.ceil(position)), F.col("_value")))
        return low + (high - low) * F.max(position % 1)

    histogram = (
        banded.groupBy(*keys, levels[0])
        .count()
        .withColumn("_before", count_preceding(keys, levels[0]))
        .withColumn("_size", F.sum("count").over(Window.partitionBy(*keys)))
    )
    for coarse_col, fine_col in pairwise(levels):
        target_bands = histogram.filter(
            F.exists(F.array(*bounding_positions), contains_position)
        ).drop("count")
        if few_keys:
            target_bands = F.broadcast(target_bands)
        histogram = (
            lookup(banded, target_bands, [*keys, coarse_col], "inner", null_safe=True)
            .groupBy(*keys, coarse_col, "_before", "_size", fine_col)
            .count()
            .withColumn(
                "_before",
                F.col("_before") + count_preceding([*keys, coarse_col], fine_col),
            )
        )
    return histogram.groupBy(*keys).agg(
        F.max("_size").alias("value_count"),
        *[
            interpolate(position).alias(f"p{percent}")
            for percent, position in positions.items()
        ],
    )
