"""Current and historical ancestor paths of each namespace."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.text import join_array
from martwright.operators.dedupe import latest_per_key
from martwright.operators.hierarchy import trace_to_root
from martwright.operators.periods import build_presence_periods
from martwright.sources.raw import RawTables
from martwright.staging.application import (
    FREE_PLAN,
    list_snapshot_dates,
    get_daily_snapshots,
    newest_copy,
)


def with_deleted_parents(namespaces: DataFrame) -> DataFrame:
    """Add deleted parents as placeholder roots so that their descendants retain a lineage."""
    parent_ids = namespaces.select(F.col("parent_id").alias("id")).dropna()
    candidates = namespaces.withColumn("is_currently_valid", F.lit(True)).unionByName(
        parent_ids.withColumn("is_currently_valid", F.lit(False)),
        allowMissingColumns=True,
    )
    return latest_per_key(candidates, ["id"], ["is_currently_valid"])


def current_lineage(namespaces: DataFrame) -> DataFrame:
    """Return each namespace's ancestors, full path and top-level plan.

    Namespaces in a cycle, and their descendants, are excluded.
    """
    path_element = F.struct("id", "namespace_path", "plan_name", "is_currently_valid")
    return trace_to_root(
        with_deleted_parents(namespaces), "id", "parent_id", path_element
    ).select(
        F.col("id").alias("namespace_id"),
        F.col("root").alias("ultimate_parent_id"),
        join_array(F.col("path.id")).alias("upstream_lineage"),
        F.col("depth").alias("lineage_depth"),
        F.get("path.id", 1).alias("level_2_id"),
        join_array(F.col("path.namespace_path"), "/").alias("full_path"),
        F.coalesce(F.get("path.plan_name", 0), F.lit(FREE_PLAN)).alias(
            "ultimate_parent_plan"
        ),
        F.element_at("path.is_currently_valid", -1).alias("is_currently_valid"),
    )


def build_parent_periods(
    snapshots: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Collapse consecutive snapshots where a namespace exists with the same parent into periods."""
    edges = get_daily_snapshots(snapshots, snapshot_dates).select(
        "id", "parent_id", "copy_day"
    )
    return build_presence_periods(
        edges, ["id"], "copy_day", ["parent_id"], snapshot_dates
    )


def find_roots_as_of(snapshots: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return the top-level ``root`` per namespace ``id`` and ``copy_day``, where one exists."""
    periods = trace_to_root(
        build_parent_periods(snapshots, snapshot_dates), "id", "parent_id", dated=True
    )
    snapshot_date = F.col("copy_day")
    valid_to = F.col("valid_to")
    return (
        periods.withColumn(
            "copy_day", F.explode(F.lit(list(snapshot_dates)).cast("array<date>"))
        )
        .filter(
            (snapshot_date >= F.col("valid_from"))
            & (valid_to.isNull() | (snapshot_date < valid_to))
        )
        .select("id", snapshot_date, "root")
    )


def build_lineage_history(snapshots: DataFrame) -> DataFrame:
    """Return one row per namespace and period of consecutive snapshots with the same ancestors.

    The hierarchy is traversed once over validity periods rather than once per day, so the cost
    scales with the number of parent changes instead of the number of snapshots.
    """
    periods = build_parent_periods(snapshots, list_snapshot_dates(snapshots))
    period_window = Window.partitionBy("id").orderBy("valid_from")
    return trace_to_root(periods, "id", "parent_id", F.col("id"), dated=True).select(
        F.col("id").alias("namespace_id"),
        "valid_from",
        "valid_to",
        join_array(F.col("path")).alias("upstream_lineage"),
        F.col("depth").alias("lineage_depth"),
        F.col("root").alias("ultimate_parent_id"),
        F.row_number().over(period_window).alias("sequence_number"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def namespace_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every namespace's ancestors, top-level parent and full path."""
    return current_lineage(newest_copy(RawTables(spark, data_dir)["namespace_copies"]))


def namespace_lineage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each namespace's ancestor path over time as groups are moved."""
    return build_lineage_history(RawTables(spark, data_dir)["namespace_copies"])
