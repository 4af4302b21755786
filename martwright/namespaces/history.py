"""Namespace history tables built from periodic full snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import MIN_DATE, from_epoch
from martwright.functions.rules import first_match
from martwright.operators.history import Scd2Table, build_versions_from_snapshots
from martwright.operators.periods import build_presence_periods, build_value_periods
from martwright.sources.raw import LOAD_METADATA_COLUMNS, RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.application import (
    PAID_PLANS,
    TRIAL_PLAN,
    list_snapshot_dates,
    snapshot_date_suffix,
    get_daily_snapshots,
)

TRACKED_COLUMNS = ("parent_id", "plan_name", "visibility_level")


def build_namespace_versions(snapshots: DataFrame) -> DataFrame:
    """Return each distinct version of a namespace, valid from the load where it first appeared."""
    load_columns = {
        "loaded_at": from_epoch("_uploaded_at"),
        "batch": snapshot_date_suffix().cast("int"),
    }
    return build_versions_from_snapshots(
        snapshots.withColumns(load_columns).drop(*LOAD_METADATA_COLUMNS),
        "id",
        *load_columns
    )


def snapshot_namespaces(
    snapshots: DataFrame, history: Scd2Table, single_runs: int = 2
) -> DataFrame:
    """Update the SCD2 history of the tracked columns through the latest snapshot and return it.

    Visibility changes don't update ``updated_at``, so changes are detected by comparing columns.
    The initial load backfills all but the last ``single_runs`` days in one pass; later days are
    processed incrementally, one run per day. Both paths produce the same rows.
    """
    snapshot_dates = list_snapshot_dates(snapshots)
    columns = ["id", *TRACKED_COLUMNS, "extra_minutes_limit"]
    if not history.table.exists():
        backfill_dates = snapshot_dates[: max(len(snapshot_dates) - single_runs, 0)]
        backfill_snapshots = get_daily_snapshots(snapshots, backfill_dates).select(
            *columns, "copy_day"
        )
        versions = build_presence_periods(
            backfill_snapshots, ["id"], "copy_day", TRACKED_COLUMNS, backfill_dates
        )
        history.seed(versions, max(backfill_dates, default=MIN_DATE))
    last_run = history.last_run()
    for day in snapshot_dates:
        if day > last_run:
            snapshot = get_daily_snapshots(snapshots, [day]).select(*columns)
            history.capture_changed(snapshot, TRACKED_COLUMNS, day)
    return history.read().select("id", "valid_from", "valid_to", *columns[1:])


def build_plan_periods(snapshots: DataFrame, as_of: date) -> DataFrame:
    """Build contiguous plan periods per namespace; the current one ends the day after ``as_of``."""
    observations = get_daily_snapshots(snapshots).select("id", "copy_day", "plan_name")
    return build_value_periods(observations, ["id"], "copy_day", ["plan_name"]).select(
        "id",
        "period_number",
        "plan_name",
        "valid_from",
        F.coalesce("valid_to", F.lit(as_of + timedelta(days=1))).alias("valid_to"),
        F.col("observation_count").alias("copy_count"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def extract_trials(periods: DataFrame) -> DataFrame:
    """Extract trials from namespace plan periods, with each trial's next plan and outcome."""
    period_window = Window.partitionBy("id").orderBy("period_number")
    outcome = first_match(
        [
            (F.col("is_current"), "Running"),
            (F.col("next_plan").isin(*PAID_PLANS), "Converted"),
        ],
        default="Lapsed",
    )
    return (
        periods.withColumn("next_plan", F.lead("plan_name").over(period_window))
        .filter(F.col("plan_name") == TRIAL_PLAN)
        .select(
            F.col("id").alias("namespace_id"),
            F.row_number().over(period_window).alias("trial_number"),
            F.col("valid_from").alias("started_on"),
            F.when(~F.col("is_current"), F.col("valid_to")).alias("ended_on"),
            "next_plan",
            outcome.alias("outcome"),
            F.lead("period_number")
            .over(period_window)
            .isNull()
            .alias("is_latest_trial"),
        )
    )


def namespace_scd2_from_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive namespace versions with validity intervals from full snapshots."""
    return build_namespace_versions(
        RawTables(spark, data_dir)["namespace_copies"]
    ).select(
        "id",
        "valid_from",
        "valid_to",
        "last_seen_at",
        "is_currently_valid",
        *TRACKED_COLUMNS
    )


def namespace_check_snapshot(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain an SCD2 history of changes to each namespace's parent, plan and visibility."""
    history = Scd2Table(Warehouse(spark, warehouse), "namespace_history", "id")
    return snapshot_namespaces(RawTables(spark, data_dir)["namespace_copies"], history)


def namespace_plan_periods(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Collapse snapshots into periods during which each namespace's plan was unchanged."""
    return build_plan_periods(RawTables(spark, data_dir)["namespace_copies"], as_of)


def namespace_trials(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List every trial of every namespace, and whether it converted, lapsed or is still running."""
    return extract_trials(namespace_plan_periods(spark, data_dir, as_of))
