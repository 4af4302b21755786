"""Load full snapshots of tables that have no reliable update timestamp."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.dedupe import latest_per_key
from martwright.sources.raw import RawTables, with_load_time
from martwright.sources.tables import Table, Warehouse
from martwright.staging.application import (
    filter_snapshots_by_date,
    snapshot_date,
    list_snapshot_dates,
)


def add_load_metadata(
    source: DataFrame, task_name: str, loaded_at: datetime
) -> DataFrame:
    """Add the load timestamp and a task instance name suffixed with the snapshot date."""
    task_instance = F.lit(f"{task_name}__{loaded_at:%Y%m%d}")
    return with_load_time(source, loaded_at).withColumn("_task_instance", task_instance)


def land_copies(
    snapshots: DataFrame, landing: Table, dates: Sequence[date] | None = None
) -> None:
    """Write snapshots tagged with load metadata, overwriting their ``copy_day`` partitions."""
    if dates is not None:
        snapshots = filter_snapshots_by_date(snapshots, dates)
    landing.replace_partitions(snapshots.withColumn("copy_day", snapshot_date()))


def get_latest_snapshot(landing: Table, key: str) -> DataFrame:
    """Return one row per key from the latest date's last task. Missing keys count as deleted."""
    latest_df = landing.read().filter(
        F.col("copy_day").isin(*landing.partitions()[-1:])
    )
    is_latest_task = (
        F.col("_task_instance") == latest_df.agg(F.max("_task_instance")).scalar()
    )
    return latest_per_key(latest_df.filter(is_latest_task), [key], ["_uploaded_at"])


def full_copy_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Load backlogged namespace snapshots, then the latest one, and publish the current state."""
    snapshots = RawTables(spark, data_dir)["namespace_copies"]
    tables = Warehouse(spark, warehouse)
    landing = tables.table("namespace_landing", partition_by="copy_day")
    dates = list_snapshot_dates(snapshots)
    if backlog_dates := sorted(set(dates[:-1]) - set(landing.partitions()[:-1])):
        land_copies(snapshots, landing, backlog_dates)
    land_copies(snapshots, landing, dates[-1:])
    current_df = (
        tables.table("namespaces").replace(get_latest_snapshot(landing, "id")).read()
    )
    return current_df.select(
        "id", "parent_id", "namespace_path", "visibility_level", "plan_name", "copy_day"
    )
