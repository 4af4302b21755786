"""Month-end and current storage usage against free and purchased limits."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_of, month_of, month_start
from martwright.functions.numbers import zero_if_null, sum_if
from martwright.namespaces.lineage import find_roots_as_of
from martwright.operators.joins import lookup
from martwright.session import create_local_df
from martwright.sources.tables import Table, Warehouse
from martwright.staging.application import get_daily_snapshots, list_month_end_dates

FREE_GIB_PER_PROJECT = 10
PROJECT_KEY = ("namespace_id", "project_name")


def snapshot_month_end_sizes(
    additions: DataFrame, history: Table, months: Sequence[date]
) -> DataFrame:
    """Append project sizes for ``months`` after the watermark and return the full history.

    Sizes are measured at the start of each month's last day. Stored months are never recomputed.
    """
    watermark = history.progress().get("kept_through", "")
    new_months = [month for month in months if str(month) > watermark]
    effective_month = month_of(F.date_add(date_of("added_at"), 1)).alias(
        "first_counted"
    )
    sizes = (
        additions.groupBy(*PROJECT_KEY, effective_month)
        .agg(F.sum("gib").alias("gib"))
        .withColumn("snapshot_month", F.explode(F.lit(new_months).cast("array<date>")))
        .filter(F.col("first_counted") <= F.col("snapshot_month"))
        .groupBy(*PROJECT_KEY, "snapshot_month")
        .agg(F.sum("gib").alias("gib"))
    )
    if new_months or not history.exists():
        history.append(sizes, {"kept_through": max(map(str, new_months), default="")})
    return history.read()


def compute_quota_usage(
    sizes: DataFrame,
    snapshots: DataFrame,
    snapshot_date_by_month: Mapping[date, date],
    free_gib: int,
) -> DataFrame:
    """Roll up sizes and purchases to top-level namespaces as of each month's snapshot date."""
    snapshot_dates = sorted(set(snapshot_date_by_month.values()))
    schema = "snapshot_month date, copy_day date"
    calendar = create_local_df(
        snapshots.sparkSession, snapshot_date_by_month.items(), schema
    )
    purchases = get_daily_snapshots(snapshots, snapshot_dates).select(
        "id", "copy_day", "purchased_gib"
    )
    projects = sizes.withColumnRenamed("namespace_id", "id").join(
        calendar, "snapshot_month"
    )
    combined = purchases.join(calendar, "copy_day").unionByName(
        projects, allowMissingColumns=True
    )

    size = F.col("gib")
    purchased_limit = zero_if_null(F.sum("purchased_gib"))
    over_limit_count = F.count_if(size >= free_gib)
    purchased_used = F.when(purchased_limit == 0, 0).otherwise(
        sum_if(size >= free_gib, size - free_gib)
    )
    return (
        lookup(
            combined,
            find_roots_as_of(snapshots, snapshot_dates),
            ["id", "copy_day"],
            "inner",
        )
        .groupBy("snapshot_month", F.col("root").alias("namespace_id"))
        .agg(
            F.count(size).alias("project_count"),
            zero_if_null(F.sum(size)).alias("storage_gib"),
            zero_if_null(F.max(size)).alias("largest_project_gib"),
            purchased_limit.alias("purchased_limit_gib"),
            over_limit_count.alias("over_limit_count"),
            purchased_used.alias("purchased_used_gib"),
            F.when(purchased_used >= purchased_limit, over_limit_count)
            .otherwise(0)
            .alias("capped_count"),
        )
    )


def publish_storage_quotas(
    additions: DataFrame,
    snapshots: DataFrame,
    warehouse: Warehouse,
    as_of: date,
    free_gib: int = FREE_GIB_PER_PROJECT,
) -> DataFrame:
    """Write one fact table of storage per top-level namespace for closed and current months.

    ``additions`` has ``namespace_id``, ``project_name``, ``added_at`` and ``gib``. ``snapshots``
    holds namespace snapshots with ``purchased_gib``. Projects at or above the free limit consume
    purchased storage and are capped once it is exhausted.
    """
    current_month = month_start(as_of)
    month_end_dates = list_month_end_dates(snapshots)
    closed_months = {
        month_start(day): day for day in month_end_dates if day < current_month
    }
    history = warehouse.table("project_sizes", partition_by="snapshot_month")
    current_by_project = additions.groupBy(
        *PROJECT_KEY, F.lit(current_month).alias("snapshot_month")
    )
    sizes = snapshot_month_end_sizes(
        additions, history, list(closed_months)
    ).unionByName(current_by_project.agg(F.sum("gib").alias("gib")))
    snapshot_date_by_month = closed_months | {
        current_month: day for day in month_end_dates[-1:]
    }
    fact_table = warehouse.table("storage_quotas", partition_by="snapshot_month")
    return fact_table.replace(
        compute_quota_usage(sizes, snapshots, snapshot_date_by_month, free_gib)
    ).read()
