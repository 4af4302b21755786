"""CI minutes and storage quota usage per top-level namespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_of, seconds_between
from martwright.functions.numbers import zero_if_null
from martwright.functions.rules import first_match
from martwright.namespaces.lineage import build_parent_periods
from martwright.operators.hierarchy import trace_to_root
from martwright.sources.raw import RawTables
from martwright.staging.application import (
    current_rows,
    get_daily_snapshots,
    list_month_end_dates,
)

DEFAULT_MONTHLY_MINUTES = 400
FREE_BYTES_PER_REPOSITORY = 10 * 2**30


def compute_shared_runner_time(builds: DataFrame) -> DataFrame:
    """Sum exact shared runner seconds by namespace ``id`` and build completion month."""
    return (
        builds.filter(
            F.col("is_shared_runner") & (F.col("finished_at") > F.col("started_at"))
        )
        .groupBy(
            F.col("namespace_id").alias("id"),
            month_of("finished_at").alias("snapshot_month"),
        )
        .agg(F.sum(seconds_between("started_at", "finished_at")).alias("seconds"))
    )


def quota_usage(builds: DataFrame, copies: DataFrame) -> DataFrame:
    """Compute monthly CI quota usage per top-level namespace, using the month-end hierarchy."""
    month_end_dates = list_month_end_dates(copies)
    month = F.col("snapshot_month")
    roots = trace_to_root(
        build_parent_periods(copies, month_end_dates), "id", "parent_id", dated=True
    )
    monthly_usage = (
        compute_shared_runner_time(builds)
        .join(roots, "id")
        .filter(month >= month_of("valid_from"))
        .filter(F.col("valid_to").isNull() | (month < month_of("valid_to")))
        .groupBy(month, F.col("root").alias("namespace_id"))
        .agg((F.sum("seconds").cast("double") / 60).alias("minutes"))
    )
    top_level_namespaces = (
        get_daily_snapshots(copies, month_end_dates)
        .filter(F.col("parent_id").isNull())
        .withColumns(
            {"snapshot_month": month_of("copy_day"), "namespace_id": F.col("id")}
        )
    )
    minutes = zero_if_null("minutes")
    purchased = zero_if_null("extra_minutes_limit")
    quota = F.coalesce("minutes_limit", F.lit(DEFAULT_MONTHLY_MINUTES))
    overage = F.when((purchased != 0) & (minutes >= quota), minutes - quota)
    status = first_match(
        [(quota == 0, "Disabled"), (minutes < quota, "Under Quota")], "Over Quota"
    )
    return top_level_namespaces.join(
        monthly_usage, ["snapshot_month", "namespace_id"], "left"
    ).select(
        month,
        "namespace_id",
        minutes.alias("minutes_used"),
        quota.alias("monthly_minutes"),
        purchased.alias("purchased_minutes"),
        zero_if_null(overage).alias("purchased_minutes_used"),
        status.alias("quota_status"),
    )


def compute_storage_usage(
    repositories: DataFrame,
    namespaces: DataFrame,
    free_bytes: int = FREE_BYTES_PER_REPOSITORY,
) -> DataFrame:
    """Compute total storage and overage above the free limit per top-level namespace.

    ``repositories`` has one row per repository, with ``namespace_id`` and ``stored_bytes``. The
    limit applies per repository, so unused allowance in one doesn't offset overage in another.
    """
    overage = F.greatest(F.col("stored_bytes") - free_bytes, F.lit(0))
    measures = {
        "repository_count": F.count("*"),
        "repositories_over_limit": F.count_if(overage > 0),
        "stored_bytes": zero_if_null(F.sum("stored_bytes")),
        "billable_bytes": F.sum(overage),
    }
    return (
        repositories.groupBy(F.col("namespace_id").alias("id"))
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .join(trace_to_root(namespaces, "id", "parent_id"), "id")
        .groupBy(F.col("root").alias("namespace_id"))
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def ci_minutes_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll build minutes up to top-level namespaces each month and compare them with the quota."""
    raw = RawTables(spark, data_dir)
    return quota_usage(current_rows(raw["ci_builds"]), raw["namespace_copies"])
