"""Monthly usage metrics for free installations and free hosted namespaces."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import date_of, month_of
from martwright.functions.payloads import extract_counter, parse_payload
from martwright.namespaces.lineage import find_roots_as_of
from martwright.operators.joins import lookup
from martwright.pings.instances import FREE_TIER, product_tier
from martwright.plans.namespace_counters import COUNTERS, CounterDefinition
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.application import (
    FREE_PLAN,
    TRIAL_PLAN,
    get_daily_snapshots,
    list_month_end_dates,
)
from martwright.staging.pings import INSTALLATION_KEY, get_latest_monthly_pings

USAGE_ENTITY_KEY = ("delivery_type", *INSTALLATION_KEY, "namespace_id")


class MetricDefinition(NamedTuple):
    """A metric's path in the ping payload and its equivalent counter for hosted namespaces."""

    ping_path: str
    counter: CounterDefinition


def _get_issue_notes(raw: RawTables) -> DataFrame:
    return raw["issue_notes"].filter(F.col("noteable_type") == "Issue")


METRICS = {
    "builds": MetricDefinition("counts.ci_builds", COUNTERS["builds_all_time"]),
    "issues": MetricDefinition(
        "counts.issues",
        CounterDefinition(_get_issue_notes, None, distinct="noteable_id"),
    ),
    "build_users": MetricDefinition(
        "usage_by_stage_monthly.verify.build_users", COUNTERS["build_users_28d"]
    ),
}


def get_free_installation_usage(
    pings: DataFrame, metrics: Mapping[str, MetricDefinition]
) -> DataFrame:
    """Extract metrics from the latest free or expired-licence ping per installation and month."""
    metric_columns = {
        name: extract_counter("document", f"$.{path}")
        for name, (path, _) in metrics.items()
    }
    return (
        get_latest_monthly_pings(pings.filter(product_tier() == FREE_TIER))
        .withColumn("document", parse_payload("payload"))
        .withColumns(metric_columns)
        .select(
            F.col("ping_month").alias("reporting_month"), *INSTALLATION_KEY, *metrics
        )
    )


def _count_by_root_namespace(
    rows: DataFrame,
    counter: CounterDefinition,
    roots: DataFrame,
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Compute a counter per root namespace and snapshot date, pre-aggregating before the join."""

    def is_in_window(window_end: Column) -> Column:
        age_days = F.datediff(window_end, date_of("created_at"))
        return (
            age_days >= 0
            if counter.window_days is None
            else age_days.between(0, counter.window_days - 1)
        )

    partial_counts = (
        rows.dropna(subset=counter.columns)
        .withColumn(
            "days",
            F.filter(F.lit(list(snapshot_dates)).cast("array<date>"), is_in_window),
        )
        .groupBy(*counter.columns, "days")
        .count()
        .withColumns({"id": F.col("namespace_id"), "copy_day": F.explode("days")})
    )
    count_expr = (
        F.count_distinct(counter.distinct) if counter.distinct else F.sum("count")
    )
    return (
        lookup(partial_counts, roots, ["id", "copy_day"], "inner")
        .groupBy("root", "copy_day")
        .agg(count_expr)
    )


def get_free_namespace_usage(
    raw: RawTables, metrics: Mapping[str, MetricDefinition]
) -> DataFrame:
    """Compute usage per unpaid root namespace, with plan and hierarchy as of each month's last snapshot."""
    snapshots = raw["namespace_copies"]
    snapshot_dates = list_month_end_dates(snapshots)
    join_key = ["root", "copy_day"]
    is_unpaid = F.coalesce("plan_name", F.lit(FREE_PLAN)).isin(FREE_PLAN, TRIAL_PLAN)
    unpaid_roots = get_daily_snapshots(snapshots, snapshot_dates).filter(
        F.isnull("parent_id") & is_unpaid
    )
    usage = unpaid_roots.select("id", "copy_day").toDF(*join_key)
    roots = materialize(find_roots_as_of(snapshots, snapshot_dates))
    for name, (_, counter) in metrics.items():
        counts = _count_by_root_namespace(
            counter.source(raw), counter, roots, snapshot_dates
        ).toDF(*join_key, name)
        usage = usage.join(counts, join_key, "left").fillna(0, name)
    month = month_of("copy_day").alias("reporting_month")
    return usage.select(month, F.col("root").alias("namespace_id"), *metrics)


def build_free_usage(
    raw: RawTables, metrics: Mapping[str, MetricDefinition]
) -> DataFrame:
    """Union installation and namespace usage; ``is_latest_data`` flags each entity's latest month."""
    installation_usage = get_free_installation_usage(raw["usage_pings"], metrics)
    usage = installation_usage.unionByName(
        get_free_namespace_usage(raw, metrics), allowMissingColumns=True
    )
    delivery_type = F.when(F.isnull("namespace_id"), "Self-Managed").otherwise("SaaS")
    month = F.col("reporting_month")
    is_latest = month == F.max(month).over(Window.partitionBy(*USAGE_ENTITY_KEY))
    return usage.withColumn("delivery_type", delivery_type).select(
        month, *USAGE_ENTITY_KEY, *metrics, is_latest.alias("is_latest_data")
    )


def free_usage_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    metrics: Collection[str] = tuple(METRICS),
) -> DataFrame:
    """Write one usage row per month for every free installation and free hosted namespace."""
    usage = build_free_usage(
        RawTables(spark, data_dir), {name: METRICS[name] for name in metrics}
    )
    fact_table = Warehouse(spark, warehouse).table(
        "free_usage", partition_by="reporting_month"
    )
    return fact_table.replace(usage).read()
