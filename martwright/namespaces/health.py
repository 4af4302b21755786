"""Hosted subscription usage metrics for customer success teams."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import month_of, month_start
from martwright.namespaces.subscriptions import (
    NAMESPACE_MONTH_KEY,
    build_hosted_subscription_months,
)
from martwright.operators.dedupe import latest_per_key
from martwright.operators.hierarchy import trace_to_root
from martwright.operators.joins import lookup
from martwright.plans.namespace_counters import (
    COUNTERS,
    compute_counter_values,
    list_report_dates,
)
from martwright.session import materialize
from martwright.sources.raw import RawTables


def find_subscribed_ancestors(
    snapshots: DataFrame, subscribed_ids: DataFrame
) -> DataFrame:
    """Map each ``namespace_id`` to its subscribed ancestors, and to itself if subscribed.

    ``subscribed_ids`` must have a single column. Each namespace's last known parent is used, so
    historical usage of moved and deleted namespaces is still included.
    """
    distinct_ids = subscribed_ids.toDF("covered_by").distinct()
    latest_namespaces = latest_per_key(snapshots, ["id"], ["_uploaded_at"])
    ancestors = trace_to_root(
        latest_namespaces, "id", "parent_id", F.col("parent_id")
    ).select(F.col("id").alias("namespace_id"), F.explode("path").alias("covered_by"))
    self_pairs = distinct_ids.select("covered_by", "covered_by")
    return lookup(ancestors, distinct_ids, "covered_by", "left_semi").union(self_pairs)


def pivot_month_end_counters(
    usage_by_source: Mapping[Callable, DataFrame],
    subscribed_ancestors: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Pivot counters to columns per subscribed namespace, as of each month's last weekly report."""
    last_report_by_month = {
        month_start(day): day
        for day in list_report_dates(first_month, month_start(last_month, 1))
    }
    report_dates = [
        day for month, day in last_report_by_month.items() if month <= last_month
    ]

    def roll_up_counter(name: str) -> DataFrame:
        subscribed_usage = lookup(
            usage_by_source[COUNTERS[name].source],
            subscribed_ancestors,
            "namespace_id",
            "inner",
        )
        ancestor_usage = subscribed_usage.withColumn(
            "namespace_id", F.col("covered_by")
        )
        return compute_counter_values(
            ancestor_usage, COUNTERS[name], report_dates
        ).withColumn("name", F.lit(name))

    return (
        reduce(DataFrame.union, map(roll_up_counter, COUNTERS))
        .groupBy(month_of("ping_date").alias("snapshot_month"), "namespace_id")
        .pivot("name", list(COUNTERS))
        .sum("counter_value")
    )


def hosted_subscription_health(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report monthly usage per hosted subscription, across its namespace and subgroups.

    Covers every closed month, starting from the first month with recorded usage.
    """
    raw = RawTables(spark, data_dir)
    last_month = month_start(as_of, -1)
    sources = {counter.source for counter in COUNTERS.values()}
    usage_by_source = {source: materialize(source(raw)) for source in sources}
    start_months = [
        df.agg(month_of(F.min("created_at"))).first()[0]
        for df in usage_by_source.values()
    ]
    first_month = min(filter(None, [*start_months, last_month]))
    charges = raw["subscription_charges"]
    subscribed_ancestors = find_subscribed_ancestors(
        raw["namespace_copies"], charges.select("namespace_id")
    )
    counters = pivot_month_end_counters(
        usage_by_source, materialize(subscribed_ancestors), first_month, last_month
    )
    subscriptions = build_hosted_subscription_months(charges, first_month, last_month)
    assigned_subscriptions = subscriptions.dropna(subset="namespace_id").drop(
        "subscription_version"
    )
    return lookup(assigned_subscriptions, counters, NAMESPACE_MONTH_KEY).fillna(
        0, subset=list(COUNTERS)
    )
