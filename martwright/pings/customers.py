"""Usage pings joined to subscriptions and accounts by licence.

Many pings can share a licence, so pings are always reduced per licence before they are joined to
charges.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import date_of, month_start
from martwright.functions.numbers import divide_or_zero, sum_if
from martwright.functions.payloads import extract_counter, parse_payload
from martwright.functions.rules import is_true
from martwright.operators.dedupe import deduplicate_by_key, latest_per_key
from martwright.operators.flatten import extract_integer_leaves
from martwright.operators.hierarchy import find_nearest_targets
from martwright.operators.joins import lookup
from martwright.revenue.lineage import build_renewal_edges
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.staging import billing
from martwright.staging.application import deduplicate_rows
from martwright.staging.pings import MONTHLY_STAGE_USAGE, PING_ORDER, get_licensed_pings

# Maps output column names to counter paths in the payload.
HEALTH_METRICS = {
    "builds": "counts.ci_builds",
    "issues": "counts.issues",
    "monthly_users": "usage_by_stage_monthly.manage.events",
    "billable_users": "license_billable_users",
}
USER_COUNTS = {
    "active_users": "active_user_count",
    "licensed_users": "license_user_count",
}
MAIN_INSTALLATION_ORDER = ("active_users", *PING_ORDER)
FEATURED_STAGES = ("create", "plan", "verify", "secure")


def resolve_active_subscriptions(pings: DataFrame, charges: DataFrame) -> DataFrame:
    """Map each licensed ping to its subscription and the nearest active one in its renewal chain.

    Customers often renew without installing the new licence. The chain is traversed once per
    distinct subscription and ping date, stopping at the first subscription active on that date.
    """
    current_charges = billing.filter_current_versions(charges)
    licensed_pings = materialize(
        billing.with_licensed_subscription(
            deduplicate_rows(get_licensed_pings(pings)), current_charges
        ).select(
            "id",
            F.col("subscription_name").alias("source"),
            date_of("created_at").alias("day"),
        )
    )
    active_periods = materialize(
        current_charges.groupBy(F.col("subscription_name").alias("target")).agg(
            F.min("effective_start_date").alias("live_from"),
            F.max("term_end_date").alias("live_until"),
        )
    )
    is_active = (F.col("day") >= F.col("live_from")) & (
        F.col("day") < F.col("live_until")
    )
    active_targets = find_nearest_targets(
        licensed_pings.select("source", "day").distinct(),
        materialize(build_renewal_edges(charges)),
        lambda frontier: lookup(frontier, active_periods, "target").withColumn(
            "is_goal", is_true(is_active)
        ),
    )
    nearest_targets = deduplicate_by_key(
        active_targets, ["source", "day"], ["distance", "target"]
    )
    return lookup(licensed_pings, nearest_targets, ["source", "day"]).select(
        F.col("id").alias("ping_id"),
        F.col("source").alias("licensed_subscription"),
        F.col("target").alias("active_subscription"),
        F.col("distance").alias("hops"),
    )


def get_monthly_license_usage(pings: DataFrame) -> DataFrame:
    """Return the counters from the ping with the most active users per licence and month."""
    paths = HEALTH_METRICS | USER_COUNTS
    readings = (
        get_licensed_pings(pings)
        .withColumn("document", parse_payload("payload"))
        .withColumns(
            {
                name: extract_counter("document", f"$.{path}")
                for name, path in paths.items()
            }
        )
        .drop("payload", "document")
    )
    license_readings = billing.explode_by_license(readings)
    return latest_per_key(
        license_readings, ["license", "month"], MAIN_INSTALLATION_ORDER
    )


def build_health_metrics(
    pings: DataFrame, charges: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build monthly metrics per licensed subscription from its installation with the most active users."""
    key = ["subscription_name", "month"]
    licensed_months = billing.explode_licensed_months(charges, first_month, last_month)
    subscription_licenses = (
        billing.explode_by_license(licensed_months).select(*key, "license").distinct()
    )
    license_usage = get_monthly_license_usage(pings).filter(
        F.col("month").between(first_month, last_month)
    )
    candidates = lookup(
        subscription_licenses, license_usage, ["license", "month"], "inner"
    )
    seats = F.coalesce("licensed_users", "licensed_seats")
    return (
        licensed_months.groupBy(key)
        .agg(billing.total_seats().alias("licensed_seats"))
        .join(latest_per_key(candidates, key, MAIN_INSTALLATION_ORDER), key, "left")
        .select(
            "subscription_name",
            F.col("month").alias("snapshot_month"),
            "licensed_seats",
            F.col("id").alias("ping_id"),
            *HEALTH_METRICS,
            divide_or_zero("billable_users", seats).alias("license_utilization"),
        )
    )


def build_account_metrics(pings: DataFrame, charges: DataFrame) -> DataFrame:
    """Return the ``stage`` and latest positive ``value`` per account, month and 28-day metric ``path``."""
    metrics = (
        extract_integer_leaves(
            get_licensed_pings(pings), "payload", [MONTHLY_STAGE_USAGE]
        )
        .withColumnRenamed("subsection", "stage")
        .filter((F.col("value") > 0) & F.col("stage").isNotNull())
    )
    latest_metrics = latest_per_key(
        billing.explode_by_license(metrics), ["license", "month", "path"], PING_ORDER
    )
    account_metrics = lookup(
        billing.get_account_licenses(charges), latest_metrics, "license", "inner"
    )
    return latest_per_key(account_metrics, ["account_id", "month", "path"], PING_ORDER)


def summarize_stage_usage(metrics: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Count active stages per account and month, with feature counts and usage for each of ``stages``."""
    stage_aggregations = [
        aggregation
        for stage in stages
        for aggregation in (
            F.count_if(F.col("stage") == stage).alias(f"{stage}_features"),
            sum_if(F.col("stage") == stage, "value").alias(f"{stage}_usage"),
        )
    ]
    return metrics.groupBy("account_id", F.col("month").alias("ping_month")).agg(
        F.count_distinct("stage").alias("stage_count"), *stage_aggregations
    )


def ping_active_subscription_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map pings with an outdated licence to the active subscription."""
    raw = RawTables(spark, data_dir)
    return resolve_active_subscriptions(raw["usage_pings"], raw["subscription_charges"])


def subscription_health_metrics(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    """Report each licensed subscription's usage and licence utilization for the last ``months``."""
    raw = RawTables(spark, data_dir)
    first_month = month_start(as_of, -months)
    last_month = month_start(as_of, -1)
    return build_health_metrics(
        raw["usage_pings"], raw["subscription_charges"], first_month, last_month
    )


def account_stage_usage(
    spark: SparkSession, data_dir: str, stages: Sequence[str] = FEATURED_STAGES
) -> DataFrame:
    """Build monthly usage features per customer account and product stage."""
    raw = RawTables(spark, data_dir)
    metrics = build_account_metrics(raw["usage_pings"], raw["subscription_charges"])
    return summarize_stage_usage(metrics, stages)
