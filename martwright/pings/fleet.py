"""Ping reporting rates and usage estimates extrapolated to all paying customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import month_of, month_start
from martwright.functions.numbers import (
    zero_if_null,
    safe_divide,
    divide_or_zero,
    divide_and_round,
    sum_if,
)
from martwright.functions.payloads import extract_counter, parse_payload
from martwright.operators.flatten import extract_integer_leaves
from martwright.operators.joins import lookup
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.staging import billing
from martwright.staging.pings import (
    INSTALLATION_KEY,
    MONTHLY_STAGE_USAGE,
    get_latest_monthly_pings,
)

SUBSCRIPTION_MONTH_KEY = ["ping_month", "subscription_name"]
GRAINS = ["subscriptions", "seats"]


def get_paid_licenses(pings: DataFrame, charges: DataFrame, as_of: date) -> DataFrame:
    """Return seats and highest tier rank per subscription, licence and closed month since the first ping."""
    first_month = pings.agg(month_of(F.min("created_at"))).first()[0]
    return materialize(
        billing.explode_licensed_months(charges, first_month, month_start(as_of, -1))
        .groupBy(
            F.col("month").alias("ping_month"),
            "subscription_name",
            *billing.LICENSE_COLUMNS
        )
        .agg(
            billing.total_seats().alias("seats"),
            F.max(billing.tier_rank()).alias("tier_rank"),
        )
    )


def estimate_fleet_metrics(pings: DataFrame, licenses: DataFrame) -> DataFrame:
    """Extrapolate each 28-day metric from the share of paying subscriptions or seats that report it.

    The required metrics are extracted before any join, so payloads are shuffled only once.
    """
    paid_subscriptions = licenses.groupBy(SUBSCRIPTION_MONTH_KEY).agg(
        F.sum("seats").alias("seats")
    )
    counts = [F.count("*").alias("subscriptions"), F.sum("seats").alias("seats")]
    totals = (
        paid_subscriptions.groupBy("ping_month")
        .agg(*counts)
        .unpivot("ping_month", GRAINS, "grain", "whole")
    )
    monthly_pings = (
        get_latest_monthly_pings(pings)
        .select("ping_month", *billing.LICENSE_COLUMNS, "payload")
        .dropna(how="all", subset=billing.LICENSE_COLUMNS)
    )
    metrics = extract_integer_leaves(
        monthly_pings, "payload", [MONTHLY_STAGE_USAGE]
    ).filter(F.col("value") >= 0)
    reported_usage = (
        billing.with_licensed_subscription(metrics, licenses, "ping_month")
        .groupBy(*SUBSCRIPTION_MONTH_KEY, F.col("path").alias("metrics_path"))
        .agg(F.sum("value").alias("value"))
        .join(paid_subscriptions, SUBSCRIPTION_MONTH_KEY)
        .groupBy("ping_month", "metrics_path")
        .agg(F.sum("value").alias("recorded_usage"), *counts)
        .unpivot(
            ["ping_month", "metrics_path", "recorded_usage"], GRAINS, "grain", "part"
        )
    )
    usage = F.col("recorded_usage")
    reporting_share = divide_or_zero("part", "whole")
    estimated_usage = divide_and_round(
        usage.cast("decimal(19,0)") * F.col("whole"), "part"
    ).cast("bigint")
    return reported_usage.join(totals, ["ping_month", "grain"]).select(
        "ping_month",
        "metrics_path",
        "grain",
        usage,
        F.col("part").alias("reporting_count"),
        (F.col("whole") - F.col("part")).alias("not_reporting_count"),
        reporting_share.alias("reporting_share"),
        F.when(reporting_share == 0, usage)
        .otherwise(estimated_usage)
        .alias("total_with_estimate"),
    )


def get_subscription_installations(pings: DataFrame, licenses: DataFrame) -> DataFrame:
    """List reporting installations per paid subscription and month, keeping one row if there are none."""
    monthly_pings = (
        get_latest_monthly_pings(pings)
        .withColumn("document", parse_payload("payload"))
        .withColumn("active_users", extract_counter("document", "$.active_user_count"))
    )
    installations = billing.with_licensed_subscription(
        monthly_pings, licenses, "ping_month"
    ).select(*SUBSCRIPTION_MONTH_KEY, *INSTALLATION_KEY, "app_version", "active_users")
    paid_subscriptions = licenses.groupBy(SUBSCRIPTION_MONTH_KEY).agg(
        F.sum("seats").alias("licensed_seats")
    )
    # Avoid an outer join, which could not split the skewed partition of a subscription with many installations.
    reporting = materialize(
        lookup(installations, paid_subscriptions, SUBSCRIPTION_MONTH_KEY)
    )
    reporting_keys = reporting.select(SUBSCRIPTION_MONTH_KEY).distinct()
    non_reporting = paid_subscriptions.join(
        reporting_keys, SUBSCRIPTION_MONTH_KEY, "left_anti"
    )
    return reporting.unionByName(non_reporting, allowMissingColumns=True)


def compute_reporting_rates(pings: DataFrame, licenses: DataFrame) -> DataFrame:
    """Count the paying subscriptions and seats with at least one ping, per month and tier."""
    paid_pings = billing.with_licensed_subscription(
        get_latest_monthly_pings(pings), licenses, "ping_month"
    )
    installation_counts = paid_pings.groupBy(SUBSCRIPTION_MONTH_KEY).agg(
        F.count("*").alias("installations")
    )
    tiers = F.lit(["Other", *billing.TIER_RANKS])
    is_reporting = F.col("installations").isNotNull()
    return (
        licenses.groupBy(SUBSCRIPTION_MONTH_KEY)
        .agg(
            F.sum("seats").alias("seats"),
            F.get(tiers, F.max("tier_rank")).alias("product_tier"),
        )
        .join(installation_counts, SUBSCRIPTION_MONTH_KEY, "left")
        .groupBy("ping_month", "product_tier")
        .agg(
            F.count("*").alias("paying_subscriptions"),
            F.count_if(is_reporting).alias("reporting_subscriptions"),
            F.sum("seats").alias("paying_seats"),
            sum_if(is_reporting, "seats").alias("reporting_seats"),
            zero_if_null(F.sum("installations")).alias("reporting_installations"),
        )
        .withColumn(
            "opt_in_share",
            safe_divide("reporting_subscriptions", "paying_subscriptions"),
        )
    )


def ping_fleet_estimates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Extrapolate reported usage to all paying self-managed customers."""
    raw = RawTables(spark, data_dir)
    licenses = get_paid_licenses(raw["usage_pings"], raw["subscription_charges"], as_of)
    return estimate_fleet_metrics(raw["usage_pings"], licenses)


def installation_subscription_months(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List each paying subscription's installations per month, with their version and user count."""
    raw = RawTables(spark, data_dir)
    licenses = get_paid_licenses(raw["usage_pings"], raw["subscription_charges"], as_of)
    return get_subscription_installations(raw["usage_pings"], licenses)


def ping_opt_in_rates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the share of paying self-managed customers that send usage pings."""
    raw = RawTables(spark, data_dir)
    licenses = get_paid_licenses(raw["usage_pings"], raw["subscription_charges"], as_of)
    return compute_reporting_rates(raw["usage_pings"], licenses)
