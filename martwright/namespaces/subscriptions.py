"""Bridge table that reconciles paying customers across the hosted service, billing and the CRM."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import month_start, month_starts_in_interval
from martwright.functions.rules import first_match, is_true
from martwright.operators.dedupe import latest_per_key
from martwright.operators.joins import flag_key_exists, lookup
from martwright.sources.raw import RawTables
from martwright.staging import billing
from martwright.staging.application import PAID_PLANS, get_month_end_snapshots

NAMESPACE_MONTH_KEY = ["snapshot_month", "namespace_id"]
BRIDGE_COLUMNS = [
    "snapshot_month",
    "subscription_name",
    "namespace_id",
    "subscription_version",
]


def build_hosted_subscription_months(
    charges: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the latest version of each hosted subscription whose term covers each month start."""
    months = month_starts_in_interval(
        "term_start_date", "term_end_date", first_month, last_month
    )
    hosted_charges = billing.exclude_drafts(charges).filter(billing.is_hosted())
    return latest_per_key(
        hosted_charges.dropna(subset="term_end_date").withColumn(
            "snapshot_month", F.explode(months)
        ),
        ["subscription_name", "snapshot_month"],
        ["subscription_version", "charge_id"],
    ).select(*BRIDGE_COLUMNS, "account_id")


def build_subscription_bridge(
    snapshots: DataFrame,
    charges: DataFrame,
    accounts: DataFrame,
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Return monthly hosted subscriptions and unbilled paid namespaces with a ``match_status``."""
    subscriptions = build_hosted_subscription_months(charges, first_month, last_month)
    namespaces = (
        get_month_end_snapshots(snapshots)
        .filter(F.col("snapshot_month").between(first_month, last_month))
        .select(
            "snapshot_month",
            F.col("id").alias("namespace_id"),
            is_true(F.col("plan_name").isin(*PAID_PLANS)).alias("is_paid"),
        )
    )
    status = first_match(
        [
            (F.col("namespace_id").isNull(), "Missing Namespace Assignment"),
            (F.col("is_paid").isNull(), "Namespace Not Found"),
            (~F.col("has_account"), "Account Not Found"),
            (~F.col("is_paid"), "Namespace Not Paid"),
        ],
        default="Paid All Matching",
    )
    with_account_flag = flag_key_exists(
        subscriptions, "account_id", accounts.select("account_id"), "has_account"
    )
    matched = lookup(with_account_flag, namespaces, NAMESPACE_MONTH_KEY).withColumn(
        "match_status", status
    )
    unbilled = (
        namespaces.filter("is_paid")
        .join(
            subscriptions.select(NAMESPACE_MONTH_KEY).distinct(),
            NAMESPACE_MONTH_KEY,
            "left_anti",
        )
        .withColumn("match_status", F.lit("Paid Namespace Missing Subscription"))
    )
    bridge = matched.unionByName(unbilled, allowMissingColumns=True)
    return bridge.select(*BRIDGE_COLUMNS, "match_status")


def namespace_subscription_bridge(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    """Match paid namespaces, hosted subscriptions and accounts for the last closed ``months``."""
    raw = RawTables(spark, data_dir)
    return build_subscription_bridge(
        raw["namespace_copies"],
        raw["subscription_charges"],
        raw["crm_accounts"],
        month_start(as_of, -months),
        month_start(as_of, -1),
    )
