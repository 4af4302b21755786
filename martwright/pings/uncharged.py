"""Licensed installations that send pings in months with no subscription charge."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import (
    month_of,
    month_start,
    month_sequence,
    timestamp_literal,
)
from martwright.functions.numbers import to_money, zero_if_null
from martwright.functions.payloads import extract_counter, parse_payload
from martwright.operators.dedupe import latest_per_key
from martwright.operators.joins import lookup
from martwright.pings.fleet import SUBSCRIPTION_MONTH_KEY
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging import billing
from martwright.staging.pings import INSTALLATION_KEY, get_latest_monthly_pings

CHARGE_COLUMNS = ("charged_month", "licensed_seats", "mrr", "arr")


def _get_charged_months(charges: DataFrame, as_of: date) -> DataFrame:
    """Aggregate charges per subscription and closed month they overlap, including their end month."""
    last_month = F.least(month_of("effective_end_date"), F.lit(month_start(as_of, -1)))
    months = month_sequence(month_of("effective_start_date"), last_month)
    mrr = zero_if_null(F.sum("mrr"))
    fields = [
        F.col("ping_month"),
        billing.total_seats(),
        to_money(mrr),
        billing.annualize(mrr),
    ]
    charge = F.struct(
        *[field.alias(name) for field, name in zip(fields, CHARGE_COLUMNS)]
    )
    monthly_charges = charges.withColumn("ping_month", F.explode(months))
    return monthly_charges.groupBy(SUBSCRIPTION_MONTH_KEY).agg(charge.alias("charge"))


def build_subscription_months(
    pings: DataFrame, charges: DataFrame, as_of: date
) -> DataFrame:
    """Return all charged months with their reporting installations, plus pings with no charge.

    Uncharged pings are flagged ``is_missing_charge`` and use the latest charged month's seats and revenue.
    """
    recurring_charges = billing.filter_current_versions(charges).filter(
        billing.is_recurring()
    )
    licensed_charges = recurring_charges.dropna(
        how="all", subset=billing.LICENSE_COLUMNS
    )
    charged = materialize(_get_charged_months(licensed_charges, as_of))
    latest_charges = latest_per_key(charged, ["subscription_name"], ["ping_month"])
    latest_charges = latest_charges.select(
        "subscription_name", F.col("charge").alias("latest_charge")
    )
    monthly_pings = (
        get_latest_monthly_pings(
            pings.filter(F.col("created_at") < timestamp_literal(month_start(as_of)))
        )
        .withColumn("document", parse_payload("payload"))
        .withColumn(
            "instance_user_count", extract_counter("document", "$.active_user_count")
        )
    )
    subscription_pings = billing.with_licensed_subscription(
        monthly_pings, licensed_charges
    )
    pings_with_latest_charge = lookup(
        subscription_pings, latest_charges, "subscription_name", "inner"
    )
    reporting = materialize(
        lookup(pings_with_latest_charge, charged, SUBSCRIPTION_MONTH_KEY).select(
            *INSTALLATION_KEY,
            *SUBSCRIPTION_MONTH_KEY,
            F.col("id").alias("ping_id"),
            "edition",
            "instance_user_count",
            F.isnull("charge").alias("is_missing_charge"),
            F.coalesce("charge", "latest_charge").alias("charge"),
        )
    )
    non_reporting = charged.join(
        reporting[SUBSCRIPTION_MONTH_KEY].distinct(),
        SUBSCRIPTION_MONTH_KEY,
        "left_anti",
    )
    subscription_months = reporting.unionByName(non_reporting, allowMissingColumns=True)
    return (
        subscription_months.fillna(False, "is_missing_charge")
        .select("*", "charge.*")
        .drop("charge")
    )


def uncharged_subscription_pings(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Write all subscription months and return the installations that reported without a charge."""
    raw = RawTables(spark, data_dir)
    subscription_months = build_subscription_months(
        raw["usage_pings"], raw["subscription_charges"], as_of
    )
    stored = (
        Warehouse(spark, warehouse)
        .table("subscription_ping_months")
        .replace(subscription_months)
        .read()
    )
    return stored.filter("is_missing_charge").drop("is_missing_charge")
