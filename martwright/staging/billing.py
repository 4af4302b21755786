"""Rules for selecting reportable billing charges and their revenue months."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column
from martwright.functions.dates import (
    month_of,
    month_start,
    month_starts_in_interval,
    month_sequence,
)
from martwright.functions.numbers import to_money, zero_if_null
from martwright.functions.rules import decode
from martwright.operators.joins import lookup

# The order of the seat-based product tiers; every other product ranks 0.
TIER_RANKS = {"Starter": 1, "Premium": 2, "Ultimate": 3}
LICENSE_COLUMNS = ("license_md5", "license_sha256")


def is_recurring() -> Column:
    """Return whether a charge is billed every period."""
    return F.col("charge_type") == "Recurring"


def is_hosted() -> Column:
    """Return whether a charge is for the hosted service rather than a self-managed installation."""
    return F.lower("rate_plan_name").contains("saas")


def tier_rank() -> Column:
    """Return the rank of a charge's product tier."""
    return decode("product_tier", TIER_RANKS, 0)


def annualize(mrr: ColumnOrName) -> Column:
    """Convert monthly recurring revenue (MRR) to annual recurring revenue (ARR)."""
    return to_money(as_column(mrr) * 12)


def total_arr() -> Column:
    """Return an aggregate expression for the total ARR of a group of charges."""
    return annualize(F.sum("mrr"))


def total_seats() -> Column:
    """Return an aggregate expression for the total seats of a group of charges."""
    return F.sum(zero_if_null("quantity"))


def filter_current_versions(charges: DataFrame) -> DataFrame:
    """Filter to each subscription's current version; superseded versions duplicate its charges."""
    return charges.filter(F.col("subscription_status").isin("Active", "Cancelled"))


def exclude_drafts(charges: DataFrame) -> DataFrame:
    """Return the charges of all non-draft subscription versions, current or superseded."""
    return charges.filter(F.col("subscription_status") != "Draft")


def with_revenue_span(charges: DataFrame, as_of: date) -> DataFrame:
    """Add ``first_month`` and ``last_month``, keeping only charges with revenue in a closed month.

    A charge earns revenue from its start month (inclusive) to its end month (exclusive).
    """
    month_before_end = F.add_months(month_of("effective_end_date"), -1)
    span_columns = {
        "first_month": month_of("effective_start_date"),
        "last_month": F.least(month_before_end, F.lit(month_start(as_of, -1))),
    }
    return charges.withColumns(span_columns).filter(
        F.col("first_month") <= F.col("last_month")
    )


def get_reportable_charges(charges: DataFrame, as_of: date) -> DataFrame:
    """Return the charges used by all recurring-revenue reports, with their revenue span."""
    return with_revenue_span(
        filter_current_versions(charges).filter(is_recurring() & (F.col("mrr") != 0)),
        as_of,
    )


def explode_by_month(charges: DataFrame, month_col: str = "arr_month") -> DataFrame:
    """Explode each charge into one row per month of its revenue span."""
    return charges.withColumn(
        month_col, F.explode(month_sequence("first_month", "last_month"))
    )


def with_parent_id(charges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``parent_id``, the id of the ultimate parent account; null if unknown."""
    parents = accounts.select(
        "account_id", F.col("ultimate_parent_account_id").alias("parent_id")
    )
    return lookup(charges, parents, "account_id")


def explode_licensed_months(
    charges: DataFrame, start: date | None, end: date
) -> DataFrame:
    """Return one row per recurring self-managed charge and ``month`` whose first day it covers."""
    months = month_starts_in_interval(
        "effective_start_date", "effective_end_date", start, end
    )
    licensed_df = filter_current_versions(charges).filter(
        is_recurring() & F.col("license_md5").isNotNull()
    )
    return licensed_df.withColumn("month", F.explode(months))


def explode_by_license(rows: DataFrame) -> DataFrame:
    """Explode charges or pings into one row per non-null license hash, in the column ``license``.

    This allows an equi-join on either hash; an OR condition would need a nested loop join.
    """
    prefixed_hashes = [F.concat(F.lit(f"{name}:"), name) for name in LICENSE_COLUMNS]
    return (
        rows.withColumn("license", F.explode(F.array(*prefixed_hashes)))
        .filter(F.col("license").isNotNull())
        .drop(*LICENSE_COLUMNS)
    )


def get_account_licenses(charges: DataFrame) -> DataFrame:
    """Return the distinct non-null ``license`` and ``account_id`` pairs in the charges."""
    return (
        explode_by_license(charges).select("license", "account_id").dropna().distinct()
    )


def with_licensed_subscription(
    pings: DataFrame, charges: DataFrame, *join_keys: str
) -> DataFrame:
    """Return the pings that match a charge on a license hash and any additional ``join_keys``.

    Each ping gets the minimum ``subscription_name`` among its matching charges.
    """
    for hash_col in LICENSE_COLUMNS:
        subscriptions = charges.groupBy(*join_keys, hash_col).agg(
            F.min("subscription_name").alias(f"{hash_col}_holder")
        )
        pings = lookup(pings, subscriptions, [*join_keys, hash_col])
    candidate_cols = [f"{hash_col}_holder" for hash_col in LICENSE_COLUMNS]
    return (
        pings.withColumn("subscription_name", F.least(*candidate_cols))
        .filter(F.col("subscription_name").isNotNull())
        .drop(*candidate_cols)
    )
