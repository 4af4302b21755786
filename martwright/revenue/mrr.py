"""Monthly recurring revenue per charge, and its roll-up per account."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import count_unit_boundaries, date_id
from martwright.functions.keys import surrogate_key
from martwright.functions.numbers import divide_money, sum_if
from martwright.functions.rules import bucketize_inclusive
from martwright.functions.text import join_array
from martwright.quality.checks import require_key
from martwright.session import repartition_by_range
from martwright.sources.raw import RawTables
from martwright.sources.tables import Table, Warehouse
from martwright.staging import billing

# Inclusive upper bounds of ARR bands 1 to 11. Band 0 is negative ARR; band 12 is above the last.
ARR_BAND_BOUNDS = (
    250,
    500,
    1000,
    2500,
    5000,
    10_000,
    25_000,
    50_000,
    100_000,
    500_000,
    1_000_000,
)


def _split_and_cluster_by_year(revenue_spans: DataFrame) -> DataFrame:
    """Split spans by calendar year and range-partition them so exploded months need no shuffle."""
    year = F.col("year")
    years = F.sequence(
        F.trunc("first_month", "year"), "last_month", F.expr("INTERVAL 1 YEAR")
    )
    clipped_bounds = {
        "first_month": F.greatest("first_month", year),
        "last_month": F.least("last_month", F.add_months(year, 11)),
    }
    yearly_spans = revenue_spans.withColumn("year", F.explode(years)).withColumns(
        clipped_bounds
    )
    return repartition_by_range(yearly_spans, year, "charge_id")


def charge_months(charges: DataFrame, as_of: date) -> DataFrame:
    """Explode recurring charges and true-ups into one row per closed revenue month.

    A true-up bills seats that were used without a licence. Its amount is allocated evenly across
    the months it covers, and it adds no seats.
    """
    is_true_up = (F.col("product_tier") == "Trueup") & ~billing.is_recurring()
    months_covered = count_unit_boundaries(
        "month", "effective_start_date", "effective_end_date"
    )
    mrr = F.when(is_true_up, divide_money("tcv", months_covered)).when(
        billing.is_recurring() & (F.col("mrr") != 0), F.col("mrr")
    )
    seats = F.when(is_true_up, 0).otherwise(F.col("quantity"))
    mrr_charges = (
        billing.exclude_drafts(charges)
        .withColumns({"mrr": mrr.cast("decimal(18,2)"), "quantity": seats})
        .filter(F.col("mrr").isNotNull())
    )
    yearly_spans = _split_and_cluster_by_year(
        billing.with_revenue_span(mrr_charges, as_of)
    )
    return billing.explode_by_month(yearly_spans, "mrr_month").select(
        "charge_id",
        "mrr_month",
        surrogate_key(date_id("mrr_month"), "charge_id").alias("mrr_id"),
        "subscription_name",
        "subscription_status",
        "account_id",
        "quantity",
        "mrr",
        billing.annualize("mrr").alias("arr"),
    )


def publish_mrr_fact(charges: DataFrame, fact_table: Table, as_of: date) -> DataFrame:
    """Validate the billing source and rebuild the fact table; a failed check leaves it unchanged."""
    require_key(charges, ["charge_id"], "subscription_charges")
    audit = partial(require_key, key=["mrr_id"], table="the MRR fact")
    return (
        fact_table.preclustered()
        .replace(charge_months(charges, as_of), audit=audit)
        .read()
    )


def account_arr(charges: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """Aggregate monthly ARR per known account, with delivery type totals, cohort age and band."""
    is_self_managed = ~billing.is_hosted() & F.lower("rate_plan_name").contains(
        "self-managed"
    )
    delivery_flags = {
        "saas_arr": billing.is_hosted(),
        "self_managed_arr": is_self_managed,
        "other_arr": ~billing.is_hosted() & ~is_self_managed,
    }
    # collect_set is slow, so pre-aggregate the sums and run it after a single shuffle by account.
    monthly_totals = (
        billing.explode_by_month(
            billing.get_reportable_charges(charges, as_of).withColumns(delivery_flags)
        )
        .groupBy("account_id", "arr_month", "product_tier", *delivery_flags)
        .agg(F.sum("mrr").alias("mrr"), F.sum("quantity").alias("quantity"))
        .repartition("account_id")
        .groupBy("account_id", "arr_month")
        .agg(
            billing.total_arr().alias("arr"),
            *[
                billing.annualize(sum_if(F.col(name), "mrr")).alias(name)
                for name in delivery_flags
            ],
            billing.total_seats().alias("quantity"),
            join_array(F.sort_array(F.collect_set("product_tier"))).alias(
                "product_tiers"
            ),
        )
    )
    cohort_month = F.min("arr_month").over(Window.partitionBy("account_id"))
    bands = {
        bound: band_number for band_number, bound in enumerate(ARR_BAND_BOUNDS, start=1)
    }
    band = F.when(F.col("arr") < 0, 0).otherwise(
        bucketize_inclusive("arr", bands, len(bands) + 1)
    )
    return monthly_totals.join(accounts, "account_id").select(
        "arr_month",
        "account_id",
        F.col("ultimate_parent_account_id").alias("parent_id"),
        "arr",
        *delivery_flags,
        "quantity",
        "product_tiers",
        count_unit_boundaries("month", cohort_month, "arr_month").alias(
            "months_since_cohort_start"
        ),
        band.alias("arr_band"),
    )


def mrr_fact(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Build and validate the fact table of recurring revenue per charge and month."""
    fact_table = Warehouse(spark, warehouse).table("mrr_fact", partition_by="mrr_month")
    return publish_mrr_fact(
        RawTables(spark, data_dir)["subscription_charges"], fact_table, as_of
    )


def arr_mart(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report annual recurring revenue per account and month."""
    raw = RawTables(spark, data_dir)
    return account_arr(raw["subscription_charges"], raw["crm_accounts"], as_of)
