"""Discount analysis comparing invoiced prices with list prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_of
from martwright.functions.numbers import safe_divide
from martwright.operators.joins import flag_key_exists
from martwright.sources.raw import RawTables
from martwright.staging import billing


def compute_discounts(charges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute revenue per seat and discount rate by subscription, tier and start month.

    Education plans and accounts missing from the CRM would distort averages. They are flagged
    ``is_excluded`` rather than dropped, so that totals still reconcile with billing.
    """
    invoiced_charges = (
        billing.filter_current_versions(charges)
        .filter(billing.is_recurring() & (F.col("mrr") != 0) & (F.col("quantity") > 0))
        .dropna(subset=["invoice_number", "effective_start_date", "list_price"])
    )
    non_deleted_accounts = accounts.filter(~F.col("is_deleted")).select("account_id")
    is_excluded = F.col("rate_plan_name").contains("EDU") | ~F.col("has_account")
    arr = billing.total_arr()
    seats = billing.total_seats()
    list_arr = billing.annualize(F.sum(F.col("list_price") * F.col("quantity")))
    return (
        flag_key_exists(
            invoiced_charges, "account_id", non_deleted_accounts, "has_account"
        )
        .withColumn("start_month", month_of("effective_start_date"))
        .groupBy("subscription_name", "product_tier", "start_month")
        .agg(
            arr.alias("arr"),
            seats.alias("quantity"),
            list_arr.alias("list_arr"),
            safe_divide(arr, seats).alias("arpu"),
            safe_divide(list_arr - arr, list_arr).alias("discount_share"),
            F.bool_or(is_excluded).alias("is_excluded"),
        )
    )


def discount_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare invoiced revenue per seat with list prices."""
    raw = RawTables(spark, data_dir)
    return compute_discounts(raw["subscription_charges"], raw["crm_accounts"])
