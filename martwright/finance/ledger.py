"""Reports on the general ledger and its sub-ledgers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import (
    count_unit_boundaries,
    month_start,
    month_sequence,
)
from martwright.functions.numbers import to_money, zero_if_null
from martwright.functions.rules import bucketize_inclusive, decode
from martwright.functions.text import join_array
from martwright.operators.ordered import cumulative_window
from martwright.operators.periods import fill_missing_months
from martwright.session import materialize

LEDGER_ACCOUNT = ["subsidiary_id", "account_code"]
GRACE_DAYS = 30
# Invoice aging buckets, keyed by their inclusive upper bound in days overdue.
AGING_BUCKETS = {60: "2: 30-60", 90: "3: 61-90"}
OLDEST_AGING_BUCKET = "4: >90"


def build_balance_sheet(lines_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Compute monthly activity and balance from each account's first period to the ledger's last.

    ``lines_df`` has ``subsidiary_id``, ``account_code``, the account's ``rate_type``,
    ``period_month`` and ``amount``. ``rates_df`` has ``current_rate``, ``average_rate`` and
    ``historical_rate`` per subsidiary and period. Accounts with the 'current' rate type are fully
    revalued each period; other accounts convert each line at its posting period's rate.
    """
    account_keys = [*LEDGER_ACCOUNT, "rate_type"]
    activity_df = materialize(
        lines_df.groupBy(*account_keys, "period_month").agg(
            F.sum("amount").alias("activity")
        )
    )
    last_period = activity_df.agg(F.max("period_month")).scalar()
    balance_window = cumulative_window(account_keys, ["period_month"])
    activity = zero_if_null("activity")
    posting_rate = decode(
        "rate_type", {"average": F.col("average_rate")}, F.col("historical_rate")
    )
    converted_balance = F.when(
        F.col("rate_type") == "current",
        F.sum(activity).over(balance_window) * F.col("current_rate"),
    ).otherwise(F.sum(activity * posting_rate).over(balance_window))
    return (
        fill_missing_months(
            activity_df, account_keys, "period_month", through=last_period
        )
        .join(rates_df, ["subsidiary_id", "period_month"], "left")
        .select(
            *LEDGER_ACCOUNT,
            "period_month",
            activity.alias("activity"),
            F.sum(activity).over(balance_window).alias("balance"),
            converted_balance.alias("converted_balance"),
        )
    )


def compute_scheduled_revenue(schedule_df: DataFrame, as_of: date) -> DataFrame:
    """For each closed month, sum the revenue booked to date for that month and each later one.

    ``schedule_df`` has one row per charge and ``revenue_month``, with ``product_tier``,
    ``booked_month`` and ``amount``. Rows are aggregated before being exploded by as-of month.
    """
    last_as_of_month = F.least("revenue_month", F.lit(month_start(as_of, -1)))
    return (
        schedule_df.groupBy("product_tier", "booked_month", "revenue_month")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("amount"))
        .withColumn(
            "as_of_month", F.explode(month_sequence("booked_month", last_as_of_month))
        )
        .groupBy("product_tier", "as_of_month", "revenue_month")
        .agg(
            count_unit_boundaries("month", "as_of_month", "revenue_month").alias(
                "months_ahead"
            ),
            F.sum("lines").alias("line_count"),
            to_money(F.sum("amount")).alias("amount"),
        )
    )


def age_receivables(
    invoices_df: DataFrame, customers_df: DataFrame, as_of: date
) -> DataFrame:
    """Sum overdue amounts per customer and aging bucket, and list each customer's overdue invoices.

    ``invoices_df`` holds open invoices, with ``customer_id``, ``invoice_number``, ``amount`` and
    ``due_date``. Each customer's full list of overdue invoice numbers must fit in a single row.
    """
    days_overdue = F.datediff(F.lit(as_of), "due_date")
    invoice_numbers = join_array(
        F.sort_array(F.flatten(F.collect_list("numbers"))), ", "
    )
    buckets = F.collect_list(F.struct("day_range", "invoice_count", "open_amount"))
    output_columns = ["customer_name", "invoice_count", "open_amount", "open_invoices"]
    return (
        invoices_df.filter(days_overdue > GRACE_DAYS)
        .groupBy(
            "customer_id",
            bucketize_inclusive(days_overdue, AGING_BUCKETS, OLDEST_AGING_BUCKET).alias(
                "day_range"
            ),
        )
        .agg(
            F.count("*").alias("invoice_count"),
            zero_if_null(F.sum("amount")).alias("open_amount"),
            F.collect_list("invoice_number").alias("numbers"),
        )
        .groupBy("customer_id")
        .agg(buckets.alias("bands"), invoice_numbers.alias("open_invoices"))
        .join(customers_df.select("customer_id", "customer_name"), "customer_id")
        .select("*", F.inline("bands"))
        .select("customer_id", "day_range", *output_columns)
    )
