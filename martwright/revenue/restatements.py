"""Point-in-time ARR at each month-end close, reconstructed from subscription versions.

Late bookings and backdated amendments change historical months. Comparing as-reported ARR with
current billing data explains why a published figure has changed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import month_of
from martwright.functions.numbers import sum_if
from martwright.operators.joins import lookup
from martwright.revenue.renewals import VERSION_KEY
from martwright.sources.raw import RawTables
from martwright.staging import billing


def get_month_end_versions(charges: DataFrame) -> DataFrame:
    """Return the range of months in which each version was the latest at month end.

    ``current_from`` and ``current_until`` are inclusive. A version is complete once its last
    charge is booked.
    """
    subscription_window = Window.partitionBy("subscription_name").orderBy(
        "current_from"
    )
    return (
        billing.exclude_drafts(charges)
        .groupBy(*VERSION_KEY)
        .agg(month_of(F.max("created_at")).alias("current_from"))
        .groupBy("subscription_name", "current_from")
        .agg(F.max("subscription_version").alias("subscription_version"))
        .withColumn("newest", F.max("subscription_version").over(subscription_window))
        .filter(F.col("subscription_version") == F.col("newest"))
        .withColumn(
            "current_until",
            F.add_months(F.lead("current_from").over(subscription_window), -1),
        )
        .drop("newest")
    )


def compute_restated_arr(charges: DataFrame, as_of: date) -> DataFrame:
    """Compute as-reported ARR, current ARR and their difference per subscription and month."""
    mrr_charges = billing.exclude_drafts(charges).filter(
        billing.is_recurring() & (F.col("mrr") != 0)
    )
    revenue_spans = billing.with_revenue_span(mrr_charges, as_of)
    reported_spans = lookup(
        revenue_spans, get_month_end_versions(charges), VERSION_KEY, "inner"
    ).withColumns(
        {
            "first_month": F.greatest("first_month", "current_from"),
            "last_month": F.least("last_month", "current_until"),
        }
    )
    combined_spans = reported_spans.unionByName(
        billing.filter_current_versions(revenue_spans), allowMissingColumns=True
    )
    is_as_reported = F.col("current_from").isNotNull()
    return (
        billing.explode_by_month(combined_spans)
        .groupBy("subscription_name", "arr_month")
        .agg(
            billing.annualize(sum_if(is_as_reported, "mrr")).alias("reported_arr"),
            billing.annualize(sum_if(~is_as_reported, "mrr")).alias("current_arr"),
        )
        .withColumn("restatement", F.col("current_arr") - F.col("reported_arr"))
    )


def arr_restatements(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each subscription's ARR as reported at month-end close with its restated value."""
    return compute_restated_arr(
        RawTables(spark, data_dir)["subscription_charges"], as_of
    )
