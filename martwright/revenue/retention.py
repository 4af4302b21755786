"""Twelve-month revenue retention: how much of a month's revenue is retained a year later.

Net retention includes expansion. Gross retention is capped at the original revenue.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import month_index, month_of, month_start
from martwright.functions.numbers import to_money, zero_if_null, safe_divide
from martwright.functions.rules import decode, first_match
from martwright.operators.hierarchy import compute_transitive_closure
from martwright.operators.joins import lookup
from martwright.revenue.lineage import build_slug_edges, subscription_slug
from martwright.sources.raw import RawTables
from martwright.staging import billing

RETENTION_PERIOD_MONTHS = 12


def gross_retention(original_revenue: Column, net_retention: Column) -> Column:
    """Return retained revenue, excluding expansion."""
    return zero_if_null(
        F.when(net_retention > 0, F.least(original_revenue, net_retention))
    )


def retention_type(original_revenue: Column, net_retention: Column) -> Column:
    """Classify the retention outcome by comparing net retention with the original revenue."""
    return first_match(
        [
            ((net_retention == 0) & (original_revenue > 0), "Cancelled"),
            ((net_retention > 0) & (net_retention < original_revenue), "Downgraded"),
            (net_retention > original_revenue, "Upgraded"),
            (net_retention == original_revenue, "Maintained"),
        ],
        default="Other",
    )


def _with_retention_month(monthly_totals: DataFrame, as_of: date) -> DataFrame:
    """Add ``retention_month``, a year after ``arr_month``, and keep rows where it is closed."""
    return monthly_totals.withColumn(
        "retention_month", F.add_months("arr_month", RETENTION_PERIOD_MONTHS)
    ).filter(F.col("retention_month") < F.lit(month_start(as_of)))


def _with_next_year_measures(
    monthly_totals: DataFrame, key: str, measures: Sequence[str], as_of: date
) -> DataFrame:
    """Add each key's retention-month measures as ``later``; a window frame avoids a self-join."""
    next_year_window = (
        Window.partitionBy(key)
        .orderBy(month_index("arr_month"))
        .rangeBetween(RETENTION_PERIOD_MONTHS, RETENTION_PERIOD_MONTHS)
    )
    with_next_year = monthly_totals.withColumn(
        "later", F.first(F.struct(*measures)).over(next_year_window)
    )
    return _with_retention_month(with_next_year, as_of)


def family_retention(charges: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly retention per parent account, with its last and next renewal at ``as_of``."""
    renewal_month = month_of("term_end_date")
    is_upcoming = renewal_month >= F.lit(month_start(as_of))
    reportable_charges = billing.with_parent_id(
        billing.get_reportable_charges(charges, as_of), accounts
    ).withColumns(
        {
            "ahead": F.when(is_upcoming, renewal_month),
            "behind": F.when(~is_upcoming, renewal_month),
        }
    )
    parent_window = Window.partitionBy("parent_id")
    monthly_totals = (
        billing.explode_by_month(
            reportable_charges.filter(F.col("parent_id").isNotNull())
        )
        .groupBy("parent_id", "arr_month")
        .agg(
            billing.total_arr().alias("arr"),
            billing.total_seats().alias("seats"),
            F.min(F.min("ahead")).over(parent_window).alias("next_renewal_month"),
            F.max(F.max("behind")).over(parent_window).alias("last_renewal_month"),
        )
    )
    original_arr = F.col("arr")
    net_retention = zero_if_null("later.arr")
    return _with_next_year_measures(
        monthly_totals, "parent_id", ["arr", "seats"], as_of
    ).select(
        "parent_id",
        "retention_month",
        original_arr.alias("prior_year_arr"),
        net_retention.alias("net_retention_arr"),
        gross_retention(original_arr, net_retention).alias("gross_retention_arr"),
        (zero_if_null("later.seats") - F.col("seats")).alias("seat_change"),
        retention_type(original_arr, net_retention).alias("retention_type"),
        "next_renewal_month",
        "last_renewal_month",
    )


def compute_lineage_retention(charges: DataFrame, as_of: date) -> DataFrame:
    """Compute monthly retention per subscription, including the MRR of all its renewals."""
    reportable_charges = billing.get_reportable_charges(charges, as_of).select(
        "*", subscription_slug()
    )
    monthly_totals = (
        billing.explode_by_month(reportable_charges)
        .groupBy("subscription_slug", "arr_month")
        .agg(F.sum("mrr").alias("mrr"))
    )
    subscription_mrr = monthly_totals.toDF("target", "retention_month", "mrr")
    renewal_mrr = lookup(
        compute_transitive_closure(build_slug_edges(charges)),
        subscription_mrr,
        "target",
        "inner",
    )
    lineage_mrr = (
        renewal_mrr.select(
            F.col("source").alias("subscription_slug"), "retention_month", "mrr"
        )
        .union(subscription_mrr)
        .groupBy("subscription_slug", "retention_month")
        .agg(F.sum("mrr").alias("lineage_mrr"))
    )
    original_mrr = to_money("mrr")
    net_retention = to_money(zero_if_null("lineage_mrr"))
    return (
        _with_retention_month(monthly_totals, as_of)
        .join(lineage_mrr, ["subscription_slug", "retention_month"], "left")
        .select(
            "subscription_slug",
            "retention_month",
            original_mrr.alias("original_mrr"),
            net_retention.alias("net_retention_mrr"),
            gross_retention(original_mrr, net_retention).alias("gross_retention_mrr"),
            retention_type(original_mrr, net_retention).alias("churn_type"),
        )
    )


def classify_retention_reasons(charges: DataFrame, as_of: date) -> DataFrame:
    """Attribute year-over-year MRR changes to products, seats or price, per account and month."""
    reportable_charges = billing.get_reportable_charges(charges, as_of).filter(
        F.col("account_id").isNotNull()
    )
    monthly_totals = (
        billing.explode_by_month(
            reportable_charges.withColumn("rank", billing.tier_rank())
        )
        .groupBy("account_id", "arr_month")
        .agg(
            to_money(F.sum("mrr")).alias("mrr"),
            billing.total_seats().alias("seats"),
            F.max("rank").alias("rank"),
            F.sort_array(F.collect_set("product_tier")).alias("products"),
        )
    )
    mrr = F.col("mrr")
    next_year_mrr = zero_if_null("later.mrr")
    price_change = safe_divide("later.mrr", "later.seats") - safe_divide("mrr", "seats")
    trends = {
        "mrr_trend": F.signum(next_year_mrr - mrr),
        "seat_trend": F.signum(F.col("later.seats") - F.col("seats")),
        "rank_trend": F.signum(F.col("later.rank") - F.col("rank")),
        "price_trend": F.signum(
            next_year_mrr * F.col("seats") - mrr * F.col("later.seats")
        ),
    }
    cancelled_rule = ((next_year_mrr == 0) & (mrr > 0), "Cancelled")
    plan_change = first_match(
        [cancelled_rule, (F.least("rank", "later.rank") == 0, "Not Valid")],
        default=decode(
            "rank_trend", {-1: "Downgraded", 0: "Maintained", 1: "Upgraded"}
        ),
    )
    seat_change = first_match(
        [cancelled_rule],
        default=decode(
            "seat_trend", {-1: "Contraction", 0: "Maintained", 1: "Expansion"}
        ),
    )
    return (
        _with_next_year_measures(
            monthly_totals, "account_id", ["mrr", "seats", "rank", "products"], as_of
        )
        .withColumns(trends)
        .select(
            "account_id",
            "retention_month",
            mrr.alias("original_mrr"),
            next_year_mrr.alias("net_retention_mrr"),
            retention_type(mrr, next_year_mrr).alias("retention_type"),
            F.coalesce(
                _retention_reason(), first_match([cancelled_rule], "Unknown")
            ).alias("retention_reason"),
            plan_change.alias("plan_change"),
            seat_change.alias("seat_change"),
            price_change.alias("price_per_seat_change"),
        )
    )


def _retention_reason() -> Column:
    """Attribute the MRR change to seats, price or products; return null if no rule matches."""

    def matches_mrr_trend(trend_col: str) -> Column:
        return F.col(trend_col) * F.col("mrr_trend") > 0

    same_products_reason = first_match(
        [
            (
                matches_mrr_trend("seat_trend") & matches_mrr_trend("price_trend"),
                "Price and Seats",
            ),
            (matches_mrr_trend("seat_trend"), "Seats"),
            (F.col("mrr_trend") != 0, "Price"),
        ]
    )
    changed_products_reason = first_match(
        [
            (F.col("seat_trend") != 0, "Product and Seats"),
            (F.col("rank_trend") * F.col("mrr_trend") < 0, "Price"),
        ],
        default="Product",
    )
    has_same_products = F.col("products") == F.col("later.products")
    return decode(
        has_same_products, {True: same_products_reason, False: changed_products_reason}
    )


def parent_account_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute net and gross twelve-month revenue retention per parent account."""
    raw = RawTables(spark, data_dir)
    return family_retention(raw["subscription_charges"], raw["crm_accounts"], as_of)


def subscription_lineage_retention(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute twelve-month revenue retention per subscription across its renewal lineage."""
    return compute_lineage_retention(
        RawTables(spark, data_dir)["subscription_charges"], as_of
    )


def account_retention_reasons(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Attribute each account's year-over-year revenue change to products, seats and price."""
    return classify_retention_reasons(
        RawTables(spark, data_dir)["subscription_charges"], as_of
    )
