"""Month-over-month ARR movements and their breakdown by seats, price and tier."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import month_start
from martwright.functions.numbers import (
    divide_money,
    to_money,
    zero_if_null,
    divide_and_round,
)
from martwright.functions.rules import first_match
from martwright.operators.periods import fill_missing_months
from martwright.sources.raw import RawTables
from martwright.staging import billing

GRAINS = {
    "parent": ("parent_id",),
    "parent_product": ("parent_id", "product_tier"),
    "subscription": ("subscription_name",),
    "subscription_product": ("subscription_name", "product_tier"),
}
MEASURES = ("arr", "quantity", "rank")


def compute_monthly_balances(
    reportable_charges: DataFrame, keys: Sequence[str], as_of: date
) -> DataFrame:
    """Compute monthly opening (``beg_``) and closing (``end_``) ARR, seats and highest tier rank.

    Each key's series is gap-filled through one month after its last revenue, so churn has a row.
    """
    monthly_totals = (
        billing.explode_by_month(
            reportable_charges.withColumn("rank", billing.tier_rank())
        )
        .groupBy(*keys, "arr_month")
        .agg(
            billing.total_arr().alias("arr"),
            billing.total_seats().alias("quantity"),
            F.max("rank").alias("rank"),
        )
    )
    churn_month = F.least(F.add_months("arr_month", 1), F.lit(month_start(as_of, -1)))
    month_window = Window.partitionBy(*keys).orderBy("arr_month")
    return fill_missing_months(
        monthly_totals, keys, "arr_month", through=churn_month
    ).select(
        *keys,
        "arr_month",
        (F.row_number().over(month_window) == 1).alias("is_first"),
        *[
            zero_if_null(F.lag(name).over(month_window)).alias(f"beg_{name}")
            for name in MEASURES
        ],
        *[zero_if_null(name).alias(f"end_{name}") for name in MEASURES],
    )


def compute_arr_deltas(
    charges: DataFrame, accounts: DataFrame, grain: str, as_of: date
) -> DataFrame:
    """Classify each month's change in ARR at one of the ``GRAINS``."""
    keys = GRAINS[grain]
    reportable_charges = billing.get_reportable_charges(charges, as_of)
    if "parent_id" in keys:
        reportable_charges = billing.with_parent_id(
            reportable_charges, accounts
        ).filter(F.col("parent_id").isNotNull())
    beg_arr = F.col("beg_arr")
    end_arr = F.col("end_arr")
    change_type = first_match(
        [
            (F.col("is_first"), "New"),
            ((end_arr == 0) & (beg_arr > 0), "Churn"),
            ((end_arr > 0) & (end_arr < beg_arr), "Contraction"),
            (end_arr > beg_arr, "Expansion"),
            (end_arr == beg_arr, "No Impact"),
        ]
    )
    return compute_monthly_balances(reportable_charges, keys, as_of).select(
        *keys,
        "arr_month",
        "beg_arr",
        "end_arr",
        "beg_quantity",
        "end_quantity",
        change_type.alias("change_type"),
    )


def decompose_arr_changes(balances: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose each month's ARR change into seat, price and product tier effects.

    Seat changes are valued at the opening price. The change in price per seat is multiplied by
    the closing seat count and attributed to the tier effect if the tier also changed. Each amount
    is computed over a common denominator so it is rounded only once.
    """
    beg_seats = F.col("beg_quantity")
    end_seats = F.col("end_quantity")
    beg_cents, end_cents = (
        (F.col(f"{prefix}_arr") * 100).cast("decimal(38,0)")
        for prefix in ("beg", "end")
    )
    seat_delta = end_seats - beg_seats
    seat_effect = first_match(
        [((seat_delta == 0) | (beg_seats < 0), 0), (beg_seats == 0, F.col("end_arr"))],
        default=divide_money(F.col("beg_arr") * seat_delta, beg_seats),
    )
    price_gap = F.when(end_seats != 0, end_cents * beg_seats - beg_cents * end_seats)
    price_per_seat_change = zero_if_null(
        to_money(divide_and_round("price_gap", beg_seats * end_seats) / 100)
    )
    price_effect = zero_if_null(
        to_money(divide_and_round("price_gap", beg_seats) / 100)
    )
    tier_changed = F.col("beg_rank") != F.col("end_rank")
    return (
        balances.withColumn("price_gap", price_gap)
        .withColumn("price_effect", price_effect)
        .select(
            *keys,
            "arr_month",
            seat_delta.alias("seat_change_quantity"),
            to_money(seat_effect).alias("seat_change_arr"),
            price_per_seat_change.alias("price_per_seat_change"),
            zero_if_null(F.when(tier_changed, F.col("price_effect"))).alias(
                "tier_change_arr"
            ),
            zero_if_null(F.when(~tier_changed, F.col("price_effect"))).alias(
                "price_change_arr"
            ),
        )
    )


def arr_delta_parent_month(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    grain: str = "parent",
) -> DataFrame:
    """Classify monthly ARR changes per parent account as new, expansion, contraction or churn."""
    raw = RawTables(spark, data_dir)
    return compute_arr_deltas(
        raw["subscription_charges"], raw["crm_accounts"], grain, as_of
    )


def arr_change_reasons(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Attribute each subscription's monthly ARR change to seats, price and tier."""
    reportable_charges = billing.get_reportable_charges(
        RawTables(spark, data_dir)["subscription_charges"], as_of
    )
    keys = GRAINS["subscription"]
    return decompose_arr_changes(
        compute_monthly_balances(reportable_charges, keys, as_of), keys
    )
