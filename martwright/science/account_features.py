"""Point-in-time account features for a base month, with labels from subsequent revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.dates import (
    count_unit_boundaries,
    month_index,
    month_start,
    timestamp_literal,
)
from martwright.functions.numbers import zero_if_null
from martwright.sources.raw import RawTables
from martwright.staging import billing, crm

OUTCOME_MONTHS = 3
EXPANSION_PERCENT = 10
DEFAULT_BASE_MONTH = date(2023, 10, 1)


def month_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-account window from ``start`` to ``end`` months relative to the current row."""
    account_window = Window.partitionBy("account_id").orderBy(month_index("arr_month"))
    return account_window.rangeBetween(start, end)


def build_account_months(charges: DataFrame, last_month: date) -> DataFrame:
    """Aggregate revenue and subscriptions per account and month, using no data from later months.

    The term end is inferred from the subscription's first month and the duration in its plan name.
    End dates would leak the label, because a cancellation overwrites them.
    """
    reportable = billing.get_reportable_charges(charges, month_start(last_month, 1))
    plan_years = F.regexp_extract("rate_plan_name", "([1-9]) Year", 1).try_cast("int")
    first_month = F.min("arr_month").over(
        Window.partitionBy("account_id", "subscription_name")
    )
    return (
        billing.explode_by_month(
            reportable.dropna(subset="account_id").withColumn("years", plan_years)
        )
        .groupBy("account_id", "subscription_name", "arr_month")
        .agg(
            F.sum("mrr").alias("mrr"),
            billing.total_seats().alias("quantity"),
            F.bool_or(F.col("product_tier").eqNullSafe("Ultimate")).alias(
                "has_ultimate"
            ),
            (F.coalesce(F.max("years"), F.lit(1)) * 12).alias("term"),
        )
        .withColumn("age", count_unit_boundaries("month", first_month, "arr_month"))
        .groupBy("account_id", "arr_month")
        .agg(
            billing.total_arr().alias("arr"),
            billing.total_seats().alias("seats"),
            F.count("*").alias("subscription_count"),
            F.bool_or("has_ultimate").alias("has_ultimate"),
            F.min(12 - F.col("age") % 12).alias("months_to_anniversary"),
            F.min(F.col("term") - F.col("age") % F.col("term")).alias(
                "months_to_term_end"
            ),
        )
    )


def history_columns() -> dict[str, Column]:
    """Return expressions for each account month's tenure and prior-year ARR."""
    first_month = F.min("arr_month").over(
        month_range_window(Window.unboundedPreceding, 0)
    )
    return {
        "tenure_months": count_unit_boundaries("month", first_month, "arr_month"),
        "prior_year_arr": zero_if_null(F.max("arr").over(month_range_window(-12, -12))),
    }


def outcome_columns() -> dict[str, Column]:
    """Return label expressions based on the following quarter's ARR; missing months count as 0."""
    future_arrs = [
        zero_if_null(F.max("arr").over(month_range_window(n, n)))
        for n in range(1, OUTCOME_MONTHS + 1)
    ]
    peak_arr = F.greatest(*future_arrs)
    return {
        "future_arr": peak_arr,
        "is_expanded": peak_arr * 100 > F.col("arr") * (100 + EXPANSION_PERCENT),
        "is_contracted": future_arrs[-1] < F.col("arr"),
    }


def aggregate_closed_deals(versions: DataFrame, base_month: date) -> DataFrame:
    """Count won and lost deals per account in the trailing year, as of the base month's end."""
    start = month_start(base_month, -11)
    end = month_start(base_month, 1)
    as_of_versions = versions.filter(F.col("system_modstamp") < timestamp_literal(end))
    return (
        crm.get_non_deleted_deals(as_of_versions)
        .filter((F.col("close_date") >= start) & (F.col("close_date") < end))
        .groupBy("account_id")
        .agg(
            F.count_if(crm.is_won()).alias("won_deals"),
            F.count_if(crm.is_lost()).alias("lost_deals"),
        )
    )


def build_feature_table(
    charges: DataFrame, versions: DataFrame, base_month: date, with_label: bool = True
) -> DataFrame:
    """Build one row per paying account in the base month; use ``with_label=False`` for scoring."""
    last_month = month_start(base_month, OUTCOME_MONTHS if with_label else 0)
    label_cols = ["future_arr", "is_expanded"] if with_label else []
    deal_cols = ["won_deals", "lost_deals"]
    billing_cols = ["arr", "seats", "subscription_count", "has_ultimate"]
    return (
        build_account_months(charges, last_month)
        .withColumns(history_columns() | outcome_columns())
        .filter((F.col("arr_month") == base_month) & (F.col("arr") > 0))
        .join(aggregate_closed_deals(versions, base_month), "account_id", "left")
        .fillna(0, subset=deal_cols)
        .select(
            "account_id", *billing_cols, *history_columns(), *deal_cols, *label_cols
        )
    )


def expansion_features(
    spark: SparkSession,
    data_dir: str,
    base_month: date = DEFAULT_BASE_MONTH,
    scoring: bool = False,
) -> DataFrame:
    """Build account features for a base month, with the expansion label unless ``scoring``."""
    raw = RawTables(spark, data_dir)
    charges = raw["subscription_charges"]
    versions = raw["opportunity_versions"]
    return build_feature_table(charges, versions, base_month, with_label=not scoring)
