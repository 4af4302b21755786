"""Daily targets and ramp status for sales reps."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import (
    days_in_month,
    date_sequence,
    fiscal_quarter_start,
    fiscal_year,
    month_sequence,
    week_of,
)
from martwright.functions.numbers import to_money, zero_if_null, safe_divide
from martwright.operators.ordered import cumulative_window
from martwright.session import repartition_by_keys

# Reps who start before this day of the month get one extra month to ramp up; the rest get two.
LATE_START_DAY = 14


def allocate_daily_targets(
    targets: DataFrame, key: str, first_month: date
) -> DataFrame:
    """Allocate sparse monthly targets to days, with WTD, MTD, QTD and YTD running totals.

    ``targets`` holds at most one ``monthly_target`` per key and ``target_month``. Each target is
    backfilled to the month after the key's previous target, or to ``first_month`` if there is none.
    """
    previous_month = F.lag("target_month").over(
        Window.partitionBy(key).orderBy("target_month")
    )
    daily_targets = (
        repartition_by_keys(targets, key)
        .withColumn(
            "applies_from",
            F.coalesce(F.add_months(previous_month, 1), F.lit(first_month)),
        )
        .withColumn("month", F.explode(month_sequence("applies_from", "target_month")))
        .withColumn(
            "target_date", F.explode(date_sequence("month", F.last_day("month")))
        )
        .withColumn(
            "daily_target", safe_divide("monthly_target", days_in_month("month"))
        )
    )

    def running_total(period: Column) -> Column:
        return F.sum("daily_target").over(
            cumulative_window([key, period], ["target_date"])
        )

    elapsed_fraction = F.dayofmonth("target_date") / days_in_month("month")
    return daily_targets.select(
        key,
        "target_date",
        to_money("monthly_target").alias("monthly_target"),
        "daily_target",
        running_total(week_of("target_date")).alias("wtd_target"),
        (F.col("monthly_target").cast("double") * elapsed_fraction).alias("mtd_target"),
        running_total(fiscal_quarter_start("month")).alias("qtd_target"),
        running_total(fiscal_year("month")).alias("ytd_target"),
    )


def build_daily_ramp_status(reps: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each rep's ramp status and count of distinct deals touched per day of their tenure.

    ``reps`` has ``owner_id``, ``started_on`` and ``left_on``; ``activity`` has ``owner_id``,
    ``report_date`` and ``opportunity_id``.
    """
    extra_months = F.when(F.dayofmonth("started_on") < LATE_START_DAY, 1).otherwise(2)
    ramp_end = F.last_day(F.add_months("started_on", extra_months))
    deal_counts = activity.groupBy("owner_id", "report_date").agg(
        F.count_distinct("opportunity_id").alias("deals")
    )
    status = F.when(F.col("report_date") <= ramp_end, "Ramping").otherwise("Active")
    return (
        repartition_by_keys(reps, "owner_id")
        .withColumn("report_date", F.explode(date_sequence("started_on", "left_on")))
        .join(deal_counts, ["owner_id", "report_date"], "left")
        .select(
            "owner_id",
            "report_date",
            ramp_end.alias("ramp_end_date"),
            status.alias("ramp_status"),
            zero_if_null("deals").alias("deals_touched"),
        )
    )
