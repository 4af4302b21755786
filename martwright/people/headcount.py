"""Headcount and employee retention per month, overall and by breakout."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_of, month_sequence
from martwright.functions.numbers import zero_if_null, safe_divide
from martwright.operators.joins import lookup
from martwright.operators.ordered import cumulative_window
from martwright.session import materialize

GROUP_KEY = ["breakout", "breakout_value"]
# Headcounts of smaller groups are suppressed because they could identify individuals.
MIN_REPORTED_GROUP_SIZE = 4
ROLLING_MONTHS = 12


def _compute_monthly_headcount_changes(
    employees: DataFrame, breakout_cols: Sequence[str], first_month: date
) -> DataFrame:
    """Count the hires and separations affecting opening and closing headcount per group and month.

    Employees still count on the day they leave. Earlier changes are attributed to ``first_month``.
    """
    separation_month = month_of("left_on")
    effective_months = {
        "in_at_start": F.add_months(month_of(F.date_sub("hired_on", 1)), 1),
        "out_at_start": F.add_months(separation_month, 1),
        "in_at_end": month_of("hired_on"),
        "out_at_end": month_of(F.date_add("left_on", 1)),
        "separations": F.when(separation_month >= first_month, separation_month),
    }
    breakout_values = [
        F.coalesce(name, F.lit("Unknown")).alias(name) for name in breakout_cols
    ]
    return (
        employees.withColumns(effective_months)
        .unpivot(
            list(effective_months),
            [F.lit("all").alias("all"), *breakout_values],
            *GROUP_KEY,
        )
        .unpivot(GROUP_KEY, list(effective_months), "move", "month")
        .filter(F.col("month").isNotNull())
        .groupBy(
            *GROUP_KEY, F.greatest("month", F.lit(first_month)).alias("report_month")
        )
        .agg(
            *[
                F.count_if(F.col("move") == change).alias(change)
                for change in effective_months
            ]
        )
    )


def rolling_headcount(
    employees: DataFrame,
    breakout_cols: Sequence[str],
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Compute headcount per group and month, with rolling 12-month separations and retention.

    ``employees`` has ``hired_on``, ``left_on`` (null while employed) and the string columns in
    ``breakout_cols``. Headcounts are running sums of changes, which avoids exploding each employee
    into one row per month.
    """
    changes = materialize(
        _compute_monthly_headcount_changes(employees, breakout_cols, first_month)
    )
    months = F.explode(month_sequence(F.lit(first_month), F.lit(last_month)))
    running_window = cumulative_window(GROUP_KEY, ["report_month"])
    trailing_window = running_window.rowsBetween(1 - ROLLING_MONTHS, Window.currentRow)
    headcounts = {
        boundary: zero_if_null(
            F.sum(F.col(f"in_{boundary}") - F.col(f"out_{boundary}")).over(
                running_window
            )
        )
        for boundary in ("at_start", "at_end")
    }
    rolling_metrics = {
        "rolling_headcount": F.avg((F.col("at_start") + F.col("at_end")) / 2).over(
            trailing_window
        ),
        "rolling_separations": zero_if_null(F.sum("separations").over(trailing_window)),
    }
    monthly_metrics = (
        changes.select(GROUP_KEY)
        .distinct()
        .withColumn("report_month", months)
        .join(changes, [*GROUP_KEY, "report_month"], "left")
        .withColumns(headcounts)
        .withColumns(rolling_metrics)
    )
    is_overall = F.col("breakout") == "all"
    totals = monthly_metrics.filter(is_overall).select(
        "report_month", F.col("at_end").alias("total")
    )
    reported_headcount = F.when(
        is_overall | (F.col("at_end") >= MIN_REPORTED_GROUP_SIZE), F.col("at_end")
    )
    retention = 1 - safe_divide("rolling_separations", "rolling_headcount")
    return lookup(monthly_metrics, totals, "report_month").select(
        *GROUP_KEY,
        "report_month",
        reported_headcount.alias("headcount_end"),
        safe_divide(reported_headcount, "total").alias("share_of_total"),
        *rolling_metrics,
        F.when(retention >= 0, retention).alias("retention"),
    )
