"""Promotion rates and raises over a rolling 12-month window."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_of, month_list, month_of, month_sequence
from martwright.functions.numbers import safe_divide
from martwright.operators.ordered import compute_exact_percentiles, with_lag
from martwright.session import materialize_with_metrics

ROLLING_MONTHS = 12
DIVISION_MONTH_KEY = ["division", "report_month"]
# At two small rows each, this many division-month cells fit Spark's default 10 MB broadcast limit.
FEW_CELLS = 50_000


def compute_pay_changes(employees: DataFrame, pay_records: DataFrame) -> DataFrame:
    """Return each pay record's ``month``, ``division`` and relative ``increase`` over prior pay."""
    with_previous_pay = with_lag(
        pay_records,
        "previous_pay",
        "pay",
        keys=["employee_id"],
        order=["effective_at", "record_id"],
        slice_by=date_of("effective_at"),
    )
    pay_changes = with_previous_pay.select(
        "employee_id",
        month_of("effective_at").alias("month"),
        safe_divide(F.col("pay") - F.col("previous_pay"), "previous_pay").alias(
            "increase"
        ),
    )
    return pay_changes.join(
        employees.select("employee_id", "division"), "employee_id"
    ).select("employee_id", "division", "month", "increase")


def _explode_report_months(
    records: DataFrame, first_month: date, max_month: Column
) -> DataFrame:
    """Explode each record into the report months whose rolling 12-month window includes it."""
    start_month = F.greatest("month", F.lit(first_month))
    end_month = F.least(F.add_months("month", ROLLING_MONTHS - 1), max_month)
    return records.withColumn(
        "report_month", F.explode(month_sequence(start_month, end_month))
    )


def _compute_headcounts(
    pay_changes: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count paid employees. A paid month only counts until the next, to avoid double counting."""
    pay_history = F.sort_array(F.collect_set(F.struct("month", "division")))
    next_paid_month = F.get("paid", F.col("place") + 1)["month"]
    paid_months = (
        pay_changes.groupBy("employee_id")
        .agg(pay_history.alias("paid"))
        .select("paid", F.posexplode("paid").alias("place", "entry"))
        .select(
            "entry.*",
            F.least(F.add_months(next_paid_month, -1), F.lit(last_month)).alias(
                "until"
            ),
        )
    )
    employee_months = _explode_report_months(paid_months, first_month, F.col("until"))
    return employee_months.groupBy(DIVISION_MONTH_KEY).agg(
        F.count("*").alias("headcount")
    )


def compute_promotion_rates(
    employees: DataFrame, pay_records: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Compute paid headcount, promotion rate and the exact median raise per division and month.

    ``employees`` has ``employee_id`` and ``division``; ``pay_records`` has ``employee_id``,
    ``record_id``, ``effective_at`` and a positive ``pay``. A record with higher pay than the
    employee's previous one counts as a promotion.
    """
    pay_changes, [division_count] = materialize_with_metrics(
        compute_pay_changes(employees, pay_records), F.approx_count_distinct("division")
    )
    cell_count = (division_count or 0) * len(month_list(first_month, last_month))
    raises = _explode_report_months(
        pay_changes.filter(F.col("increase") > 0), first_month, F.lit(last_month)
    )
    medians = compute_exact_percentiles(
        raises, DIVISION_MONTH_KEY, "increase", [50], few_keys=cell_count <= FEW_CELLS
    )
    months = F.explode(month_sequence(F.lit(first_month), F.lit(last_month)))
    return (
        employees.select("division")
        .distinct()
        .withColumn("report_month", months)
        .join(
            _compute_headcounts(pay_changes, first_month, last_month),
            DIVISION_MONTH_KEY,
            "left",
        )
        .join(
            medians.withColumnRenamed("value_count", "promotions"),
            DIVISION_MONTH_KEY,
            "left",
        )
        .fillna({"headcount": 0, "promotions": 0})
        .select(
            *DIVISION_MONTH_KEY,
            "headcount",
            "promotions",
            safe_divide("promotions", "headcount").alias("promotion_rate"),
            F.col("p50").alias("median_raise"),
        )
    )
