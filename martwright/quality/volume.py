"""Row volume anomaly checks."""

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import (
    count_unit_boundaries,
    date_of,
    is_business_day,
    month_of,
    shift_months,
)
from martwright.functions.numbers import zero_if_null
from martwright.functions.rules import decode, matching_labels, is_true
from martwright.sources.raw import RawTables
from martwright.staging.application import current_rows

MONTHLY_SPIKE = "monthly_spike"
DAILY_MINIMUM = "daily_minimum"


class MinTotalCheck(NamedTuple):
    """A check that an integer ``term``, summed over all rows, reaches a threshold."""

    name: str
    term: Column
    threshold: float


def _compute_volume_metrics(
    rows: DataFrame,
    timestamp_column: str,
    total_checks: Sequence[MinTotalCheck],
    as_of: date,
) -> DataFrame:
    """Compute the ``observed`` value per check and period from a single daily aggregation."""

    def build_metric_struct(
        check_name: str, period_start: Column, amount_column: str
    ) -> Column:
        fields = {
            "check_name": F.lit(check_name),
            "period_start": period_start,
            "amount": F.col(amount_column),
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    day = F.col("day")
    date_range = (shift_months(as_of, -12), as_of - timedelta(days=1))
    daily_totals = rows.groupBy(date_of(timestamp_column).alias("day")).agg(
        F.count("*").alias("rows"),
        *[F.sum(check.term).alias(check.name) for check in total_checks],
    )
    date_spine = F.explode(F.sequence(*map(F.lit, date_range))).alias("day")
    metric_structs = matching_labels(
        [
            (
                day.isNotNull() & (F.col("rows") > 0),
                build_metric_struct(MONTHLY_SPIKE, month_of(day), "rows"),
            ),
            (
                day.between(*date_range) & is_business_day(day),
                build_metric_struct(DAILY_MINIMUM, day, "rows"),
            ),
            *[
                (F.lit(True), build_metric_struct(check.name, F.lit(as_of), check.name))
                for check in total_checks
            ],
        ]
    )
    return (
        daily_totals.unionByName(
            rows.sparkSession.range(1).select(date_spine), allowMissingColumns=True
        )
        .select(F.inline(metric_structs))
        .groupBy("check_name", "period_start")
        .agg(zero_if_null(F.sum("amount")).alias("observed"))
    )


def check_volume(
    rows: DataFrame,
    timestamp_column: str,
    total_checks: Sequence[MinTotalCheck],
    as_of: date,
    spike_stddevs: float = 1.0,
    min_daily_ratio: float = 0.5,
) -> DataFrame:
    """Check new row counts per month and per business day of the last year, plus ``total_checks``.

    A month fails above the monthly mean plus ``spike_stddevs`` standard deviations. A day fails
    below ``min_daily_ratio`` times the daily mean.
    """
    observed = F.col("observed")
    check_window = Window.partitionBy("check_name")
    mean = F.avg(observed).over(check_window)
    stddev = F.stddev_samp(observed).over(check_window)
    thresholds = {
        MONTHLY_SPIKE: mean + stddev * spike_stddevs,
        DAILY_MINIMUM: mean * min_daily_ratio,
        **{check.name: check.threshold for check in total_checks},
    }
    is_spike_check = F.col("check_name") == MONTHLY_SPIKE
    is_failing = F.when(is_spike_check, observed > F.col("threshold")).otherwise(
        observed < F.col("threshold")
    )
    return (
        _compute_volume_metrics(rows, timestamp_column, total_checks, as_of)
        .withColumn("threshold", decode("check_name", thresholds))
        .withColumn("is_failing", is_true(is_failing))
    )


def row_volume_checks(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Flag anomalous build counts per month and business day, and implausibly low totals."""
    builds = current_rows(RawTables(spark, data_dir)["ci_builds"])
    duration_seconds = count_unit_boundaries("second", "started_at", "finished_at")
    total_checks = [
        MinTotalCheck("row_count", F.lit(1), 1000),
        MinTotalCheck("duration_sum", duration_seconds, 100_000),
    ]
    return check_volume(builds, "created_at", total_checks, as_of)
