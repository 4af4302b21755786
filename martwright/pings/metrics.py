"""Monthly metric values per installation, and the product versions that report each metric."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.numbers import zero_if_null
from martwright.functions.rules import decode
from martwright.operators.flatten import extract_integer_leaves
from martwright.sources.raw import RawTables
from martwright.staging.pings import (
    INSTALLATION_KEY,
    TIMEOUT_SENTINEL,
    get_latest_monthly_pings,
    version_columns,
)

# Time frame of each payload section: cumulative since installation, or the last 28 days.
TIME_FRAMES = {
    "counts": "all",
    "usage_by_stage": "all",
    "counts_monthly": "28d",
    "usage_by_stage_monthly": "28d",
}


def monthly_metrics(pings: DataFrame) -> DataFrame:
    """Compute one value per installation, month and metric.

    A 28-day value is used directly as the monthly value. For a cumulative counter, the monthly
    value is the delta since it was last reported, floored at zero.
    """
    monthly_pings = get_latest_monthly_pings(pings).select(
        *INSTALLATION_KEY, "ping_month", "payload"
    )
    value = F.col("value")
    time_frame = decode("section", TIME_FRAMES)
    previous_value = F.lag(value).over(
        Window.partitionBy(*INSTALLATION_KEY, "path").orderBy("ping_month")
    )
    delta = F.greatest(value - zero_if_null(previous_value), F.lit(0))
    return (
        extract_integer_leaves(monthly_pings, "payload", TIME_FRAMES)
        .filter(value != TIMEOUT_SENTINEL)
        .select(
            *INSTALLATION_KEY,
            "ping_month",
            F.col("path").alias("metrics_path"),
            time_frame.alias("time_frame"),
            value.alias("metric_value"),
            F.when(time_frame == "all", delta).otherwise(value).alias("monthly_value"),
        )
    )


def get_metric_version_ranges(pings: DataFrame) -> DataFrame:
    """Return the lowest and highest version reporting each metric, per edition and prerelease flag."""

    def format_version(packed_version: Column) -> Column:
        return F.concat_ws(
            ".", F.shiftright(packed_version, 32), packed_version % 2**32
        )

    # Pack major and minor into one bigint, which preserves version order and is cheap to aggregate.
    packed_version = F.shiftleft(F.col("major_version").cast("bigint"), 32) + F.col(
        "minor_version"
    )
    monthly_pings = (
        get_latest_monthly_pings(pings)
        .withColumns(version_columns())
        .select(
            *INSTALLATION_KEY,
            "main_edition",
            "is_prerelease",
            packed_version.alias("version"),
            "payload",
        )
        .filter(F.col("version").isNotNull())
    )
    return (
        extract_integer_leaves(monthly_pings, "payload")
        .filter(F.col("value") != TIMEOUT_SENTINEL)
        .groupBy(F.col("path").alias("metrics_path"), "main_edition", "is_prerelease")
        .agg(
            format_version(F.min("version")).alias("first_version"),
            format_version(F.max("version")).alias("last_version"),
            F.count_distinct(*INSTALLATION_KEY).alias("installation_count"),
        )
    )


def ping_metric_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert 28-day values and cumulative counters to monthly values per installation and metric."""
    return monthly_metrics(RawTables(spark, data_dir)["usage_pings"])


def ping_metric_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first and last product version in which each metric is reported."""
    return get_metric_version_ranges(RawTables(spark, data_dir)["usage_pings"])
