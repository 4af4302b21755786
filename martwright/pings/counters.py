"""Activity estimates from cumulative counters, accounting for missing pings and counter resets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import date_of, days_in_month
from martwright.functions.numbers import zero_if_null, divide_and_round, sum_if
from martwright.functions.payloads import (
    as_counter,
    as_integer,
    extract_counter,
    parse_payload,
)
from martwright.operators.ordered import cumulative_window
from martwright.operators.periods import fill_missing_months
from martwright.sources.raw import RawTables
from martwright.staging.pings import INSTALLATION_KEY, get_latest_monthly_pings

SMOOTHED_COUNTERS = ("counts.ci_builds", "counts.issues", "counts.merge_requests")
ADOPTION_FIELDS = """struct<
    active_user_count: variant, usage_by_stage: map<string, map<string, variant>>>"""


def smooth_counters(pings: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Estimate each month's activity from the daily rate between the surrounding readings."""
    counters = [
        F.struct(F.lit(path), extract_counter("document", f"$.{path}"))
        for path in paths
    ]
    readings = (
        get_latest_monthly_pings(pings)
        .withColumn("document", parse_payload("payload"))
        .select(
            *INSTALLATION_KEY,
            F.col("ping_month").alias("snapshot_month"),
            date_of("created_at").alias("read_on"),
            F.inline(F.array(*counters)).alias("metrics_path", "counter_value"),
        )
    )
    series_key = [*INSTALLATION_KEY, "metrics_path"]
    prior_window = cumulative_window(series_key, ["snapshot_month"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Spark recomputes unbounded-following frames for every row, so use a descending cumulative window.
    backfill_window = cumulative_window(series_key, [F.desc("snapshot_month")])
    reading = F.when(
        F.col("counter_value").isNotNull(), F.struct("counter_value", "read_on")
    )
    delta = F.col("counter_value") - F.col("previous.counter_value")
    rate = F.struct(
        delta.cast("decimal(20,0)").alias("growth"),
        F.datediff("read_on", "previous.read_on").alias("days"),
    )
    estimate = divide_and_round(
        F.col("rate.growth") * days_in_month("snapshot_month"), "rate.days"
    )
    return (
        fill_missing_months(readings, series_key, "snapshot_month")
        .withColumn("previous", F.last(reading, ignorenulls=True).over(prior_window))
        .withColumn(
            "rate", F.last(F.when(delta.isNotNull(), rate), True).over(backfill_window)
        )
        .select(
            *series_key,
            "snapshot_month",
            "counter_value",
            delta.alias("since_last_ping"),
            F.when(F.isnotnull("previous"), estimate)
            .cast("bigint")
            .alias("estimated_monthly"),
        )
    )


def compute_stage_adoption(pings: DataFrame) -> DataFrame:
    """Count the installations whose feature counters increased, and their users, per month and stage.

    A decrease indicates a counter reset, so the full value counts as new activity. The lag is
    applied before exploding, which shuffles one row per ping instead of one per feature.
    """
    stages = F.col("document.usage_by_stage")
    users = F.col("document.active_user_count")
    counters = F.transform_values(
        stages,
        lambda _, features: F.transform_values(
            features, lambda _, value: as_counter(value)
        ),
    )
    installation_window = Window.partitionBy(*INSTALLATION_KEY).orderBy("ping_month")
    ping_columns = [*INSTALLATION_KEY, "ping_month", "users"]
    delta = F.col("value") - F.col("before")[F.col("feature")]
    is_active = F.col("change") > 0
    return (
        get_latest_monthly_pings(pings)
        .withColumn("document", parse_payload("payload", ADOPTION_FIELDS))
        .withColumns({"stages": counters, "users": as_integer(users)})
        .withColumn("before", F.lag("stages").over(installation_window))
        .select(
            *ping_columns, "before", F.explode("stages").alias("stage_name", "features")
        )
        .withColumn("before", F.col("before")[F.col("stage_name")])
        .select(
            *ping_columns,
            "stage_name",
            "before",
            F.explode("features").alias("feature", "value"),
        )
        .filter(F.col("value").isNotNull())
        .groupBy(*ping_columns, "stage_name")
        .agg(F.sum(F.when(delta >= 0, delta).otherwise(F.col("value"))).alias("change"))
        .groupBy("ping_month", "stage_name")
        .agg(
            F.count("*").alias("reporting_installations"),
            F.count_if(is_active).alias("active_installations"),
            sum_if(is_active, zero_if_null("users")).alias("stage_users"),
            F.sum("change").alias("total_change"),
        )
    )


def ping_counter_smoothing(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = SMOOTHED_COUNTERS
) -> DataFrame:
    """Estimate monthly activity from cumulative counters, including months without a ping."""
    return smooth_counters(RawTables(spark, data_dir)["usage_pings"], paths)


def ping_stage_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the installations whose counters increased, and their users, per product stage."""
    return compute_stage_adoption(RawTables(spark, data_dir)["usage_pings"])
