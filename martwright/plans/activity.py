"""Base models for the daily run: current builds, current users and build activity per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_of, month_of
from martwright.operators.joins import lookup
from martwright.plans.models import Model
from martwright.staging.application import VERSION_ORDER, current_rows


def builds_by_month(extracts: DataFrame) -> DataFrame:
    """Return current builds with the ``created_month`` partition column."""
    return current_rows(extracts).withColumn("created_month", month_of("created_at"))


def user_days(builds: DataFrame, users: DataFrame) -> DataFrame:
    """Count builds per user and day, excluding unknown users."""
    daily_counts = (
        builds.filter(F.col("created_at").isNotNull())
        .groupBy("user_id", date_of("created_at").alias("activity_date"))
        .agg(F.count("*").alias("build_count"))
    )
    return lookup(
        daily_counts, users.select(F.col("id").alias("user_id")), "user_id", "left_semi"
    )


def user_months(days: DataFrame) -> DataFrame:
    """Count builds and active days per user and month."""
    return days.groupBy(
        "user_id", month_of("activity_date").alias("activity_month")
    ).agg(F.sum("build_count").alias("build_count"), F.count("*").alias("active_days"))


ACTIVITY_MODELS = (
    Model(
        "builds",
        ["ci_builds"],
        builds_by_month,
        key=["id"],
        tags=["staging"],
        newest_by=VERSION_ORDER,
        partition_by="created_month",
        protected=True,
    ),
    Model(
        "users",
        ["app_users"],
        current_rows,
        ["id"],
        ["staging"],
        newest_by=VERSION_ORDER,
    ),
    Model(
        "user_days",
        ["builds", "users"],
        user_days,
        ["user_id", "activity_date"],
        ["product"],
    ),
    Model(
        "user_months",
        ["user_days"],
        user_months,
        ["user_id", "activity_month"],
        ["product"],
    ),
)
