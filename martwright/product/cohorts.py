"""User retention by monthly sign-up cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import count_unit_boundaries, date_of, month_of
from martwright.functions.numbers import safe_divide
from martwright.sources.raw import RawTables
from martwright.staging.application import current_rows


def retention_cohorts(users: DataFrame) -> DataFrame:
    """Compute user counts and retention by sign-up month and months until last activity.

    The denominator is the number of users who signed up on the same dates and were last active
    in their sign-up month. Sign-up dates with no such user are excluded.
    """
    period = count_unit_boundaries("month", "created_at", "last_activity_on")
    base_count = F.sum(F.when(F.col("period_number") == 0, F.col("count")))
    return (
        users.filter(~F.col("user_state").eqNullSafe("blocked") & (period >= 0))
        .groupBy(
            date_of("created_at").alias("signed_up_on"), period.alias("period_number")
        )
        .count()
        .withColumn("base", base_count.over(Window.partitionBy("signed_up_on")))
        .filter(F.col("base").isNotNull())
        .groupBy(month_of("signed_up_on").alias("cohort_month"), "period_number")
        .agg(F.sum("count").alias("active_count"), F.sum("base").alias("base_count"))
        .withColumn("retention", safe_divide("active_count", "base_count"))
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by sign-up month and months until their last activity."""
    return retention_cohorts(current_rows(RawTables(spark, data_dir)["app_users"]))
