"""Active users: exact monthly counts by product area, and fast estimates from daily sketches."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_of, month_of, timestamp_literal, week_of
from martwright.functions.numbers import sum_if
from martwright.functions.rules import decode
from martwright.operators.joins import lookup
from martwright.product.usage_events import explode_by_grain, with_plan
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.application import get_user_comments, current_rows

# Months differ in length, so each is measured over its last 28 days.
ACTIVITY_WINDOW_DAYS = 28
# The product group that owns builds and each thread type, and the stage of each group.
BUILD_GROUP = "runner"
THREAD_GROUPS = {"Issue": "tracking", "Epic": "portfolio", "MergeRequest": "review"}
GROUP_STAGES = {
    "runner": "verify",
    "tracking": "plan",
    "portfolio": "plan",
    "review": "create",
}

# Source name -> (table, user column, timestamp column).
ACTIVITY_SOURCES = {
    "builds": ("ci_builds", "user_id", "created_at"),
    "notes": ("issue_notes", "author_id", "created_at"),
    "web": ("web_events", "user_id", "collector_tstamp"),
}
# Sketches of 2 ** 14 registers take at most 16 KiB and have a standard error of 0.8%.
SKETCH_BITS = 14


def build_product_group_events(builds: DataFrame, notes: DataFrame) -> DataFrame:
    """Union current builds and comments into events labeled with the owning product group."""
    common_columns = ["namespace_id", F.col("created_at").alias("event_at")]
    build_events = builds.select(
        F.lit(BUILD_GROUP).alias("group_name"), "user_id", *common_columns
    )
    note_events = notes.select(
        decode("noteable_type", THREAD_GROUPS), "author_id", *common_columns
    )
    return build_events.union(note_events).dropna()


def _filter_to_activity_window(events: DataFrame) -> DataFrame:
    event_date = date_of("event_at")
    is_in_window = F.datediff(F.last_day(event_date), event_date) < ACTIVITY_WINDOW_DAYS
    return events.filter(is_in_window).withColumn("event_month", month_of(event_date))


def summarize_stage_activity(
    events: DataFrame, users: DataFrame, namespace_snapshots: DataFrame
) -> DataFrame:
    """Count each user's events and active days per month, namespace and stage.

    The namespace's plan and the user's account age are as of month end.
    """
    month_end = F.add_months("event_month", 1)
    activity = (
        _filter_to_activity_window(events)
        .withColumn("stage_name", decode("group_name", GROUP_STAGES))
        .groupBy("event_month", "namespace_id", "user_id", "stage_name")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct(date_of("event_at")).alias("active_days"),
        )
    )
    sign_ups = users.select(F.col("id").alias("user_id"), "created_at")
    at_month_end = activity.withColumn("event_at", month_end.cast("timestamp_ntz"))
    return lookup(
        with_plan(at_month_end, namespace_snapshots), sign_ups, "user_id"
    ).select(
        *activity.columns,
        F.col("plan_at_event").alias("plan_at_month_end"),
        F.datediff(month_end, date_of("created_at")).alias("days_since_user_creation"),
    )


def compute_monthly_active_users(
    events: DataFrame, namespace_snapshots: DataFrame
) -> DataFrame:
    """Count monthly events, users and namespaces by group, stage and 'all' (total, free and paid).

    A namespace counts as paid for the whole month if it was paid at its last event in the window.
    """
    activity = materialize(
        _filter_to_activity_window(events)
        .groupBy("event_month", "group_name", "namespace_id", "user_id")
        .agg(F.count("*").alias("events"), F.max("event_at").alias("event_at"))
    )
    join_keys = ["event_month", "namespace_id"]
    last_events = activity.groupBy(join_keys).agg(F.max("event_at").alias("event_at"))
    plans = with_plan(last_events, namespace_snapshots).select(
        *join_keys, "plan_was_paid"
    )
    metrics = F.array(
        F.concat(F.lit("group:"), "group_name"),
        F.concat(F.lit("stage:"), decode("group_name", GROUP_STAGES)),
        F.lit("all"),
    )
    user_groups = F.array(
        F.lit("total"), F.when(F.col("plan_was_paid"), "paid").otherwise("free")
    )
    group_keys = ["event_month", "metric_name", "user_group"]
    is_user = F.col("grain") == "user"
    return (
        explode_by_grain(lookup(activity, plans, join_keys))
        .withColumn("metric_name", F.explode(metrics))
        .withColumn("user_group", F.explode(user_groups))
        .groupBy(*group_keys, "grain", "entity_id")
        .agg(F.sum("events").alias("events"))
        .groupBy(group_keys)
        .agg(
            sum_if(is_user, "events").alias("event_count"),
            F.count_if(is_user).alias("user_count"),
            F.count_if(~is_user).alias("namespace_count"),
        )
    )


def extract_user_activity(raw: RawTables, since: date | None = None) -> DataFrame:
    """Return ``source_name``, ``user_id`` and ``activity_date`` from all activity sources."""
    start_time = timestamp_literal(since or date.min)
    sources = [
        raw[table]
        .filter(F.col(time_col) >= start_time)
        .select(F.lit(name), user_col, date_of(time_col))
        for name, (table, user_col, time_col) in ACTIVITY_SOURCES.items()
    ]
    return (
        reduce(DataFrame.union, sources)
        .toDF("source_name", "user_id", "activity_date")
        .dropna()
    )


def build_daily_sketches(activity: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of active users per source and date."""
    return activity.groupBy("source_name", "activity_date").agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week and month from sketches, for each source and 'all'."""
    periods = {"day": date_of, "week": week_of, "month": month_of}
    period_starts = [
        truncate("activity_date").alias(grain) for grain, truncate in periods.items()
    ]
    return (
        sketches.withColumn(
            "source_name", F.explode(F.array("source_name", F.lit("all")))
        )
        .unpivot(["source_name", "users"], period_starts, "grain", "period_start")
        .groupBy("source_name", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_count"))
    )


def monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active users over each month's last 28 days by product group and stage."""
    raw = RawTables(spark, data_dir)
    events = build_product_group_events(
        current_rows(raw["ci_builds"]), get_user_comments(raw["issue_notes"])
    )
    return compute_monthly_active_users(events, raw["namespace_copies"])


def stage_user_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active users per month and stage, with their activity, plan and account age."""
    raw = RawTables(spark, data_dir)
    events = build_product_group_events(
        current_rows(raw["ci_builds"]), get_user_comments(raw["issue_notes"])
    )
    return summarize_stage_activity(
        events, current_rows(raw["app_users"]), raw["namespace_copies"]
    )


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Store daily sketches and use them to estimate daily, weekly and monthly active users.

    With ``since``, only the activity from that date on is read, and older sketches are kept.
    """
    sketches = build_daily_sketches(
        extract_user_activity(RawTables(spark, data_dir), since)
    )
    table = Warehouse(spark, warehouse).table("active_user_sketches")
    if since is None:
        table.replace(sketches)
    else:
        table.replace_where(F.col("activity_date") >= since, sketches)
    return estimate_active_users(table.read())
