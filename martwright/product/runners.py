"""CI runner activity per build and per day, and monthly runner costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import (
    count_unit_boundaries,
    date_of,
    from_epoch,
    month_of,
)
from martwright.functions.keys import MISSING_ID
from martwright.functions.rules import first_match, is_true
from martwright.operators.hierarchy import trace_to_root
from martwright.operators.joins import as_of_lookup, flag_key_exists, lookup
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.application import FREE_PLAN, current_rows, newest_copy


def runner_fact(
    builds: DataFrame, namespaces: DataFrame, users: DataFrame
) -> DataFrame:
    """Return one fact row per build, mapping unmatched dimension keys to ``MISSING_ID``."""
    for key, dimension in {"namespace_id": namespaces, "user_id": users}.items():
        dimension_key = F.when(F.col("is_known"), F.col(key)).otherwise(MISSING_ID)
        flagged_builds = flag_key_exists(
            builds, key, dimension.select("id"), "is_known"
        )
        builds = flagged_builds.withColumn(f"dim_{key}", dimension_key).drop("is_known")
    return builds.select(
        F.col("id").alias("build_id"),
        "dim_namespace_id",
        "dim_user_id",
        is_true("is_shared_runner").alias("is_shared_runner"),
        "build_status",
        "started_at",
        count_unit_boundaries("second", "started_at", "finished_at").alias(
            "duration_seconds"
        ),
        month_of("started_at").alias("started_month"),
    )


def daily_runner_activity(fact: DataFrame) -> DataFrame:
    """Aggregate started builds, failures, known users and duration by day, namespace and runner type."""
    return (
        fact.filter(F.col("started_month").isNotNull())
        .groupBy(
            date_of("started_at").alias("report_date"),
            "dim_namespace_id",
            "is_shared_runner",
        )
        .agg(
            F.count("*").alias("build_count"),
            F.count_if(F.col("build_status") == "failed").alias("failed_count"),
            F.count_distinct(F.nullif("dim_user_id", F.lit(MISSING_ID))).alias(
                "user_count"
            ),
            F.sum("duration_seconds").alias("duration_seconds"),
        )
    )


def compute_monthly_runner_time(builds: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate finished builds and duration by month, current namespace, runner type and visibility.

    ``is_public`` reflects the namespace's visibility when the build started. The root namespace and
    its plan come from the latest snapshot and are joined after aggregation.
    """
    visibility_history = snapshots.select(
        F.col("id").alias("namespace_id"),
        from_epoch("_uploaded_at").alias("seen_at"),
        (F.col("visibility_level") == "public").alias("is_public"),
    )
    finished_builds = builds.dropna(subset=["started_at", "finished_at"])
    flags = [is_true(name).alias(name) for name in ("is_shared_runner", "is_public")]
    duration_seconds = count_unit_boundaries("second", "started_at", "finished_at")
    monthly_totals = (
        as_of_lookup(
            finished_builds, visibility_history, "namespace_id", "started_at", "seen_at"
        )
        .groupBy(month_of("started_at").alias("report_month"), "namespace_id", *flags)
        .agg(
            F.count("*").alias("build_count"),
            F.sum(duration_seconds).alias("duration_seconds"),
        )
    )
    namespaces = materialize(
        newest_copy(snapshots).select("id", "parent_id", "plan_name")
    )
    roots = trace_to_root(namespaces, "id", "parent_id")
    root_plans = lookup(
        roots, namespaces.select(F.col("id").alias("root"), "plan_name"), "root"
    )
    ultimate_parents = namespaces.select("id").join(root_plans, "id", "left")
    ultimate_parents = ultimate_parents.select(
        F.col("id").alias("namespace_id"),
        F.coalesce("root", F.lit(MISSING_ID)).alias("ultimate_parent_id"),
        F.coalesce("plan_name", F.lit(FREE_PLAN)).alias("ultimate_parent_plan"),
    )
    keys = monthly_totals.columns[:-2]
    measures = monthly_totals.columns[-2:]
    enriched_totals = lookup(monthly_totals, ultimate_parents, "namespace_id", "inner")
    return enriched_totals.select(
        *keys, "ultimate_parent_id", "ultimate_parent_plan", *measures
    )


def ci_runner_activity_daily(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write the runner activity fact table and roll it up by day, namespace and runner type."""
    raw = RawTables(spark, data_dir)
    namespaces = newest_copy(raw["namespace_copies"])
    fact_rows = runner_fact(
        current_rows(raw["ci_builds"]), namespaces, raw["app_users"]
    )
    fact_table = Warehouse(spark, warehouse).table(
        "runner_activity", partition_by="started_month"
    )
    return daily_runner_activity(fact_table.replace(fact_rows).read())


def runner_cost_monthly(
    spark: SparkSession,
    data_dir: str,
    public_factor: float = 0.5,
    private_factor: float = 1.0,
    own_runner_factor: float = 0.0,
) -> DataFrame:
    """Weight monthly build minutes by a cost factor based on runner type and visibility."""
    raw = RawTables(spark, data_dir)
    cost_factor = first_match(
        [
            (~F.col("is_shared_runner"), own_runner_factor),
            (F.col("is_public"), public_factor),
        ],
        private_factor,
    )
    return compute_monthly_runner_time(
        current_rows(raw["ci_builds"]), raw["namespace_copies"]
    ).withColumns(
        {
            "cost_factor": cost_factor,
            "cost_minutes": F.col("duration_seconds") * cost_factor / 60,
        }
    )
