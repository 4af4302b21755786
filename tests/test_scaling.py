"""Tests for the query plan properties that let jobs scale to large, skewed tables."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from martwright.ingest.registry_logs import join_request_entries
from martwright.marketing.attribution import attribute_linearly
from martwright.operators.dedupe import drop_rows_with_duplicate_keys
from martwright.operators.hierarchy import trace_to_root
from martwright.operators.joins import lookup
from martwright.people import promotions
from martwright.pings.flattened import flatten_pings
from martwright.product.registry_costs import container_download_costs
from martwright.product.usage_events import build_conformed_events, with_plan
from martwright.revenue.deal_matching import subscription_opportunity_match
from martwright.revenue.movement import arr_delta_parent_month
from martwright.sales.coverage import open_deals_per_quarter_day
from martwright.sales.snapshots import opportunity_daily_snapshot
from martwright.sources.raw import RawTables
from martwright.staging.application import (
    filter_snapshots_by_date,
    current_rows,
    newest_copy,
)
from martwright.web.sessions import _preaggregate_sessions
from tests.tables import get_final_physical_plan, raw, settings, tuples

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_lookup_enables_skew_join_optimization_unlike_plain_join(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    facts = spark.range(0, 90_000, 1, 8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("value")
    )
    key_counts = facts.groupBy("key").count()
    with settings(LARGE_TABLE_CONF):
        join_plan, lookup_plan = (
            get_final_physical_plan(
                joined.groupBy("key").agg(F.max("value"), F.max("count"))
            )
            for joined in (
                facts.join(key_counts, "key", "left"),
                lookup(facts, key_counts, "key"),
            )
        )
    assert "skew=true" in lookup_plan and "skew=true" not in join_plan


def test_current_rows_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, sample_dir
):
    plan = get_final_physical_plan(
        current_rows(RawTables(spark, sample_dir)["ci_builds"]).select("user_id")
    )
    assert "row_number(), 1, Partial" in plan.split("Exchange")[-1]
    assert "build_options" not in plan


def test_latest_snapshot_filter_is_pushed_down_to_parquet(spark, sample_dir):
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_physical_plan(
            newest_copy(RawTables(spark, sample_dir)["namespace_copies"])
        )
    assert "StringEndsWith(_task_instance,20240131)" in plan


def test_snapshot_filter_is_pushed_down_for_many_dates(spark, sample_dir):
    snapshot_dates = [date(2024, 1, 31) - timedelta(days=n) for n in range(200)]
    snapshots = filter_snapshots_by_date(
        RawTables(spark, sample_dir)["namespace_copies"], snapshot_dates
    )
    assert "PushedFilters: [Or(Or(" in get_final_physical_plan(snapshots.select("id"))


def test_payloads_are_shuffled_once_and_exploded_snapshots_are_not_shuffled(
    spark, hostile_dir
):
    with settings(LARGE_TABLE_CONF):
        ping_plan = get_final_physical_plan(
            flatten_pings(RawTables(spark, hostile_dir)["usage_pings"])
        )
        snapshot_plan = get_final_physical_plan(
            opportunity_daily_snapshot(spark, hostile_dir)
        )
    assert ping_plan.count("Exchange") == 1
    assert snapshot_plan.index("Generate") < snapshot_plan.index("Exchange")


def create_employee_and_pay_dfs(spark):
    employees = spark.range(50).selectExpr(
        "id AS employee_id", "string(id % 3) AS division"
    )
    pay_records = spark.range(2000).selectExpr(
        "id % 50 AS employee_id",
        "id AS record_id",
        "date_add(DATE '2022-01-01', int(id % 701)) AS effective_at",
        "double(1 + pmod(hash(id), 1000)) AS pay",
    )
    return employees, pay_records


def build_promotion_report(spark):
    employees, pay_records = create_employee_and_pay_dfs(spark)
    return promotions.compute_promotion_rates(
        employees, pay_records, date(2023, 1, 1), date(2023, 12, 1)
    )


def test_raise_band_joins_use_broadcast_unless_report_is_large(spark, monkeypatch):
    def get_band_join_broadcast_flags(report):
        plan_lines = get_final_physical_plan(report).splitlines()
        return {
            "Broadcast" in line
            for line in plan_lines
            if "Join" in line and "_band" in line
        }

    with settings(LARGE_TABLE_CONF):
        small_report = build_promotion_report(spark)
        assert get_band_join_broadcast_flags(small_report) == {True}
        monkeypatch.setattr(promotions, "FEW_CELLS", 12)
        large_report = build_promotion_report(spark)
        assert get_band_join_broadcast_flags(large_report) == {False}
        assert tuples(small_report) == tuples(large_report)


def test_paid_months_are_preaggregated_and_shuffled_once(spark):
    plan_lines = get_final_physical_plan(build_promotion_report(spark)).splitlines()
    [shuffle_index] = [
        n for n, line in enumerate(plan_lines) if "hashpartitioning(employee_id" in line
    ]
    assert "Aggregate" in plan_lines[shuffle_index + 1]


def test_pay_records_are_shuffled_without_extra_columns(spark):
    with settings(LARGE_TABLE_CONF):
        plan = get_final_physical_plan(
            promotions.compute_pay_changes(*create_employee_and_pay_dfs(spark))
        )
    assert "struct(" not in plan
    assert plan.index("SortMergeJoin") < plan.index("AS increase")


def test_session_preaggregation_reuses_deduplication_partitioning(spark, sample_dir):
    with settings(LARGE_TABLE_CONF):
        plan = get_final_physical_plan(
            _preaggregate_sessions(RawTables(spark, sample_dir)["web_events"])
        )
    assert plan.index("SortMergeJoin") < plan.index("Exchange")
    assert "hashpartitioning(event_id" not in plan


def test_gather_by_splits_skewed_group_and_drops_hot_duplicate_keys_before_shuffle(
    spark,
):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "if(id % 3 < 2, id % 3, 2 + id DIV 30) AS group"
    )
    with settings(LARGE_TABLE_CONF):
        unique_df = drop_rows_with_duplicate_keys(skewed_df, ["key"], gather_by="group")
        plan = get_final_physical_plan(unique_df)
        partition_sizes = [
            count
            for _, count in tuples(unique_df.groupBy(F.spark_partition_id()).count())
        ]
    assert plan.index("Exchange") < plan.index("LeftAnti")
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 4000


def test_touchpoints_are_preaggregated_then_shuffled_and_sorted_once(spark):
    deals = spark.range(100).selectExpr("id AS deal_id", "double(id) AS net_arr")
    touchpoints = spark.range(3000).selectExpr(
        "id % 100 AS deal_id", "id % 7 AS campaign_id"
    )
    with settings(LARGE_TABLE_CONF):
        plan = get_final_physical_plan(attribute_linearly(deals, touchpoints))
    assert plan.count("Exchange") == 3 and plan.count("Sort [") == 2
    assert "partial_count" in plan.split("Exchange")[2]


def test_request_join_distributes_hot_key_across_partitions():
    # Synthetic log lines that all share one request ID.
    download, access = (
        {
            "dt": date(2024, 1, 1),
            "log_line": f'{{"msg": "{message}", "correlation_id": "r"}}',
        }
        for message in ("blob downloaded", "access")
    )
    joined = join_request_entries(
        raw("registry_logs", *[download] * 3000, *[access] * 20)
    )
    partition_sizes = [
        count for _, count in tuples(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 30_000


def test_iterative_result_survives_loss_of_shuffle_output_and_cache(spark):
    chain = spark.range(1, 40).withColumn("parent", F.nullif(F.col("id") - 1, F.lit(0)))
    traced = trace_to_root(chain, "id", "parent")
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert tuples(traced) == [(node, 1, node) for node in range(1, 40)]


def plan_in_force(spark, data_dir):
    raw_tables = RawTables(spark, data_dir)
    return with_plan(build_conformed_events(raw_tables), raw_tables["namespace_copies"])


@pytest.mark.parametrize(
    "job",
    [
        arr_delta_parent_month,
        container_download_costs,
        open_deals_per_quarter_day,
        plan_in_force,
        subscription_opportunity_match,
    ],
)
def test_range_and_calendar_joins_avoid_nested_loops_and_broadcasts(
    spark, sample_dir, job
):
    with settings(LARGE_TABLE_CONF):
        plan = job(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "Broadcast", "Python")
    )
