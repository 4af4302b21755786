"""Tests that evaluate models on holdout periods and compare approximate counts with exact counts."""

from datetime import date, datetime
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.product.active_users import (
    approx_active_users,
    build_daily_sketches,
    estimate_active_users,
    extract_user_activity,
)
from martwright.science.account_features import expansion_features
from martwright.science.account_propensity import (
    build_account_examples,
    propensity_to_contract,
    propensity_to_expand,
)
from martwright.science.scoring import Propensity
from martwright.science.segmentation import (
    USAGE_COLUMNS,
    namespace_segmentation,
    segment_namespaces,
)
from martwright.science.trial_propensity import (
    build_trial_examples,
    trial_purchase_propensity,
)
from martwright.sources.raw import RawTables
from tests.tables import create_df, raw, tuples


def compute_auc(scores, labels) -> float:
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / positive_count / (len(labels) - positive_count)


@pytest.mark.parametrize(
    ("job", "least_area"),
    [
        (propensity_to_expand, 0.58),
        (propensity_to_contract, 0.7),
        (trial_purchase_propensity, 0.6),
    ],
)
def test_scores_meet_minimum_auc_on_holdout_period(
    spark, warehouse, large_sample_dir, job, least_area
):
    scored = job(spark, large_sample_dir, warehouse.path).toPandas()
    assert compute_auc(scored.score, scored.iloc[:, -1]) >= least_area
    assert scored.score.between(0, 1).all() and scored.iloc[:, 0].is_unique
    deciles = scored.groupby("decile").score.agg(["min", "max", "size"])
    assert list(deciles.index) == list(range(1, 11)) and np.ptp(deciles["size"]) <= 1
    assert (deciles["min"].values[:-1] >= deciles["max"].values[1:]).all()
    assert list(Path(warehouse.path).glob("models/*/*/metadata"))


def test_account_features_do_not_leak_future_data(spark, hostile_dir):
    base_month = date(2023, 6, 1)
    next_month = F.lit(date(2023, 7, 1))
    tables = RawTables(spark, hostile_dir)
    start = F.col("effective_start_date")
    end = F.col("effective_end_date")
    point_in_time_tables = {
        "crm_accounts": tables["crm_accounts"],
        "usage_pings": tables["usage_pings"].where(F.col("created_at") < next_month),
        "subscription_charges": tables["subscription_charges"]
        .where(start < next_month)
        .replace("Cancelled", "Active", "subscription_status")
        .withColumns(
            {
                "effective_end_date": F.when(end < next_month, end),
                "term_end_date": start,
            }
        ),
    }
    full_history_features, point_in_time_features = (
        tuples(
            build_account_examples(source, base_month).drop(
                "is_expanded", "is_contracted"
            )
        )
        for source in (tables, point_in_time_tables)
    )
    assert full_history_features and full_history_features == point_in_time_features


def test_scoring_mode_returns_same_features_without_label(spark, hostile_dir):
    labelled = expansion_features(spark, hostile_dir, date(2023, 6, 1))
    scoring = expansion_features(spark, hostile_dir, date(2023, 6, 1), scoring=True)
    assert tuples(scoring) == tuples(labelled.drop("future_arr", "is_expanded"))


def test_trial_examples_use_14_day_feature_window_and_60_day_conversion_window():
    plans = [(1, "trial", "20230101"), (1, "premium", "20230302")]
    plans += [(2, "trial", "20230101"), (2, "premium", "20230303")]
    snapshots = raw(
        "namespace_copies",
        *[dict(zip(["id", "plan_name", "_task_instance"], p)) for p in plans],
    )
    builds = raw(
        "ci_builds",
        *[
            {"id": day, "namespace_id": 1, "created_at": datetime(2023, 1, day)}
            for day in (14, 15)
        ],
    )
    examples = build_trial_examples(snapshots, builds, raw("issue_notes"))
    assert tuples(examples, "namespace_id", "is_converted", "log_builds") == [
        (1, True, pytest.approx(np.log(2))),
        (2, False, 0),
    ]


def test_model_handles_empty_training_set(warehouse):
    model = Propensity("young", "id", ["size"], "grew")
    candidates = create_df("id int, size double, grew boolean", (1, 2.0, False))
    model_path = model.train(candidates.limit(0), warehouse)
    scores = model.score(candidates, model_path, date(2024, 1, 1), warehouse)
    assert tuples(scores, "score", "decile") == [(pytest.approx(0.5), 1)]


def test_feature_is_dropped_when_correlation_changes_sign_within_training_period():
    rows = [
        (day, label, label == day, 1, bool(label)) for day in (0, 1) for label in (0, 1)
    ]
    examples = create_df(
        "day int, steady int, turning boolean, constant int, grew boolean", *rows
    )
    model = Propensity("growth", "id", ["steady", "turning", "constant"], "grew")
    assert model.with_stable_features(examples, "day").features == ["steady"]
    assert model.with_stable_features(examples.limit(0), "day") == model


def test_five_segments_explain_most_usage_variance(spark, warehouse, sample_dir):
    segmented = namespace_segmentation(spark, sample_dir, warehouse.path).toPandas()
    log_usage = np.log1p(segmented[list(USAGE_COLUMNS)])
    segments = log_usage.groupby(segmented.segment_number)
    within_cluster_sse = ((log_usage - segments.transform("mean")) ** 2).values.sum()
    assert (
        within_cluster_sse <= 0.2 * ((log_usage - log_usage.mean()) ** 2).values.sum()
    )
    assert segments.mean().sum(axis=1).is_monotonic_increasing
    assert segmented.groupby(list(USAGE_COLUMNS)).segment_number.nunique().max() == 1
    profile = warehouse.table("namespace_segments").read()
    expected_sizes = list(zip(range(1, 6), segments.size(), strict=True))
    assert tuples(profile, "segment_number", "namespace_count") == expected_sizes


def test_segmentation_assigns_one_segment_per_distinct_point_when_fewer_than_k(
    warehouse,
):
    usage = create_df(
        ", ".join(f"{name} bigint" for name in USAGE_COLUMNS),
        *[(0, 0, 0)] * 3,
        (9, 1, 0),
    )
    segmented = segment_namespaces(usage, warehouse)
    assert tuples(segmented, "segment_number") == [(1,), (1,), (1,), (2,)]


@pytest.mark.parametrize("count", [0, 3])
def test_segmentation_writes_model_and_profile_for_empty_or_constant_input(
    warehouse, count
):
    usage = create_df(
        ", ".join(f"{name} bigint" for name in USAGE_COLUMNS), *[(4, 1, 0)] * count
    )
    assert (
        tuples(segment_namespaces(usage, warehouse), "segment_number") == [(1,)] * count
    )
    assert list(Path(warehouse.path).glob("models/*/*/metadata"))
    assert warehouse.table("namespace_segments").read().count() == min(count, 1)


def test_segmentation_warns_when_unexplained_variance_exceeds_threshold(
    warehouse, caplog
):
    usage = create_df(
        ", ".join(f"{name} bigint" for name in USAGE_COLUMNS),
        *product((0, 9), repeat=3),
    )
    segment_namespaces(usage, warehouse)
    profile = warehouse.table("namespace_segments").read().first()
    assert profile.residual_share > 0.2 and not profile.is_within_bound
    assert "unexplained" in caplog.text


def test_estimates_from_stored_sketches_are_close_to_exact_counts(spark, sample_dir):
    activity = extract_user_activity(RawTables(spark, sample_dir))
    exact_counts = activity.groupBy(F.trunc("activity_date", "month")).agg(
        F.count_distinct("user_id")
    )
    monthly_users = approx_active_users(spark, sample_dir).where(
        "grain = 'month' AND source_name = 'all'"
    )
    estimated_counts = dict(tuples(monthly_users, "period_start", "user_count"))
    assert estimated_counts == pytest.approx(
        dict(tuples(exact_counts)), rel=0.03, abs=1
    )


def test_incremental_refresh_preserves_older_sketches(
    spark, warehouse, hostile_dir, empty_dir
):
    refresh_start = date(2024, 1, 1)
    daily_filter = "grain = 'day'"
    before = approx_active_users(spark, hostile_dir, warehouse.path).where(daily_filter)
    after = approx_active_users(spark, empty_dir, warehouse.path, refresh_start).where(
        daily_filter
    )
    assert tuples(after) == tuples(before.where(F.col("period_start") < refresh_start))


def test_sketches_stay_small_and_accurate_for_many_overlapping_users(spark):
    activity = spark.range(900_000).select(
        F.lit("web").alias("source_name"),
        (F.col("id") % 400_001).alias("user_id"),
        F.date_add(F.lit(date(2024, 1, 7)), (F.col("id") % 7).cast("int")).alias(
            "activity_date"
        ),
    )
    sketches = build_daily_sketches(activity).checkpoint()
    assert sketches.agg(F.max(F.length("users"))).first()[0] < 17_000
    weekly_users = estimate_active_users(sketches).where(
        "grain = 'week' AND source_name = 'all'"
    )
    assert tuples(weekly_users, "user_count") == [(pytest.approx(400_001, rel=0.03),)]
