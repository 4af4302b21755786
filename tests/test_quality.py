"""Tests that data quality checks report failures and continue after execution errors."""

from datetime import date, datetime

from martwright.quality import checks
from martwright.quality.freshness import source_freshness
from martwright.quality.reconciliation import compare_with_golden, reconcile_counts
from martwright.quality.scorecard import DataTest, data_test_scorecard, build_scorecard
from martwright.sources.raw import RawTables
from tests.tables import create_df, tuples


def test_scorecard_records_error_for_missing_table_or_column_and_continues(
    spark, hostile_dir
):
    tests = [
        DataTest(
            "no_column", ["ci_builds"], lambda df: checks.check_unique(df, "absent")
        ),
        DataTest("no_table", ["absent"], lambda df: df),
        DataTest(
            "sound", ["ci_builds"], lambda df: checks.check_not_null(df, "user_id")
        ),
    ]
    raw = RawTables(spark, hostile_dir)
    scores = build_scorecard(tests, raw).collect()
    outcomes = [(row.is_pass, row.error is None) for row in scores]
    assert outcomes == [(False, False), (False, False), (True, True)]
    assert tests[2].failing_rows(raw).count() == scores[2].failed_count > 0


def test_empty_tables_fail_checks_and_results_are_persisted_per_run(
    spark, warehouse, empty_dir
):
    scores_df = data_test_scorecard(spark, empty_dir, date(2024, 1, 1), warehouse.path)
    assert set(tuples(scores_df, "percent_passed", "is_pass")) == {(None, False)}
    assert warehouse.table("data_test_results").greatest("run_date") == date(2024, 1, 1)
    for _ in range(2):
        freshness_df = source_freshness(spark, empty_dir, warehouse.path)
        assert set(tuples(freshness_df, "status")) == {("error",)}
    assert warehouse.table("freshness_results").read().count() == 16


def test_all_rows_with_duplicate_or_null_keys_fail():
    df = create_df("a int, b int", (1, 1), (1, 1), (1, 2), (None, 3))
    assert checks.profile_key(df, ["a", "b"]) == (4, 3)
    assert checks.check_at_least_one(df.filter("a IS NULL"), "a").count() == 1


def test_reconciliation_reports_missed_update_on_stale_and_latest_dates():
    old_ts, stale_ts, latest_ts = (datetime(2024, 1, day) for day in (11, 12, 20))
    schema = "created_at timestamp_ntz, updated_at timestamp_ntz"
    source_df = create_df(schema, (None, latest_ts), (None, old_ts))
    target_df = create_df(schema, (None, stale_ts))
    assert tuples(
        reconcile_counts(source_df, target_df), "updated_date", "deviation"
    ) == [
        (stale_ts.date(), -1),
        (latest_ts.date(), 1),
    ]


def test_golden_records_must_be_complete_and_match_as_strings():
    model_df = create_df(
        "id int, size string, extra int",
        (1, "5", 0),
        (1, "6", 0),
        (2, "0", 0),
        (3, None, 0),
    )
    assert compare_with_golden(
        create_df("id int, size int", (1, 5)), model_df, ["id"]
    ).passed
    golden_df = create_df("id int, size int", (1, 5), (2, 5), (3, None), (4, 5))
    result = compare_with_golden(golden_df, model_df, ["id"])
    assert not result.passed
    assert tuples(result.unmatched) == [
        (2, "size", 1),
        (3, "size", 1),
        (4, "id,size", 2),
    ]
