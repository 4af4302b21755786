"""Declarative data tests on the raw tables, each scored against a pass rate threshold."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.quality import checks
from martwright.session import (
    QUERY_ERRORS,
    summarize_error,
    run_concurrently,
    create_local_df,
)
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse

SCORECARD_SCHEMA = """
    test_name string, processed_count bigint, failed_count bigint, percent_passed double,
    is_pass boolean, error string"""

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DataTest:
    """A data test on the first of ``tables``. ``check`` takes all tables and returns failing rows."""

    name: str
    tables: Sequence[str]
    check: Callable[..., DataFrame]
    pass_above_percent: float = 50.0

    def failing_rows(self, raw: RawTables) -> DataFrame:
        """Return the rows that fail the check."""
        return self.check(*map(raw.as_landed, self.tables))


DATA_TESTS = (
    DataTest(
        "app_id_not_null",
        ["web_events"],
        lambda df: checks.check_not_null(df, "app_id"),
    ),
    DataTest(
        "event_id_unique",
        ["web_events"],
        lambda df: checks.check_unique(df, "event_id"),
    ),
    DataTest(
        "build_version_unique",
        ["ci_builds"],
        lambda df: checks.check_unique(df, "id", "updated_at"),
    ),
    DataTest(
        "segment_accepted",
        ["crm_accounts"],
        lambda df: checks.check_accepted_values(
            df, "sales_segment", ["SMB", "Mid-Market", "Large", "PubSec"]
        ),
    ),
    DataTest(
        "charge_account_exists",
        ["subscription_charges", "crm_accounts"],
        lambda df, accounts: checks.check_referential_integrity(
            df, "account_id", accounts, "account_id"
        ),
    ),
    DataTest(
        "build_user_exists",
        ["ci_builds", "app_users"],
        lambda df, users: checks.check_referential_integrity(
            df, "user_id", users, "id"
        ),
    ),
    DataTest(
        "build_ends_after_start",
        ["ci_builds"],
        lambda df: checks.check_condition(
            df, F.col("finished_at") >= F.col("started_at")
        ),
    ),
    DataTest(
        "mrr_at_least_one",
        ["subscription_charges"],
        lambda df: checks.check_at_least_one(df, "mrr"),
    ),
)


def build_scorecard(tests: Sequence[DataTest], raw: RawTables) -> DataFrame:
    """Run the tests concurrently, recording an ``error`` for any with a missing table or column."""

    def run_test(test: DataTest) -> tuple:
        try:
            tables = [raw.as_landed(name) for name in test.tables]
            processed_count = tables[0].count()
            failed_count = test.check(*tables).count()
        except QUERY_ERRORS as error:
            message = summarize_error(error)
            log.error("Test %s could not run: %s", test.name, message)
            return test.name, None, None, None, False, message
        if not processed_count:
            return test.name, 0, 0, None, False, None
        percent_passed = 100 * (processed_count - failed_count) / processed_count
        return (
            test.name,
            processed_count,
            failed_count,
            percent_passed,
            percent_passed > test.pass_above_percent,
            None,
        )

    return create_local_df(
        raw.spark, run_concurrently(raw.spark, run_test, tests), SCORECARD_SCHEMA
    )


def data_test_scorecard(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the declared data tests and append their scores to the results table."""
    scorecard = build_scorecard(DATA_TESTS, RawTables(spark, data_dir))
    results_table = Warehouse(spark, warehouse).table("data_test_results")
    results_table.append(scorecard.withColumn("run_date", F.lit(as_of)))
    return scorecard.drop("error")
