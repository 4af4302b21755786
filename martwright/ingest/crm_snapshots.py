"""Validate the CRM replica and snapshot its deals into an SCD Type 2 history table."""

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF, DEFAULT_PREVIOUS_RUN
from martwright.functions.dates import timestamp_literal
from martwright.operators.history import Scd2Table
from martwright.operators.incremental import get_runs_to_replay
from martwright.quality.checks import (
    materialize_with_key_check,
    require_columns,
    require_key,
)
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse

KEY = "opportunity_id"
UPDATED_AT = "system_modstamp"
REPORTED_COLUMNS = ("stage_name", "net_arr", "close_date", "is_deleted")
RUN_TIME = time(7)
EARLIER_RUNS = (date(2023, 11, 1), date(2023, 12, 1), DEFAULT_PREVIOUS_RUN)


def get_replica_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each deal's latest version at ``as_of``. Ties are kept for the key check to detect."""
    recency_rank = F.rank().over(Window.partitionBy(KEY).orderBy(F.desc(UPDATED_AT)))
    as_of_df = versions.filter(F.col(UPDATED_AT) <= timestamp_literal(as_of)).distinct()
    return (
        as_of_df.withColumn("recency", recency_rank)
        .filter(F.col("recency") == 1)
        .drop("recency")
    )


def _require_one_open_version(written: DataFrame) -> None:
    require_key(
        written.filter(F.col("valid_to").isNull()), [KEY], "the open deal history"
    )


def snapshot_deals(versions: DataFrame, history: Scd2Table, run_at: datetime) -> None:
    """Validate the source, capture its changes, and audit the history before committing it."""
    require_columns(
        versions, [KEY, UPDATED_AT, *REPORTED_COLUMNS], "opportunity_versions"
    )
    replica = materialize_with_key_check(
        get_replica_as_of(versions, run_at), KEY, "the CRM replica"
    )
    history.capture_newer(
        replica, UPDATED_AT, run_at.date(), audit=_require_one_open_version
    )


def crm_validate_and_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    earlier_runs: Sequence[date] = EARLIER_RUNS,
) -> DataFrame:
    """Validate and snapshot CRM deals, replaying ``earlier_runs`` first if the history is new."""
    versions = RawTables(spark, data_dir).as_landed("opportunity_versions")
    history = Scd2Table(Warehouse(spark, warehouse), "deal_history", KEY)
    for run_date in [*get_runs_to_replay(history.table, earlier_runs, as_of), as_of]:
        snapshot_deals(versions, history, datetime.combine(run_date, RUN_TIME))
    return history.read().select(KEY, "valid_from", "valid_to", *REPORTED_COLUMNS)
