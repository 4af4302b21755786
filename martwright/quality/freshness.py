"""Source freshness checks based on each table's latest load time."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import (
    date_of,
    from_epoch,
    seconds_between,
    timestamp_literal,
)
from martwright.functions.numbers import zero_if_null
from martwright.functions.rules import first_match
from martwright.operators.dedupe import latest_per_key
from martwright.session import materialize, create_local_df
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse

THRESHOLDS_SCHEMA = (
    "table_name string, load_column string, warn_after_hours int, error_after_hours int"
)


class FreshnessThreshold(NamedTuple):
    """A table's load time column (timestamp or epoch seconds) and its warn and error thresholds."""

    table_name: str
    load_column: str
    warn_after_hours: int = 8
    error_after_hours: int = 24


FRESHNESS_THRESHOLDS = (
    FreshnessThreshold("web_events", "uploaded_at"),
    FreshnessThreshold(
        "usage_pings", "created_at", warn_after_hours=24, error_after_hours=48
    ),
    FreshnessThreshold("ci_builds", "_uploaded_at"),
    FreshnessThreshold("namespace_copies", "_uploaded_at"),
    FreshnessThreshold("crm_accounts", "system_modstamp"),
    FreshnessThreshold("opportunity_versions", "system_modstamp"),
    FreshnessThreshold("subscription_charges", "created_at"),
    FreshnessThreshold("cloud_billing", "exported_at"),
)


def _select_load_times(raw: RawTables, threshold: FreshnessThreshold) -> DataFrame:
    df = raw[threshold.table_name]
    column = threshold.load_column
    loaded_at = (
        from_epoch(column) if dict(df.dtypes)[column] == "bigint" else F.col(column)
    )
    return df.select(
        F.lit(threshold.table_name).alias("table_name"), loaded_at.alias("loaded_at")
    )


def summarize_daily_loads(
    raw: RawTables, thresholds: Sequence[FreshnessThreshold]
) -> DataFrame:
    """Return the ``row_count`` and latest load time per table and ``load_date``."""
    return (
        reduce(
            DataFrame.union,
            [_select_load_times(raw, threshold) for threshold in thresholds],
        )
        .groupBy("table_name", date_of("loaded_at").alias("load_date"))
        .agg(F.count("*").alias("row_count"), F.max("loaded_at").alias("loaded_at"))
    )


def check_freshness(
    raw: RawTables, thresholds: Sequence[FreshnessThreshold], checked_at: datetime
) -> DataFrame:
    """Return each table's latest load time, age, freshness status and row count on that load date."""
    latest_loads = latest_per_key(
        summarize_daily_loads(raw, thresholds), ["table_name"], ["load_date"]
    )
    age_seconds = F.floor(
        seconds_between("loaded_at", timestamp_literal(checked_at))
    ).cast("bigint")
    status = first_match(
        [
            (age_seconds <= F.col("warn_after_hours") * 3600, "pass"),
            (age_seconds <= F.col("error_after_hours") * 3600, "warn"),
        ],
        default="error",
    )
    return (
        create_local_df(raw.spark, thresholds, THRESHOLDS_SCHEMA)
        .join(latest_loads, "table_name", "left")
        .select(
            "table_name",
            "loaded_at",
            age_seconds.alias("age_seconds"),
            status.alias("status"),
            zero_if_null("row_count").alias("rows_on_last_day"),
        )
    )


def source_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's loaded rows per day, with the days since its previous load."""
    previous_load_date = F.lag("load_date").over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    daily_loads = summarize_daily_loads(
        RawTables(spark, data_dir), FRESHNESS_THRESHOLDS
    )
    return daily_loads.withColumn(
        "days_since_previous", F.datediff("load_date", previous_load_date)
    )


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    checked_at: datetime = datetime(2024, 2, 1, 6),
) -> DataFrame:
    """Check every source's freshness and append the results to the results table."""
    raw = RawTables(spark, data_dir)
    results = materialize(check_freshness(raw, FRESHNESS_THRESHOLDS, checked_at))
    results_table = Warehouse(spark, warehouse).table("freshness_results")
    results_table.append(
        results.withColumn("checked_at", timestamp_literal(checked_at))
    )
    return results
