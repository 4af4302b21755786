"""Daily snapshots of deal state.

The table stores one row per span of consecutive days with the same state. Spans are joined first
and exploded to daily grain last, so the per-deal, per-day rows are never stored or shuffled.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import MIN_DATE
from martwright.functions.numbers import to_money
from martwright.sources.raw import RawTables
from martwright.sources.tables import Table, Warehouse
from martwright.staging.crm import build_deal_states, get_latest_deals

STATE_COLUMNS = ("valid_from", "stage_name", "net_arr", "close_date")


def build_state_spans(versions: DataFrame, start_date: date, as_of: date) -> DataFrame:
    """Return non-deleted deal states, clipped to the range from ``start_date`` until ``as_of``."""
    return (
        build_deal_states(versions, as_of)
        .withColumn("first_day", F.greatest("first_day", F.lit(start_date)))
        .filter(~F.col("is_deleted") & (F.col("first_day") <= F.col("last_day")))
        .withColumnRenamed("system_modstamp", "valid_from")
        .select("opportunity_id", "first_day", "last_day", *STATE_COLUMNS)
    )


def append_new_snapshots(
    versions: DataFrame, snapshots: Table, as_of: date
) -> DataFrame:
    """Incrementally append spans from the stored watermark onward, and return all spans."""
    watermark = date.fromisoformat(
        snapshots.progress().get("covered_until", str(MIN_DATE))
    )
    if watermark < as_of:
        snapshots.append(
            build_state_spans(versions, watermark, as_of), {"covered_until": as_of}
        )
    return snapshots.read()


def build_daily_snapshots(spans: DataFrame, versions: DataFrame) -> DataFrame:
    """Explode spans to daily rows, enriched with each deal's current state.

    The current state is joined at read time because a stored copy would go stale.
    """
    current_deals = get_latest_deals(versions).select(
        "opportunity_id",
        F.col("stage_name").alias("live_stage_name"),
        F.col("net_arr").alias("live_net_arr"),
    )
    daily = spans.join(current_deals, "opportunity_id", "left").select(
        "opportunity_id",
        F.explode(F.sequence("first_day", "last_day")).alias("snapshot_date"),
        *STATE_COLUMNS,
        "live_stage_name",
        "live_net_arr",
        to_money(F.col("live_net_arr") - F.col("net_arr")).alias("net_arr_drift"),
    )
    return daily.withColumn(
        "is_month_end", F.last_day("snapshot_date") == F.col("snapshot_date")
    )


def opportunity_daily_snapshot(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Update the snapshot table and return daily snapshots with each deal's current state."""
    versions = RawTables(spark, data_dir)["opportunity_versions"]
    table = Warehouse(spark, warehouse).table("deal_snapshots")
    return build_daily_snapshots(append_new_snapshots(versions, table, as_of), versions)
