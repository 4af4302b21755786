"""Ping payloads flattened to path/value rows, so new metrics require no schema change."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_PREVIOUS_RUN
from martwright.functions.dates import month_of, timestamp_literal
from martwright.operators.flatten import flatten_json
from martwright.operators.incremental import get_runs_to_replay
from martwright.sources.raw import RawTables
from martwright.sources.tables import Table, Warehouse
from martwright.staging.pings import (
    PING_ORDER,
    TIMEOUT_SENTINEL,
    get_valid_pings_ordered,
)


def flatten_pings(pings: DataFrame) -> DataFrame:
    """Return one row per valid ping and payload node. Timed-out counters are set to 0 and flagged.

    Pings are sorted by time before flattening, so the much larger output is written without a shuffle.
    """
    payloads = get_valid_pings_ordered(pings).select(*PING_ORDER, "payload")
    has_timed_out = F.col("number").eqNullSafe(TIMEOUT_SENTINEL)
    return flatten_json(payloads, "payload").select(
        F.col("id").alias("ping_id"),
        F.col("path").alias("metrics_path"),
        "value_type",
        F.when(has_timed_out, 0.0).otherwise(F.col("number")).alias("metric_number"),
        F.col("text").alias("metric_text"),
        has_timed_out.alias("has_timed_out"),
        F.col("created_at").alias("ping_created_at"),
        month_of("created_at").alias("ping_month"),
    )


def upsert_flattened_pings(pings: DataFrame, table: Table) -> None:
    """Upsert pings created at or after the watermark (the latest stored creation time).

    Pings are immutable, so the stored rows that match the batch on ping and path are exactly
    those at the watermark. This avoids a join, and each payload is parsed only once.
    """
    watermark = timestamp_literal(
        table.greatest("ping_created_at", in_last_partition=True) or date.min
    )
    is_in_batch = (F.col("ping_month") >= month_of(watermark)) & (
        F.col("ping_created_at") >= watermark
    )
    batch = flatten_pings(pings.filter(F.col("created_at") >= watermark))
    table.preclustered().replace_where(is_in_batch, batch)


def ping_metric_flatten(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    earlier_runs: Sequence[date] = (DEFAULT_PREVIOUS_RUN,),
) -> DataFrame:
    """Incrementally load ping paths and values, replaying ``earlier_runs`` first if the table is new."""
    pings = RawTables(spark, data_dir)["usage_pings"]
    table = Warehouse(spark, warehouse).table("ping_metrics", partition_by="ping_month")
    for run_date in get_runs_to_replay(table, earlier_runs):
        upsert_flattened_pings(
            pings.filter(F.col("created_at") < timestamp_literal(run_date)), table
        )
    upsert_flattened_pings(pings, table)
    return table.read().drop("ping_created_at", "ping_month")
