"""A small sample of recent raw events for development."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import timestamp_literal
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse

HASH_BUCKETS = 16_384


def at_most(rows: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample exactly ``max_rows`` rows uniformly and repeatably by key hash, or all rows if fewer.

    ``limit`` would pass the whole sample through one task. Instead, whole hash buckets are selected
    in parallel, and only the last one is truncated.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(HASH_BUCKETS))
    remaining = max_rows
    if rows.count() > max_rows:
        for bucket_id, row_count in sorted(rows.groupBy(bucket).count().collect()):
            if row_count > remaining:
                return rows.filter(bucket < bucket_id).union(
                    rows.filter(bucket == bucket_id).limit(remaining)
                )
            remaining -= row_count
    return rows


def web_event_dev_sample(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    warehouse: str | None = None,
    days: int = 7,
    max_rows: int = 5_000_000,
) -> DataFrame:
    """Replace the development sample with the raw events uploaded in the last ``days`` days."""
    start_time = timestamp_literal(as_of - timedelta(days=days - 1))
    events_df = RawTables(spark, data_dir).as_landed("web_events")
    recent_df = events_df.filter(F.col("uploaded_at") >= start_time)
    sample_table = Warehouse(spark, warehouse).table("web_event_sample")
    sample_df = sample_table.replace(at_most(recent_df, max_rows, "event_id")).read()
    return sample_df.select("event_id", "event_type", "collector_tstamp", "uploaded_at")
