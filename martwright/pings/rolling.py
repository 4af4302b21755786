"""Rolling 13-month and 6-month fact tables of integer ping metrics."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import date_of, month_of, month_start, timestamp_literal
from martwright.functions.rules import decode
from martwright.operators.flatten import extract_integer_leaves
from martwright.operators.incremental import get_runs_to_replay
from martwright.pings.metrics import TIME_FRAMES
from martwright.sources.raw import SCHEMAS, RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.pings import (
    INSTALLATION_KEY,
    PING_ORDER,
    TIMEOUT_SENTINEL,
    get_valid_pings_ordered,
)

LONG_FACT = "ping_metrics_13_months"
LONG_MONTHS = 13
SHORT_FACT = "ping_metrics_6_months"
SHORT_MONTHS = 6


def extract_ping_metrics(pings: DataFrame) -> DataFrame:
    """Return one row per valid ping and metric, passing through columns added to the source schema."""
    extra_columns = sorted(
        set(pings.columns) - set(StructType.fromDDL(SCHEMAS["usage_pings"]).names)
    )
    payloads = get_valid_pings_ordered(pings).select(
        *PING_ORDER, *INSTALLATION_KEY, *extra_columns, "payload"
    )
    has_timed_out = F.col("value") == TIMEOUT_SENTINEL
    return extract_integer_leaves(payloads, "payload").select(
        F.col("id").alias("ping_id"),
        F.col("path").alias("metrics_path"),
        *INSTALLATION_KEY,
        date_of("created_at").alias("ping_date"),
        decode("section", TIME_FRAMES).alias("time_frame"),
        F.when(has_timed_out, 0).otherwise(F.col("value")).alias("metric_value"),
        has_timed_out.alias("has_timed_out"),
        *extra_columns,
        month_of("created_at").alias("ping_month"),
    )


def refresh_rolling_facts(
    pings: DataFrame, warehouse: Warehouse, run_date: date
) -> DataFrame:
    """Merge pings up to 00:00 on ``run_date``, expire old months and rebuild the 6-month fact table.

    Pings are immutable, so the merge only needs to overwrite the batch's date range. Both fact
    tables evolve to match the current source schema. Returns the 13-month fact table.
    """
    long_fact, short_fact = (
        warehouse.table(name, "ping_month") for name in (LONG_FACT, SHORT_FACT)
    )
    first_month = month_start(run_date, -LONG_MONTHS)
    month = F.col("ping_month")
    watermark = max(
        long_fact.greatest("ping_date", in_last_partition=True) or first_month,
        first_month,
    )
    created_at = F.col("created_at")
    is_new = (created_at >= timestamp_literal(watermark)) & (
        created_at < timestamp_literal(run_date)
    )
    batch = extract_ping_metrics(pings.filter(is_new))
    ping_date = F.col("ping_date")
    is_in_batch = (
        (month >= month_start(watermark))
        & (ping_date >= watermark)
        & (ping_date < run_date)
    )
    long_fact.preclustered().replace_where(is_in_batch, batch)
    stored_metrics = (
        long_fact.keep_columns(batch.columns).expire_before(first_month).read()
    )

    in_six_months = month >= month_start(run_date, -SHORT_MONTHS)
    short_fact.preclustered().replace(stored_metrics.filter(in_six_months))
    return stored_metrics.withColumn("in_six_months", in_six_months).drop("ping_month")


def ping_metric_rolling_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    as_of: date = date(2024, 5, 1),
    earlier_runs: Sequence[date] = (date(2023, 10, 15), DEFAULT_AS_OF),
) -> DataFrame:
    """Refresh the rolling 13- and 6-month fact tables, replaying ``earlier_runs`` if they are new."""
    pings = RawTables(spark, data_dir).as_landed("usage_pings")
    tables = Warehouse(spark, warehouse)
    for run_date in get_runs_to_replay(tables.table(LONG_FACT), earlier_runs, as_of):
        refresh_rolling_facts(pings, tables, run_date)
    return refresh_rolling_facts(pings, tables, as_of)
