"""Compute usage counters per namespace for any number of weekly report dates in one pass."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import date_of, timestamp_literal
from martwright.session import (
    QUERY_ERRORS,
    summarize_error,
    materialize,
    run_concurrently,
    create_local_df,
)
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.application import get_user_comments, current_rows

MONDAY = 0
VALUES_SCHEMA = (
    "ping_date date, namespace_id bigint, counter_name string, counter_value bigint"
)
ERRORS_TABLE = "namespace_counter_errors"
ERRORS_SCHEMA = "counter_name string, first_date date, last_date date, message string"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CounterDefinition:
    """A count of rows, or ``distinct`` values, created in the ``window_days`` up to a report date.

    If ``window_days`` is None, it is an all-time count.
    """

    source: Callable[[RawTables], DataFrame]
    window_days: int | None = 28
    distinct: str | None = None

    @property
    def columns(self) -> list[str]:
        """The columns that must be non-null for a row to be counted."""
        return ["namespace_id", self.distinct] if self.distinct else ["namespace_id"]


def _get_builds(raw: RawTables) -> DataFrame:
    return current_rows(raw["ci_builds"]).select(
        "namespace_id", "user_id", "created_at"
    )


def _get_comments(raw: RawTables) -> DataFrame:
    return get_user_comments(raw["issue_notes"]).select("namespace_id", "created_at")


COUNTERS = {
    "builds_28d": CounterDefinition(_get_builds),
    "build_users_28d": CounterDefinition(_get_builds, distinct="user_id"),
    "notes_28d": CounterDefinition(_get_comments),
    "builds_all_time": CounterDefinition(_get_builds, window_days=None),
}


def list_report_dates(start: date, end: date) -> list[date]:
    """Return the report dates (Mondays) from ``start`` to ``end``, inclusive."""
    days = (start + timedelta(days=offset) for offset in range((end - start).days + 1))
    return [day for day in days if day.weekday() == MONDAY]


def _explode_report_dates(
    date_ranges: DataFrame, ping_dates: Sequence[date]
) -> DataFrame:
    """Explode to one row per report date from ``first_seen`` to ``last_seen``, inclusive."""
    weekly_dates = F.sequence("first_seen", "last_seen", F.expr("INTERVAL 7 DAYS"))
    exploded = date_ranges.withColumn("ping_date", F.explode(weekly_dates))
    return exploded.filter(F.col("ping_date").isin(*ping_dates))


def _compute_windowed_values(
    seen: DataFrame, counter: CounterDefinition, ping_dates: Sequence[date]
) -> DataFrame:
    """Compute rolling-window counts, pre-aggregating by report date range before exploding."""
    window_end = F.date_add(date_of("created_at"), counter.window_days)
    last_seen = F.least(
        F.date_sub(F.next_day(window_end, "Mon"), 7), F.lit(max(ping_dates))
    )
    date_ranges = (
        seen.withColumn("last_seen", last_seen)
        .filter(F.col("first_seen") <= F.col("last_seen"))
        .groupBy(*counter.columns, "first_seen", "last_seen")
        .count()
    )
    value = F.count_distinct(counter.distinct) if counter.distinct else F.sum("count")
    exploded = _explode_report_dates(date_ranges, ping_dates)
    return exploded.groupBy("ping_date", "namespace_id").agg(
        value.alias("counter_value")
    )


def _compute_all_time_values(
    seen: DataFrame, counter: CounterDefinition, ping_dates: Sequence[date]
) -> DataFrame:
    """Compute a running total, forward-filled across weeks with no new rows."""
    if counter.distinct:
        seen = seen.groupBy(*counter.columns).agg(
            F.min("first_seen").alias("first_seen")
        )
    window = Window.partitionBy("namespace_id").orderBy("first_seen")
    range_end = F.date_sub(F.lead("first_seen").over(window), 7)
    totals = (
        seen.groupBy("namespace_id", "first_seen")
        .count()
        .withColumn("counter_value", F.sum("count").over(window))
        .withColumn("last_seen", F.coalesce(range_end, F.lit(max(ping_dates))))
    )
    return _explode_report_dates(totals, ping_dates).select(
        "ping_date", "namespace_id", "counter_value"
    )


def compute_counter_values(
    rows: DataFrame, counter: CounterDefinition, ping_dates: Sequence[date]
) -> DataFrame:
    """Return non-zero counts per namespace at 00:00 on each date. Window bounds are inclusive."""
    just_before = F.timestamp_add("MICROSECOND", F.lit(-1), "created_at")
    first_seen = F.greatest(
        F.next_day(date_of(just_before), "Mon"), F.lit(min(ping_dates))
    )
    seen = (
        rows.filter(F.col("created_at") <= timestamp_literal(max(ping_dates)))
        .dropna(subset=counter.columns)
        .withColumn("first_seen", first_seen)
    )
    compute_values = (
        _compute_all_time_values
        if counter.window_days is None
        else _compute_windowed_values
    )
    return compute_values(seen, counter, ping_dates)


def _run_counters(
    counters: Mapping[str, CounterDefinition],
    raw: RawTables,
    ping_dates: Sequence[date],
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Return values and errors by counter name. Counters with the same source share one scan."""
    results, errors = {}, {}

    def run_counter(name: str, rows: DataFrame) -> None:
        try:
            values = materialize(
                compute_counter_values(rows, counters[name], ping_dates)
            )
            results[name] = values.withColumn("counter_name", F.lit(name))
        except QUERY_ERRORS as error:
            errors[name] = summarize_error(error)

    def run_source_counters(source: Callable[[RawTables], DataFrame]) -> None:
        names = [name for name, counter in counters.items() if counter.source is source]
        try:
            run_concurrently(
                raw.spark, partial(run_counter, rows=materialize(source(raw))), names
            )
        except QUERY_ERRORS as error:
            errors.update(dict.fromkeys(names, summarize_error(error)))

    run_concurrently(
        raw.spark,
        run_source_counters,
        {counter.source for counter in counters.values()},
    )
    return results, errors


def backfill_counters(
    counters: Mapping[str, CounterDefinition],
    raw: RawTables,
    ping_dates: Sequence[date],
    warehouse: Warehouse,
) -> DataFrame:
    """Overwrite counter values for the given Mondays. Counter errors are recorded, not raised."""
    if not ping_dates or any(day.weekday() != MONDAY for day in ping_dates):
        raise ValueError("Report dates must be one or more Mondays.")
    spark = warehouse.spark
    results, errors = _run_counters(counters, raw, ping_dates)
    if errors:
        log.error("Counters failed: %s", errors)
        failures = [
            (name, min(ping_dates), max(ping_dates), msg)
            for name, msg in errors.items()
        ]
        warehouse.table(ERRORS_TABLE).append(
            create_local_df(spark, failures, ERRORS_SCHEMA)
        )
    df = reduce(
        DataFrame.unionByName,
        results.values(),
        create_local_df(spark, [], VALUES_SCHEMA),
    )
    is_recomputed = F.col("ping_date").isin(*ping_dates) & F.col("counter_name").isin(
        *results
    )
    table = warehouse.table("namespace_counters", partition_by="ping_month")
    table.replace_where(
        is_recomputed, df.withColumn("ping_month", F.trunc("ping_date", "month"))
    )
    return table.read().drop("ping_month")


def namespace_metric_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first_date: date = date(2023, 2, 6),
    last_date: date = date(2024, 1, 29),
    counters: Collection[str] = tuple(COUNTERS),
) -> DataFrame:
    """Backfill the selected counters per namespace for every Monday in a date range."""
    return backfill_counters(
        {name: COUNTERS[name] for name in counters},
        RawTables(spark, data_dir),
        list_report_dates(first_date, last_date),
        Warehouse(spark, warehouse),
    )
