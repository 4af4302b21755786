"""The behaviour star schema: a structured event fact with event, page, browser and OS dimensions."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import (
    date_of,
    month_of,
    month_start,
    shift_months,
    timestamp_literal,
)
from martwright.functions.keys import surrogate_key
from martwright.operators.dimensions import add_new_members, build_attribute_dimension
from martwright.operators.partitions import staged_by_month
from martwright.session import run_concurrently
from martwright.sources.raw import SCHEMAS, RawTables
from martwright.sources.tables import Table, Warehouse
from martwright.staging.tracker import get_valid_events

DIMENSIONS = {
    "event_sk": ("se_category", "se_action", "se_label"),
    "page_sk": ("page_urlhost", "page_urlpath"),
    "browser_sk": ("br_family",),
    "os_sk": ("os_family",),
}
ATTRIBUTES = [name for names in DIMENSIONS.values() for name in names]
RETENTION_MONTHS = 25


def plan_batch_boundaries(
    day_ends: Sequence[datetime], high_water_mark: datetime | None
) -> list[datetime]:
    """Split the pending days into batches of at most a month and return their end timestamps.

    ``day_ends`` holds each day's last event timestamp. A batch that would be empty starts at the
    next day with events, so a gap in the data cannot stall the load.
    """
    batch_ends, upper_bound = [], None
    for day_end in sorted(day_ends):
        if upper_bound is not None and day_end <= upper_bound:
            batch_ends[-1] = day_end
            continue
        upper_bound = shift_months(
            batch_ends[-1] if batch_ends else high_water_mark or day_end, 1
        )
        if day_end > upper_bound:
            upper_bound = shift_months(day_end, 1)
        batch_ends.append(day_end)
    return batch_ends


def load_behavior_events(
    events: DataFrame, warehouse: Warehouse, as_of: date, max_steps: int | None = None
) -> DataFrame:
    """Load events after the high-water mark, drop expired months and return the fact table.

    The raw table is read once, regardless of the number of batches. Source columns that are not in
    the declared schema are passed through to the fact table. Dimensions are loaded first so that
    a fact row never references a missing member.
    """
    fact = warehouse.table("behavior_events", partition_by="behavior_month")
    retention_start = month_start(as_of, -RETENTION_MONTHS)
    high_water_mark = fact.greatest("behavior_at", in_last_partition=True)
    extra_columns = sorted(
        set(events.columns) - set(StructType.fromDDL(SCHEMAS["web_events"]).names)
    )
    structured_events = get_valid_events(
        events,
        F.col("event_type") == "struct",
        ["domain_sessionid", *ATTRIBUTES, *extra_columns],
    )
    is_new = F.col("event_at") > timestamp_literal(high_water_mark or date.min)
    backlog = (
        structured_events.filter(is_new & (date_of("event_at") >= retention_start))
        .withColumnRenamed("event_at", "behavior_at")
        .withColumn("behavior_month", month_of("behavior_at"))
    )
    with staged_by_month(backlog, "behavior_month") as staged:
        pending = staged.read()
        run_concurrently(
            warehouse.spark,
            partial(_add_dimension_members, pending, warehouse),
            DIMENSIONS,
        )
        _merge_pending_events(pending, fact, high_water_mark, max_steps)
    return fact.expire_before(retention_start).read()


def _add_dimension_members(pending: DataFrame, warehouse: Warehouse, key: str) -> None:
    members = build_attribute_dimension(pending, DIMENSIONS[key], key)
    add_new_members(
        warehouse.table(f"behavior_{key.removesuffix('_sk')}_dim"), members, key
    )


def _merge_pending_events(
    pending: DataFrame,
    fact: Table,
    high_water_mark: datetime | None,
    max_steps: int | None,
) -> None:
    """Upsert pending events in batches, each reading only its own monthly partitions."""
    surrogate_keys = {key: surrogate_key(*names) for key, names in DIMENSIONS.items()}
    fact_rows = pending.withColumns(surrogate_keys).drop(*ATTRIBUTES)
    event_time = F.col("behavior_at")
    day_ends = [
        end
        for _, end in pending.groupBy(date_of(event_time))
        .agg(F.max(event_time))
        .collect()
    ]
    previous_end = high_water_mark or datetime.min
    for batch_end in plan_batch_boundaries(day_ends, high_water_mark)[:max_steps]:
        months = {
            month_start(day_end)
            for day_end in day_ends
            if previous_end < day_end <= batch_end
        }
        in_batch = (event_time > timestamp_literal(previous_end)) & (
            event_time <= timestamp_literal(batch_end)
        )
        batch = fact_rows.filter(F.col("behavior_month").isin(*months) & in_batch)
        fact.upsert(batch, ["event_id"], within=months)
        previous_end = batch_end
    if not fact.exists():
        fact.replace(fact_rows.limit(0))


def behavior_event_fact(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    warehouse: str | None = None,
) -> DataFrame:
    """Load structured events into a star schema with a rolling 25-month retention period."""
    events = RawTables(spark, data_dir).as_landed("web_events")
    fact = load_behavior_events(events, Warehouse(spark, warehouse), as_of)
    return fact.select("event_id", "behavior_at", "domain_sessionid", *DIMENSIONS)
