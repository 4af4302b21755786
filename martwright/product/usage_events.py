"""Usage event fact table, conformed from the application's tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import (
    count_unit_boundaries,
    date_of,
    from_epoch,
    month_list,
    month_of,
    month_start,
    timestamp_literal,
)
from martwright.functions.numbers import zero_if_null, sum_if
from martwright.operators.joins import as_of_lookup, lookup
from martwright.operators.partitions import backfill_months
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.application import (
    BLOCKED_STATES,
    FREE_PLAN,
    PAID_PLANS,
    get_user_comments,
    current_rows,
)

RETAINED_MONTHS = 24
GRAIN_STRUCT_TYPE = "struct<grain: string, entity_id: bigint, other_id: bigint>"


@dataclass(frozen=True)
class EventDefinition:
    """An event source: each record from ``rows`` is an event by ``user_column`` at ``created_at``."""

    name: str
    rows: Callable[[RawTables], DataFrame]
    user_column: str


EVENT_DEFINITIONS = (
    EventDefinition(
        "build_created", lambda raw: current_rows(raw["ci_builds"]), "user_id"
    ),
    EventDefinition(
        "note_created", lambda raw: get_user_comments(raw["issue_notes"]), "author_id"
    ),
)


def build_conformed_events(
    raw: RawTables, definitions: Sequence[EventDefinition] = EVENT_DEFINITIONS
) -> DataFrame:
    """Union all event sources into a common schema, dropping events with a null timestamp."""
    sources = [
        definition.rows(raw).select(
            F.lit(definition.name).alias("event_name"),
            F.col("id").alias("source_id"),
            F.col("created_at").alias("event_at"),
            F.col(definition.user_column).alias("user_id"),
            "namespace_id",
        )
        for definition in definitions
    ]
    return reduce(DataFrame.union, sources).filter(F.col("event_at").isNotNull())


def with_plan(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``plan_at_event`` and ``plan_was_paid`` from the namespace snapshot as of each event."""
    plan_history = snapshots.select(
        F.col("id").alias("namespace_id"),
        from_epoch("_uploaded_at").alias("observed_at"),
        F.nullif("plan_name", F.lit(FREE_PLAN)).alias("plan_at_event"),
    )
    return (
        as_of_lookup(events, plan_history, "namespace_id", "event_at", "observed_at")
        .fillna({"plan_at_event": FREE_PLAN})
        .withColumn("plan_was_paid", F.col("plan_at_event").isin(*PAID_PLANS))
    )


def filter_valid_events(
    events: DataFrame, users: DataFrame, snapshots: DataFrame, as_of: date
) -> DataFrame:
    """Return valid events within the retention window, with the plan at event time.

    Drops events from blocked users and events dated before the user was created, which come from
    imported projects. Events from unknown users are kept.
    """
    user_attributes = users.select(
        F.col("id").alias("user_id"), "user_state", "created_at"
    )
    is_recent = F.col("event_at") >= timestamp_literal(
        month_start(as_of, -RETAINED_MONTHS)
    )
    valid_events = (
        lookup(events.filter(is_recent), user_attributes, "user_id")
        .withColumn(
            "days_since_user_creation",
            count_unit_boundaries("day", "created_at", "event_at"),
        )
        .filter(
            F.col("user_state").isNull() | ~F.col("user_state").isin(*BLOCKED_STATES)
        )
        .filter(zero_if_null("days_since_user_creation") >= 0)
        .drop("user_state", "created_at")
    )
    return with_plan(valid_events, snapshots)


def explode_by_grain(df: DataFrame) -> DataFrame:
    """Explode each row into a 'user' and a 'namespace' ``grain`` row, keyed by ``entity_id``.

    Distinct users and distinct namespaces can then be counted in a single aggregation, whereas two
    ``count_distinct`` calls would triple the rows.
    """
    grain_structs = F.array(
        F.struct(F.lit("user"), "user_id", "namespace_id").cast(GRAIN_STRUCT_TYPE),
        F.struct(F.lit("namespace"), "namespace_id", "user_id").cast(GRAIN_STRUCT_TYPE),
    )
    return df.select("*", F.inline(grain_structs)).drop("user_id", "namespace_id")


def build_daily_rollups(events: DataFrame) -> DataFrame:
    """Count daily events, distinct users and distinct namespaces by user, by namespace and overall."""
    group_keys = ["event_date", "event_name"]
    dated_events = events.withColumn("event_date", date_of("event_at"))
    entity_counts = (
        explode_by_grain(
            dated_events.groupBy(*group_keys, "user_id", "namespace_id").count()
        )
        .groupBy("grain", *group_keys, "entity_id")
        .agg(F.sum("count").alias("event_count"), F.count("other_id").alias("others"))
    )
    is_user = F.col("grain") == "user"
    has_entity_id = F.col("entity_id").isNotNull()
    entity_rollups = entity_counts.filter(has_entity_id).withColumns(
        {
            "user_count": F.when(is_user, 1).otherwise(F.col("others")),
            "namespace_count": F.when(is_user, F.col("others")).otherwise(1),
        }
    )
    instance_rollups = entity_counts.groupBy(*group_keys).agg(
        sum_if(is_user, "event_count").alias("event_count"),
        F.count_if(has_entity_id & is_user).alias("user_count"),
        F.count_if(has_entity_id & ~is_user).alias("namespace_count"),
    )
    instance_columns = {"grain": F.lit("instance"), "entity_id": F.lit(0)}
    return entity_rollups.drop("others").unionByName(
        instance_rollups.withColumns(instance_columns)
    )


def usage_event_fact(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    warehouse: str | None = None,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Write valid usage events and their plans by month, as a full refresh or a range backfill."""
    raw = RawTables(spark, data_dir)
    users = current_rows(raw["app_users"])
    events = filter_valid_events(
        build_conformed_events(raw), users, raw["namespace_copies"], as_of
    )
    fact_rows = events.withColumn("event_month", month_of("event_at"))
    fact_table = Warehouse(spark, warehouse).table(
        "usage_events", partition_by="event_month"
    )
    if first_month is None:
        fact_table.replace(fact_rows)
    else:
        months = month_list(first_month, last_month or first_month)
        backfill_months(
            fact_table,
            lambda batch_months: fact_rows.filter(
                F.col("event_month").isin(*batch_months)
            ),
            months,
        )
    return fact_table.read().drop("event_month")


def usage_daily_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usage events per day by user, by namespace and for the whole service."""
    return build_daily_rollups(build_conformed_events(RawTables(spark, data_dir)))
