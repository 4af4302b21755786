"""Streaming deduplication and monitoring of tracker events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import date_of
from martwright.functions.payloads import is_malformed_json
from martwright.functions.rules import first_match
from martwright.operators.dedupe import deduplicate_by_key
from martwright.product.active_users import ACTIVITY_WINDOW_DAYS, SKETCH_BITS
from martwright.session import SHUFFLE_PARTITIONS, materialize
from martwright.sources.tables import Progress, Table
from martwright.staging import tracker
from martwright.streaming.arrivals import start_table_sink

STATE_STORE = "spark.sql.streaming.stateStore"
# For state too large for memory: keep it on disk and checkpoint only each batch's changes.
LARGE_STATE_CONF = {
    f"{STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}
# For daily aggregates that are combined before the shuffle: use few partitions, because each
# partition's state store is checkpointed on every batch.
SMALL_STATE_CONF = {SHUFFLE_PARTITIONS: "2"}


def deduplicate_event_stream(
    events: DataFrame, target: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the first delivery of each event id and drop later duplicates.

    Duplicates can arrive many weeks apart, so a watermark would either miss them or drop late
    first deliveries. Instead, Spark's keyed state tracks every id and emits the new ones in each
    batch, so the target table is never read. ``dropDuplicates`` can't choose which row of a batch
    to keep, so the events are unioned with the new ids and the earliest is selected in the sink.
    """
    new_ids = events.select(F.col("event_id").alias("new_id")).dropDuplicates()

    def append_new_events(batch: DataFrame, progress: Progress) -> None:
        events_and_ids = materialize(batch)
        batch_new_ids = events_and_ids.select(
            F.col("new_id").alias("event_id")
        ).dropna()
        batch_events = events_and_ids.filter(F.isnull("new_id")).drop("new_id")
        deduplicated = deduplicate_by_key(
            batch_events, ["event_id"], ["uploaded_at", "collector_tstamp"]
        )
        target.append(
            deduplicated.join(batch_new_ids, "event_id", "left_semi"), progress
        )

    stream = events.unionByName(new_ids, allowMissingColumns=True)
    return start_table_sink(
        stream, target, append_new_events, trigger_interval, LARGE_STATE_CONF
    )


def _upsert_aggregates(
    aggregates: DataFrame,
    keys: Sequence[str],
    table: Table,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Upsert the changed rows of a small streaming aggregate, computing each batch only once."""

    def upsert_batch(batch: DataFrame, progress: Progress) -> None:
        table.upsert(materialize(batch), keys, progress=progress)

    return start_table_sink(
        aggregates, table, upsert_batch, trigger_interval, SMALL_STATE_CONF
    )


def with_validation_result(events: DataFrame) -> DataFrame:
    """Add ``error_reason`` (null for valid events) and the reporting date ``event_day``."""
    reason = first_match(
        [
            (F.col("app_id").isNull(), "missing app_id"),
            (F.col("reported_at").isNull(), "unreadable derived_tstamp"),
        ]
    )
    event_time = F.when(reason.isNull(), tracker.corrected_time("reported_at"))
    return events.withColumn("reported_at", tracker.reported_time()).withColumns(
        {
            "error_reason": reason,
            "event_day": date_of(F.coalesce(event_time, "collector_tstamp")),
        }
    )


def count_daily_events(events: DataFrame) -> DataFrame:
    """Count valid and invalid event deliveries per day in a streaming or batch DataFrame."""
    is_valid = F.col("error_reason").isNull()
    return (
        with_validation_result(events)
        .groupBy("event_day")
        .agg(
            F.count_if(is_valid).alias("good_count"),
            F.count_if(~is_valid).alias("bad_count"),
            F.count_if(is_valid & is_malformed_json("unstruct_event")).alias(
                "bad_unstruct_count"
            ),
        )
    )


def monitor_events(
    events: DataFrame, counts: Table, errors: Table, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain daily counts and quarantine invalid events with their error reason.

    The state is only one row per day, so no watermark is needed and late events are always counted.
    """
    invalid_events = (
        with_validation_result(events)
        .filter(F.col("error_reason").isNotNull())
        .drop("reported_at")
    )
    return [
        _upsert_aggregates(
            count_daily_events(events), ["event_day"], counts, trigger_interval
        ),
        start_table_sink(invalid_events, errors, errors.append, trigger_interval),
    ]


def sketch_visitors(
    events: DataFrame, sketches: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain an event count and a HyperLogLog sketch of visitors per application and day.

    A sliding window would put every event into 28 groups, so ``rolling_visitors`` merges the daily
    sketches instead.
    """
    daily_sketches = (
        tracker.get_visitor_events(events)
        .filter(F.col("app_id").isNotNull())
        .groupBy("app_id", date_of("collector_tstamp").alias("event_day"))
        .agg(
            F.count("*").alias("event_count"),
            # Hash first: sketches ignore empty strings, which are valid cookie values.
            F.hll_sketch_agg(F.xxhash64("domain_userid"), SKETCH_BITS).alias(
                "visitors"
            ),
        )
    )
    return _upsert_aggregates(
        daily_sketches, ["app_id", "event_day"], sketches, trigger_interval
    )


def rolling_visitors(sketches: DataFrame) -> DataFrame:
    """Count events and estimate visitors per application over the 28 days ending on each date."""
    window_end_dates = F.sequence(
        "event_day", F.date_add("event_day", ACTIVITY_WINDOW_DAYS - 1)
    )
    return (
        sketches.withColumn("window_last_day", F.explode(window_end_dates))
        .groupBy("app_id", "window_last_day")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("visitors")).alias("visitor_count"),
        )
    )
