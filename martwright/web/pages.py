"""The page dimension and the classification of page views into product stages."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_PREVIOUS_RUN
from martwright.functions.dates import date_of, timestamp_literal
from martwright.functions.rules import matching_labels
from martwright.functions.text import clean_url_path, full_match
from martwright.operators.incremental import (
    get_high_water_mark,
    materialize_batch,
    get_runs_to_replay,
)
from martwright.sources.raw import RawTables
from martwright.sources.tables import Table, Warehouse
from martwright.staging.tracker import get_valid_events

PAGE_KEY = ("page_urlhost", "page_urlpath")
PAGE_BUCKETS = 32
PATH_PARTS = ("page_group", "page_type", "page_sub_type")


class StageRule(NamedTuple):
    """Maps a page view to a stage if its full path matches ``pattern`` but not ``unless``."""

    rule_name: str
    stage_name: str
    pattern: str
    unless: str | None = None

    def applies_to(self, path_col: str) -> Column:
        """Return whether the path in ``path_col`` matches this rule."""
        matches = full_match(path_col, self.pattern)
        return matches & ~full_match(path_col, self.unless) if self.unless else matches


PROJECT_PATH_PATTERN = "(/[^/]++){2,}"
STAGE_RULES = (
    StageRule(
        "review_viewed", "create", PROJECT_PATH_PATTERN + "/merge_requests/[0-9]+"
    ),
    StageRule("files_viewed", "create", PROJECT_PATH_PATTERN + "/tree/.*"),
    StageRule("issue_viewed", "plan", PROJECT_PATH_PATTERN + "/issues(/[0-9]+)?"),
    StageRule("job_viewed", "verify", PROJECT_PATH_PATTERN + "/jobs/[0-9]+"),
    StageRule("item_viewed", "manage", ".*/[0-9]+"),
    StageRule("settings_viewed", "manage", ".*/settings/.*", unless=".*/tree/.*"),
)


def _build_page_dimension(sightings: DataFrame) -> DataFrame:
    """Aggregate page events or existing dimension rows into one dimension row per page."""
    path_parts = [
        F.split_part("clean_url_path", F.lit("/"), F.lit(position)).alias(name)
        for position, name in enumerate(PATH_PARTS, start=1)
    ]
    return (
        sightings.groupBy(*PAGE_KEY)
        .agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.max("uploaded_at").alias("uploaded_at"),
        )
        .withColumn("clean_url_path", clean_url_path("page_urlpath"))
        .select(
            *PAGE_KEY,
            "clean_url_path",
            *path_parts,
            "first_seen_at",
            "last_seen_at",
            "uploaded_at",
        )
        .withColumn("page_bucket", F.pmod(F.xxhash64(*PAGE_KEY), F.lit(PAGE_BUCKETS)))
    )


def merge_pages(events: DataFrame, dimension: Table) -> None:
    """Upsert pages from newly uploaded events into a table partitioned by ``page_bucket``.

    The high-water mark tracks upload time, so late-arriving events are included.
    """
    new_events = events.filter(F.col("uploaded_at") > get_high_water_mark(dimension))
    seen_at_columns = dict.fromkeys(
        ["first_seen_at", "last_seen_at"], F.col("collector_tstamp")
    )
    page_events = new_events.dropna(subset=PAGE_KEY).withColumns(seen_at_columns)
    batch = materialize_batch(
        _build_page_dimension(page_events), "page_bucket", "uploaded_at"
    )
    dimension.upsert(
        batch.rows, PAGE_KEY, _build_page_dimension, batch.partitions, batch.progress
    )


def build_stage_events(events: DataFrame, rules: Sequence[StageRule]) -> DataFrame:
    """Return one row per page view and matching rule, evaluating all rules in a single pass."""
    matched_rules = matching_labels(
        (
            rule.applies_to("page_urlpath"),
            F.struct(F.lit(rule.rule_name), F.lit(rule.stage_name)),
        )
        for rule in rules
    )
    columns = ["domain_userid", "page_urlpath"]
    return get_valid_events(events, F.col("event_type") == "page_view", columns).select(
        "event_id",
        F.inline(matched_rules).alias("rule_name", "stage_name"),
        date_of("event_at").alias("event_date"),
        *columns,
    )


def web_page_dimension(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    earlier_runs: Sequence[date] = (DEFAULT_PREVIOUS_RUN,),
) -> DataFrame:
    """Maintain the page dimension, replaying ``earlier_runs`` first if the table is new."""
    events = RawTables(spark, data_dir)["web_events"]
    dimension = Warehouse(spark, warehouse).table(
        "web_pages", partition_by="page_bucket"
    )
    for run_date in get_runs_to_replay(dimension, earlier_runs):
        merge_pages(
            events.filter(F.col("uploaded_at") < timestamp_literal(run_date)), dimension
        )
    merge_pages(events, dimension)
    return dimension.read().drop("uploaded_at", "page_bucket")


def page_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify page views into product-stage events by their path."""
    return build_stage_events(RawTables(spark, data_dir)["web_events"], STAGE_RULES)
