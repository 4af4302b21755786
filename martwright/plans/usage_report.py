"""Compute the hosted service's usage report in the warehouse instead of in production.

Counters are SQL queries in a nested mapping that mirrors the report's structure. Some counters
cannot be computed from tables; the application supplies those as a cached report.
"""

import json
import logging
import uuid
from collections.abc import Mapping
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import start_of_day
from martwright.session import (
    QUERY_ERRORS,
    summarize_error,
    materialize,
    run_concurrently,
    create_local_df,
)
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.application import current_rows, deduplicate_rows

REPORT_WINDOW = timedelta(days=28)
WINDOW_FILTER_SQL = (
    "WHERE created_at BETWEEN to_timestamp_ntz(:begin) AND to_timestamp_ntz(:end)"
)
COUNTERS = {
    "counts": {
        "builds": "SELECT count(*) FROM {builds}",
        "failed_builds": "SELECT count(*) FROM {builds} WHERE build_status = 'failed'",
        "users": "SELECT count(*) FROM {users}",
        "notes": "SELECT count(*) FROM {notes}",
    },
    "monthly": {
        "verify": {
            "build_users": "SELECT count(DISTINCT user_id) FROM {builds} "
            + WINDOW_FILTER_SQL
        },
        "plan": {
            "note_authors": "SELECT count(DISTINCT author_id) FROM {notes} "
            + WINDOW_FILTER_SQL
        },
    },
}
METRICS_SCHEMA = (
    "metrics_path string, metric_value bigint, value_source string, has_error boolean"
)
REPORTS_SCHEMA = (
    "run_id string, ping_date date, report string, colliding_paths array<string>"
)
ERRORS_SCHEMA = "run_id string, ping_date date, metrics_path string, message string"

NestedMapping = Mapping[str, Any]

log = logging.getLogger(__name__)


def flatten_dict(nested: NestedMapping, prefix: str = "") -> dict[str, Any]:
    """Flatten a nested mapping into a dict keyed by dot-separated paths."""
    flat = {}
    for key, value in nested.items():
        is_nested = isinstance(value, Mapping)
        flat |= (
            flatten_dict(value, f"{prefix}{key}.")
            if is_nested
            else {prefix + key: value}
        )
    return flat


def unflatten_dict(flat: Mapping[str, Any]) -> dict[str, Any]:
    """Rebuild a nested dict from dot-separated paths; the inverse of ``flatten_dict``."""
    nested: dict[str, Any] = {}
    for path, value in flat.items():
        *parent_keys, leaf_key = path.split(".")
        node = nested
        for key in parent_keys:
            node = node.setdefault(key, {})
        node[leaf_key] = value
    return nested


def prepare_counter_tables(raw: RawTables) -> dict[str, DataFrame]:
    """Deduplicate and materialize the source tables once, for reuse by all ``COUNTERS``."""
    builds = current_rows(raw["ci_builds"])
    tables = {
        "builds": builds.select("id", "user_id", "build_status", "created_at"),
        "users": current_rows(raw["app_users"]).select(
            "id", "user_state", "created_at"
        ),
        "notes": deduplicate_rows(raw["issue_notes"]).select(
            "id", "author_id", "created_at"
        ),
    }
    return dict(zip(tables, run_concurrently(raw.spark, materialize, tables.values())))


def run_counters(
    spark: SparkSession,
    counters: NestedMapping,
    tables: Mapping[str, DataFrame],
    ping_date: date,
) -> tuple[dict[str, int | None], dict[str, str]]:
    """Run all counters concurrently and return their values and error messages, keyed by path.

    A counter is a scalar query. It references ``tables`` in braces, and may use the parameters
    ``:begin`` and ``:end``, which bound the 28 days up to ``ping_date``.
    """
    end = start_of_day(ping_date)
    window_params = {"begin": str(end - REPORT_WINDOW), "end": str(end)}
    values, errors = {}, {}

    def run_counter(counter: tuple[str, str]) -> None:
        path, query = counter
        try:
            result = spark.sql(
                f"SELECT CAST(({query}) AS BIGINT)", window_params, **tables
            )
            values[path] = result.first()[0]
        except (*QUERY_ERRORS, LookupError, ValueError) as error:
            errors[path] = summarize_error(error)

    run_concurrently(spark, run_counter, flatten_dict(counters).items())
    return dict(sorted(values.items())), dict(sorted(errors.items()))


def publish_usage_report(
    counters: NestedMapping,
    tables: Mapping[str, DataFrame],
    cached_report: NestedMapping,
    ping_date: date,
    warehouse: Warehouse,
) -> DataFrame:
    """Merge the counters into the cached report, store it, and return its metrics and errors.

    Query results override cached values on colliding paths. Errors go to a separate table, by path.
    """
    spark, run_id = warehouse.spark, uuid.uuid4().hex
    values, errors = run_counters(spark, counters, tables, ping_date)
    cached_values = flatten_dict(cached_report)
    colliding = [
        path
        for path in cached_values
        if any(_paths_overlap(path, other) for other in values)
    ]
    if colliding:
        log.info("Queries override the cached values of %s.", ", ".join(colliding))
    retained_values = {
        path: value for path, value in cached_values.items() if path not in colliding
    }

    failures = [(run_id, ping_date, path, message) for path, message in errors.items()]
    report = (
        run_id,
        ping_date,
        json.dumps(unflatten_dict(retained_values | values)),
        colliding,
    )
    warehouse.table("usage_report_errors").append(
        create_local_df(spark, failures, ERRORS_SCHEMA)
    )
    warehouse.table("usage_reports").append(
        create_local_df(spark, [report], REPORTS_SCHEMA)
    )
    metrics = [
        *[
            (path, value, "cache", False)
            for path, value in retained_values.items()
            if path not in errors
        ],
        *[(path, value, "query", False) for path, value in values.items()],
        *[(path, None, "query", True) for path in errors],
    ]
    return create_local_df(spark, metrics, METRICS_SCHEMA)


def _paths_overlap(path: str, other: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    return f"{path}.".startswith(f"{other}.") or f"{other}.".startswith(f"{path}.")
