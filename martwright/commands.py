"""Operational commands that run against user-specified databases, files and tables."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from martwright import DEFAULT_AS_OF
from martwright.exports.unload import export_window
from martwright.functions.dates import utc_now
from martwright.ingest.clones import SNAPSHOT_DATE, roll_up_clones
from martwright.ingest.extract import parse_manifest, run_extract
from martwright.ingest.registry_logs import load_downloads
from martwright.ingest.scores import load_scores
from martwright.ingest.sheets import load_sheet
from martwright.ingest.windows import ExtractTimeBounds
from martwright.plans.models import ModelRun, get_failing_models, require_successful_run
from martwright.plans.usage_report import (
    COUNTERS,
    prepare_counter_tables,
    publish_usage_report,
)
from martwright.plans.warehouse import get_daily_models
from martwright.privacy.erasure import erase_from_tables
from martwright.quality.checks import DataTestFailure
from martwright.quality.reconciliation import compare_with_golden, reconcile_counts
from martwright.session import create_local_df
from martwright.sources.database import JdbcSource
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.application import current_rows
from martwright.streaming.arrivals import read_file_stream
from martwright.streaming.builds import upsert_builds
from martwright.streaming.events import (
    deduplicate_event_stream,
    monitor_events,
    sketch_visitors,
)
from martwright.streaming.sessions import track_sessions
from martwright.web.monthly_events import EVENT_TABLE, read_recent_events

log = logging.getLogger(__name__)


def run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    select: Sequence[str] = (),
    as_of: date = DEFAULT_AS_OF,
    full_refresh: bool = False,
    force: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Build the daily models in dependency order and test their keys.

    Select models as NAME or tag:TAG, with a leading + to include upstream models and a trailing +
    for downstream models. A full refresh only rebuilds protected models when it is forced.
    """
    raw = RawTables(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    results = ModelRun(get_daily_models(as_of), raw, tables, full_refresh, force).build(
        select, resume
    )
    return require_successful_run(results)


def failing(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the models whose last build or key test failed."""
    return get_failing_models(Warehouse(spark, warehouse))


def extract(
    spark: SparkSession,
    manifest: str,
    load_type: str,
    source: str,
    warehouse: str,
    table: str | None = None,
    replica_time: datetime | None = None,
    first_mark: datetime | None = None,
    jdbc_options: Mapping[str, str] | None = None,
) -> None:
    """Extract the tables listed in a TOML manifest from a JDBC URL or a folder of Parquet dumps.

    The load type is incremental, backfill, full_copy or trial.
    """
    table_specs = parse_manifest(Path(manifest).read_text(encoding="utf-8"))
    if source.startswith("jdbc:"):
        keys = {spec.name: spec.key for spec in table_specs}
        read_source = JdbcSource(spark, source, keys, jdbc_options or {}).read
    else:
        read_source = RawTables(spark, source).as_landed
    now = utc_now()
    time_bounds = ExtractTimeBounds(now, replica_time or now, first_mark)
    run_extract(
        table_specs,
        load_type,
        read_source,
        Warehouse(spark, warehouse),
        time_bounds,
        only=table,
    )


def load_logs(
    spark: SparkSession,
    folder: str,
    warehouse: str,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Load the registry's JSON logs from dt=DATE partitions into the downloads table."""
    return load_downloads(
        folder, Warehouse(spark, warehouse).table("downloads", "dt"), dates
    )


def recent_events(
    spark: SparkSession, warehouse: str, days: int, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Read the last N days of validated tracker events across monthly partitions."""
    return read_recent_events(
        Warehouse(spark, warehouse).table(EVENT_TABLE), days, as_of
    )


def load_csv(
    spark: SparkSession,
    path: str,
    columns: str,
    warehouse: str,
    table: str,
    append: bool = False,
) -> None:
    """Load a CSV sheet whose headers and types are declared as DDL."""
    loaded = load_sheet(path, columns, Warehouse(spark, warehouse).table(table), append)
    log.info("%s was %s.", path, "loaded" if loaded else "unchanged")


def load_score_batches(spark: SparkSession, batches: str, warehouse: str) -> DataFrame:
    """Load raw score batches from a Parquet folder and report changes in the latest scores."""
    return load_scores(spark.read.parquet(batches), Warehouse(spark, warehouse))


def roll_up(
    spark: SparkSession,
    folder: str,
    table: str,
    warehouse: str,
    since: date | None = None,
) -> None:
    """Add a table's dated clones, named TABLE_yyyyMMdd, to its rollup."""
    rollup_table = Warehouse(spark, warehouse).table(f"{table}_rollup", SNAPSHOT_DATE)
    log.info(
        "Rolled up %d clones.", len(roll_up_clones(folder, table, rollup_table, since))
    )


def usage_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    as_of: date = DEFAULT_AS_OF,
    counters: Mapping[str, object] | None = None,
    cached: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run the service's counter queries and merge them into the application's cached report."""
    inputs = prepare_counter_tables(RawTables(spark, data_dir))
    tables = Warehouse(spark, warehouse)
    return publish_usage_report(
        counters or COUNTERS, inputs, cached or {}, as_of, tables
    )


def reconcile(
    spark: SparkSession, source: str, warehouse: str, table: str
) -> DataFrame:
    """Reconcile an extracted table's recent row counts against the source Parquet dump."""
    target_df = current_rows(Warehouse(spark, warehouse).table(table).read())
    return reconcile_counts(RawTables(spark, source).as_landed(table), target_df)


def check_golden(
    spark: SparkSession, golden: str, warehouse: str, model: str, key: Sequence[str]
) -> None:
    """Check that the golden records in a Parquet table appear unchanged in a model."""
    tables = Warehouse(spark, warehouse)
    result = compare_with_golden(
        spark.read.parquet(golden), tables.table(model).read(), key
    )
    unmatched_table = tables.table(f"{model}_unmatched").replace(result.unmatched)
    if not result.passed:
        raise DataTestFailure(
            f"The golden records in {unmatched_table.path} are not in {model}."
        )


def export(
    spark: SparkSession,
    warehouse: str,
    model: str,
    begin: datetime,
    end: datetime,
    folder: str,
    time_column: str | None = None,
    single_file: bool = False,
) -> None:
    """Export a model's rows within a time window to CSV."""
    model_df = Warehouse(spark, warehouse).table(model).read()
    paths = export_window(model_df, time_column, (begin, end), folder, single_file)
    log.info("Exported %d files to %s.", len(paths), folder)


def erase(
    spark: SparkSession,
    warehouse: str,
    requests: str,
    current: Sequence[str] = (),
    histories: Sequence[str] = (),
    dry_run: bool = False,
) -> DataFrame:
    """Erase personal data for the email hashes listed in a text file, one per line."""
    tables = Warehouse(spark, warehouse)
    return erase_from_tables(
        tables, current, histories, spark.read.text(requests), dry_run
    )


def compact(spark: SparkSession, warehouse: str, table: str) -> None:
    """Compact a table's small files. Do not run concurrently with the job that writes to it."""
    target_table = Warehouse(spark, warehouse).table(table)
    target_table.replace(target_table.read(), target_table.progress())


def superseded(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """List a table's unreferenced folders for storage cleanup. Assumes no write is in progress."""
    folders = Warehouse(spark, warehouse).table(table).superseded_folders()
    return create_local_df(spark, zip(folders), "folder string")


def stream_builds(
    spark: SparkSession, inbox: str, warehouse: str, every: str | None = None
) -> None:
    """Upsert incoming build extracts into the current-state table, once or at an interval."""
    builds_table = Warehouse(spark, warehouse).table("streamed_builds", "id_range")
    upsert_builds(
        read_file_stream(spark, inbox, "ci_builds"), builds_table, every
    ).awaitTermination()


def stream_events(
    spark: SparkSession, inbox: str, warehouse: str, every: str | None = None
) -> None:
    """Deduplicate, count and sessionize incoming tracker events, once or at an interval."""
    events_df = read_file_stream(spark, inbox, "web_events")
    get_table = Warehouse(spark, warehouse).table
    queries = [
        deduplicate_event_stream(events_df, get_table("delivered_events"), every),
        *monitor_events(
            events_df, get_table("event_counts"), get_table("event_errors"), every
        ),
        sketch_visitors(events_df, get_table("visitor_sketches"), every),
        track_sessions(events_df, get_table("gap_sessions", "ended_on"), every),
    ]
    if every:
        spark.streams.awaitAnyTermination()
    for query in queries:
        query.awaitTermination()


COMMANDS = (
    run,
    failing,
    extract,
    load_logs,
    recent_events,
    load_csv,
    load_score_batches,
    roll_up,
    usage_report,
    reconcile,
    check_golden,
    export,
    erase,
    compact,
    superseded,
    stream_builds,
    stream_events,
)
