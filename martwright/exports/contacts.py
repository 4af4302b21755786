"""Incremental contact feed for the marketing system, which should only receive changed records."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF, DEFAULT_PREVIOUS_RUN
from martwright.exports.unload import export_window
from martwright.functions.dates import start_of_day, to_epoch
from martwright.operators.history import with_last_changed
from martwright.operators.incremental import get_runs_to_replay
from martwright.sources.csv_files import read_csv
from martwright.sources.raw import RawTables
from martwright.sources.tables import Table, Warehouse
from martwright.staging.application import current_rows

TRACKED_COLUMNS = ("email", "full_name", "job_title", "user_state")


def build_contacts(
    users_df: DataFrame, contacts_table: Table, built_at: datetime
) -> DataFrame:
    """Rebuild contacts from rows uploaded by ``built_at``, tracking when each one last changed.

    A build older than the stored one is skipped, as it would revert later changes.
    """
    if str(built_at) < contacts_table.progress().get("built_at", ""):
        return contacts_table.read()
    uploaded_df = users_df.filter(F.col("_uploaded_at") <= to_epoch(built_at))
    current_df = current_rows(uploaded_df).select("id", *TRACKED_COLUMNS)
    previous_df = contacts_table.read() if contacts_table.exists() else None
    updated_df = with_last_changed(
        current_df, previous_df, "id", TRACKED_COLUMNS, built_at
    )
    return contacts_table.replace(updated_df, {"built_at": built_at}).read()


def changed_contact_export(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    warehouse: str | None = None,
    earlier_runs: Sequence[date] = (DEFAULT_PREVIOUS_RUN,),
) -> DataFrame:
    """Export the contacts that changed in the last day's builds and return the exported rows."""
    users_df = RawTables(spark, data_dir)["app_users"]
    tables = Warehouse(spark, warehouse)
    for run_date in [
        *get_runs_to_replay(tables.table("contacts"), earlier_runs, as_of),
        as_of,
    ]:
        contacts_df = build_contacts(
            users_df, tables.table("contacts"), start_of_day(run_date)
        )
    window = (start_of_day(as_of) - timedelta(days=1), start_of_day(as_of))
    output_dir = f"{tables.path}/outbox/contacts"
    paths = export_window(
        contacts_df, "last_changed", window, output_dir, single_file=True
    )
    return read_csv(spark, paths, contacts_df.schema)
