"""Dated backups of tables that cannot be rebuilt from their sources."""

from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from martwright import DEFAULT_AS_OF
from martwright.operators.compare import compare_tables
from martwright.quality.checks import DataTestFailure
from martwright.session import run_concurrently, create_local_df
from martwright.sources.raw import RawTables
from martwright.sources.tables import Table, Warehouse

BACKUP_MANIFEST = (
    "namespace_copies",
    "opportunity_versions",
    "crm_accounts",
    "cloud_billing",
)
MAX_FILE_BYTES = 2**30
REPORT_SCHEMA = """
    table_name string, backup_date date, source_rows bigint, restored_rows bigint,
    differing_rows bigint, file_count bigint"""


def get_backup_table(backups: Warehouse, table_name: str, backup_date: date) -> Table:
    """Return a table's backup for a given date. Each backup folder is self-contained."""
    return backups.table(f"{table_name}/{backup_date}")


def write_backup(
    rows: DataFrame, backup_table: Table, max_file_bytes: int = MAX_FILE_BYTES
) -> int:
    """Overwrite a backup and return its file count. A failed write keeps the previous backup.

    Files follow the source partitioning, which avoids a shuffle and normally keeps them well under
    the size limit. If a file is too large, the rows are repartitioned evenly and written again.
    """
    file_sizes: list[int] = []

    def validate_file_sizes(written_df: DataFrame) -> None:
        file_sizes[:] = [
            backup_table.files.size(unquote(url)) for url in written_df.inputFiles()
        ]
        if max(file_sizes) > max_file_bytes:
            raise DataTestFailure(
                f"A backup file takes more than {max_file_bytes} bytes."
            )

    try:
        backup_table.replace(rows, audit=validate_file_sizes)
    except DataTestFailure:
        num_partitions = 2 * (sum(file_sizes) // max_file_bytes + 1)
        backup_table.replace(
            rows.repartition(num_partitions), audit=validate_file_sizes
        )
    return len(file_sizes)


def table_backup(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    warehouse: str | None = None,
    manifest: Sequence[str] = BACKUP_MANIFEST,
) -> DataFrame:
    """Back up the manifest's tables, restore each one and compare it with its source."""
    raw = RawTables(spark, data_dir)
    backups = Warehouse(spark, warehouse)

    def back_up_and_verify(table_name: str) -> tuple:
        source_df = raw.as_landed(table_name)
        file_count = write_backup(
            source_df, get_backup_table(backups, table_name, as_of)
        )
        restored_df = get_backup_table(backups, table_name, as_of).read()
        return table_name, as_of, *compare_tables(source_df, restored_df), file_count

    return create_local_df(
        spark, run_concurrently(spark, back_up_and_verify, manifest), REPORT_SCHEMA
    )
