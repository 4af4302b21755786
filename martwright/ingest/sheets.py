"""Ingest manually maintained spreadsheets exported as CSV."""

import re
from datetime import datetime

from pyspark.sql import DataFrame

from martwright.functions.dates import timestamp_literal, utc_now
from martwright.operators.compare import compare_tables
from martwright.quality.checks import DataTestFailure
from martwright.sources.csv_files import read_csv
from martwright.sources.tables import Table

LOAD_TIMESTAMP_COLUMN = "_updated_at"


def clean_column_name(header: str) -> str:
    """Normalize a header to a column name: 'Geo/Region' becomes ``geo_region``."""
    return re.sub("[ /]", "_", header).lower()


def _is_unchanged(sheet_df: DataFrame, table: Table) -> bool:
    if not table.exists():
        return False
    stored = table.read().drop(LOAD_TIMESTAMP_COLUMN)
    return (
        stored.dtypes == sheet_df.dtypes
        and not compare_tables(stored, sheet_df).differing_rows
    )


def load_sheet(
    path: str,
    schema: str,
    table: Table,
    append: bool = False,
    loaded_at: datetime | None = None,
) -> bool:
    """Overwrite a table with a sheet, or ``append`` to it, and return whether the sheet was loaded.

    ``schema`` declares the headers and their types as DDL. An overwrite is skipped if the data is
    unchanged, so the load timestamp reflects the last change. If the written row count differs
    from the file's, the load fails and the table is left unchanged.
    """
    raw_df = read_csv(table.spark, path, schema)
    sheet_df = raw_df.toDF(*map(clean_column_name, raw_df.columns))
    if not append and _is_unchanged(sheet_df, table):
        return False

    def validate_row_count(written_df: DataFrame) -> None:
        if (actual := written_df.count()) != (expected := sheet_df.count()):
            raise DataTestFailure(
                f"{path} has {expected} rows, but {actual} were stored."
            )

    df = sheet_df.withColumn(
        LOAD_TIMESTAMP_COLUMN, timestamp_literal(loaded_at or utc_now())
    )
    write = table.append if append else table.replace
    write(df, audit=validate_row_count)
    return True
