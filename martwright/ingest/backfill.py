"""Backfill a table after a source schema change, with no downtime for readers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.sources.raw import LOAD_METADATA_COLUMNS, with_load_time
from martwright.sources.tables import Progress, Table

TRIAL_ROWS = 100_000
# Upcast narrow types on landing so that the source can widen them without forcing a reload.
LANDING_TYPE_MAP = {"tinyint": "int", "smallint": "int", "float": "double"}
AUDIT_COLUMNS = frozenset({*LOAD_METADATA_COLUMNS, "run_number"})


def cast_to_landing_types(source: DataFrame) -> DataFrame:
    """Cast source columns to the types used by the landing table."""
    return source.select(
        *[F.col(c).cast(LANDING_TYPE_MAP.get(t, t)) for c, t in source.dtypes]
    )


def schema_has_changed(source: DataFrame, target: Table) -> bool:
    """Return whether the target is missing or its column names differ, ignoring audit columns."""
    if not target.exists():
        return True
    return (
        set(source.columns) - AUDIT_COLUMNS
        != set(target.read().columns) - AUDIT_COLUMNS
    )


def run_trial_load(source: DataFrame, trial_table: Table) -> int:
    """Smoke-test reading and writing a table with a small sample; return the loaded row count."""
    return (
        trial_table.replace(cast_to_landing_types(source).limit(TRIAL_ROWS))
        .read()
        .count()
    )


def compute_range_boundaries(rows: DataFrame, key: str, range_count: int) -> list[int]:
    """Return the max id of every range but the last, using percentiles because ids are sparse."""
    if range_count < 2:
        return []
    percentiles = [i / range_count for i in range(1, range_count)]
    return sorted(set(rows.agg(F.percentile_approx(key, percentiles)).first()[0] or []))


def backfill(
    source: DataFrame,
    key: str,
    target: Table,
    loaded_at: datetime,
    range_count: int = 4,
    stop_after: int | None = None,
    progress: Progress | None = None,
) -> bool:
    """Reload a changed table in ascending id ranges and swap it in; return whether it is current.

    Each range is committed to a staging table, so a run that fails or hits the ``stop_after`` range
    limit resumes after the highest loaded id. ``progress`` is retained from the first run.
    """
    if not schema_has_changed(source, target):
        return True
    staging_table = target.successor()
    remaining_df = with_load_time(cast_to_landing_types(source), loaded_at)
    is_resumed = not schema_has_changed(source, staging_table)
    if is_resumed and (max_loaded_id := staging_table.greatest(key)) is not None:
        remaining_df = remaining_df.filter(F.col(key) > max_loaded_id)

    boundaries = compute_range_boundaries(remaining_df, key, range_count)
    ranges = list(zip([None, *boundaries], [*boundaries, None]))
    for lower, upper in ranges[:stop_after]:
        batch_df = (
            remaining_df if lower is None else remaining_df.filter(F.col(key) > lower)
        )
        batch_df = batch_df if upper is None else batch_df.filter(F.col(key) <= upper)
        if lower is None and not is_resumed:
            staging_table.replace(batch_df, progress)
        else:
            staging_table.append(batch_df)
    if ranges[:stop_after] != ranges:
        return False
    target.swap_in_successor()
    return True
