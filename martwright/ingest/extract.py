"""Entry point for database extracts: run a given load type on the tables in a manifest."""

import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from martwright.ingest.backfill import (
    backfill,
    schema_has_changed,
    run_trial_load,
    cast_to_landing_types,
)
from martwright.ingest.full_copies import land_copies, add_load_metadata
from martwright.ingest.windows import ExtractTimeBounds, catch_up
from martwright.sources.tables import Warehouse

LOAD_TYPES = ("incremental", "backfill", "full_copy", "trial")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceTable:
    """A manifest entry. A table without ``updated_at`` can only be loaded as a full copy."""

    name: str
    key: str = "id"
    updated_at: str | None = None


def parse_manifest(text: str) -> list[SourceTable]:
    """Parse TOML with one section per table, specifying its ``key`` and ``updated_at`` columns."""
    return [
        SourceTable(name, **columns) for name, columns in tomllib.loads(text).items()
    ]


def run_extract(
    manifest: Sequence[SourceTable],
    load_type: str,
    read_source: Callable[[str], DataFrame],
    warehouse: Warehouse,
    bounds: ExtractTimeBounds,
    only: str | None = None,
) -> dict[str, int]:
    """Run one of the ``LOAD_TYPES`` on the eligible tables and return each target's row count."""
    if load_type not in LOAD_TYPES:
        raise ValueError(f"The load type must be one of {', '.join(LOAD_TYPES)}.")
    selected_tables = [table for table in manifest if only in (None, table.name)]
    if only and not selected_tables:
        raise ValueError(f"The manifest has no table {only}.")
    row_counts = {}
    for table in selected_tables:
        is_eligible = load_type == "trial" or (load_type == "full_copy") == (
            table.updated_at is None
        )
        if is_eligible:
            source = cast_to_landing_types(read_source(table.name))
            row_counts[table.name] = _load(table, load_type, source, warehouse, bounds)
            log.info(
                "The target of %s has %d rows.", table.name, row_counts[table.name]
            )
    return row_counts


def _load(
    table: SourceTable,
    load_type: str,
    source: DataFrame,
    warehouse: Warehouse,
    bounds: ExtractTimeBounds,
) -> int:
    if load_type == "trial":
        return run_trial_load(source, warehouse.table(f"{table.name}_trial"))
    target = warehouse.table(
        table.name, "copy_day" if load_type == "full_copy" else None
    )
    if load_type == "full_copy":
        land_copies(add_load_metadata(source, table.name, bounds.run_time), target)
    elif load_type == "backfill":
        backfill(
            source,
            table.key,
            target,
            bounds.run_time,
            progress={"mark": bounds.horizon},
        )
    elif (target.exists() or target.successor().exists()) and schema_has_changed(
        source, target
    ):
        log.warning(
            "Skipping the incremental load of %s: a backfill is pending.", table.name
        )
    else:
        catch_up(source, table.updated_at, target, bounds)
    return target.read().count() if target.exists() else 0
