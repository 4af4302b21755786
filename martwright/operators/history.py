"""Slowly changing dimensions, derived in bulk from full snapshots or maintained incrementally."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from martwright.functions.dates import MIN_DATE, date_of, timestamp_literal
from martwright.functions.rules import matching_labels
from martwright.operators.ordered import build_sliced_windows
from martwright.sources.tables import Audit, Table, Warehouse

CLOSED_ON = "closed_on"


def build_versions_from_snapshots(
    snapshots: DataFrame, key: str, loaded_at_col: str, batch_col: str
) -> DataFrame:
    """Deduplicate full snapshots into one row per distinct version, with its validity period.

    A version is valid from its first load until a millisecond before the key's next version. The
    last one stays open if the key is in the latest batch, and otherwise ends at the key's last
    load. Rows are deduplicated before any window, and a key's versions are sorted in daily slices.
    """
    data_cols = [
        name for name in snapshots.columns if name not in (loaded_at_col, batch_col)
    ]
    versions = snapshots.groupBy(*data_cols).agg(
        F.min(loaded_at_col).alias("valid_from"),
        F.max(loaded_at_col).alias("last_seen_at"),
        F.max(batch_col).alias("_batch"),
    )
    sliced, within_slice, across_slices = build_sliced_windows(
        versions, [key], ["valid_from"], date_of("valid_from")
    )

    def build_window_cols(
        window: WindowSpec, next_start: Column, last_load_col: str
    ) -> dict[str, Column]:
        """Return the next version's start, and the latest load and batch up to this version."""
        return {
            "_next_start": F.coalesce(next_start, F.lead("valid_from").over(window)),
            "_last_load": F.max(last_load_col).over(window),
            "_batch": F.max("_batch").over(window),
        }

    valid_to = F.coalesce(
        F.timestamp_add("MILLISECOND", F.lit(-1), "_next_start"),
        F.when(
            F.col("_batch") < snapshots.agg(F.max(batch_col)).scalar(),
            F.col("_last_load"),
        ),
    )
    return (
        sliced.withColumns(build_window_cols(within_slice, F.lit(None), "last_seen_at"))
        .withColumns(
            build_window_cols(across_slices, F.col("_next_start"), "_last_load")
        )
        .select(*data_cols, "valid_from", "last_seen_at", valid_to.alias("valid_to"))
        .withColumn("is_currently_valid", F.col("valid_to").isNull())
    )


@dataclass(frozen=True)
class Scd2Table:
    """An SCD Type 2 table with ``valid_from`` and ``valid_to``, updated from one snapshot per run.

    It is partitioned by the date of the run that closed a version. A run reads and rewrites only
    the open versions, so its cost doesn't grow with the history.
    """

    warehouse: Warehouse
    name: str
    key: str

    @property
    def table(self) -> Table:
        """The underlying table that stores the versions."""
        return self.warehouse.table(self.name, CLOSED_ON)

    def read(self) -> DataFrame:
        """Read all versions, open and closed."""
        return self.table.read().drop(CLOSED_ON)

    def last_run(self) -> date:
        """Return the date of the last captured snapshot, or ``MIN_DATE`` if there is none."""
        return date.fromisoformat(self.table.progress().get("last_run", str(MIN_DATE)))

    def seed(self, versions: DataFrame, run_date: date) -> None:
        """Initialize the history from versions that were derived in bulk."""
        self.table.replace(_with_closed_on(versions, run_date), {"last_run": run_date})

    def capture_newer(
        self,
        source: DataFrame,
        updated_at_col: str,
        run_date: date,
        audit: Audit | None = None,
    ) -> None:
        """Open a version wherever ``updated_at_col`` has advanced. Deleted keys stay open."""
        incoming = source.withColumnRenamed(updated_at_col, "valid_from")
        is_newer = F.col("new.valid_from") > F.col("old.valid_from")
        self._capture(incoming, is_newer, F.col("new.valid_from"), run_date, audit)

    def capture_changed(
        self, source: DataFrame, tracked_cols: Sequence[str], run_date: date
    ) -> None:
        """Open a version wherever ``tracked_cols`` differ, and close the versions of deleted keys.

        A snapshot that is no newer than the last one captured is ignored.
        """
        if run_date <= self.last_run():
            return
        old, new = (
            F.struct(*[f"{side}.{name}" for name in tracked_cols])
            for side in ("old", "new")
        )
        has_changed = F.col("new").isNull() | ~old.eqNullSafe(new)
        incoming = source.withColumn("valid_from", F.lit(run_date))
        self._capture(incoming, has_changed, F.lit(run_date), run_date)

    def _capture(
        self,
        incoming: DataFrame,
        should_close: Column,
        close_at: Column,
        run_date: date,
        audit: Audit | None = None,
    ) -> None:
        table = self.table
        null_valid_to = F.lit(None).cast(incoming.schema["valid_from"].dataType)
        versions = incoming.withColumn("valid_to", null_valid_to)
        if table.exists():
            open_versions = (
                table.read().filter(F.col(CLOSED_ON).isNull()).drop(CLOSED_ON)
            )
            merged_schema = open_versions.unionByName(
                versions, allowMissingColumns=True
            ).schema
            joined = (
                open_versions.to(merged_schema)
                .select(self.key, F.struct("*").alias("old"))
                .join(
                    versions.to(merged_schema).select(
                        self.key, F.struct("*").alias("new")
                    ),
                    self.key,
                    "full",
                )
            )
            old, new = F.col("old"), F.col("new")
            output_versions = matching_labels(
                [
                    (
                        old.isNotNull(),
                        old.withField("valid_to", F.when(should_close, close_at)),
                    ),
                    (old.isNull() | should_close, new),
                ]
            )
            versions = joined.select(F.inline(output_versions))
        rows = _with_closed_on(versions, run_date)
        table.replace_partitions(rows, [None], {"last_run": run_date}, audit)


def _with_closed_on(versions: DataFrame, run_date: date) -> DataFrame:
    return versions.withColumn(
        CLOSED_ON, F.when(F.col("valid_to").isNotNull(), F.lit(run_date))
    )


def with_last_changed(
    rows: DataFrame,
    previous: DataFrame | None,
    key: str,
    tracked_cols: Sequence[str],
    now: datetime,
) -> DataFrame:
    """Add ``last_changed``: the previous build's value if ``tracked_cols`` match, else ``now``.

    Columns are compared as strings, with null equal to the empty string, as they appear in a CSV.
    """
    if previous is None:
        return rows.withColumn("last_changed", timestamp_literal(now))
    tracked_values = F.array(
        *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in tracked_cols]
    )
    previous_state = previous.select(
        key, tracked_values.alias("_before"), "last_changed"
    )
    retained_timestamp = F.when(
        tracked_values == F.col("_before"), F.col("last_changed")
    )
    return rows.join(previous_state, key, "left").select(
        *rows.columns,
        F.coalesce(retained_timestamp, timestamp_literal(now)).alias("last_changed"),
    )
