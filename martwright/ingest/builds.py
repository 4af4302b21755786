"""Maintain the latest record for each CI build and parse its build options."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_PREVIOUS_RUN
from martwright.functions.dates import to_epoch
from martwright.functions.rules import decode
from martwright.functions.text import full_match, null_if_empty
from martwright.operators.incremental import (
    get_high_water_mark,
    id_range,
    materialize_batch,
    get_runs_to_replay,
)
from martwright.sources.raw import RawTables
from martwright.sources.tables import Table, Warehouse
from martwright.staging.application import current_rows

# Build failure codes defined by the source application.
FAILURE_REASONS = {
    0: "unknown_failure",
    1: "config_error",
    2: "external_validation_failure",
    3: "user_not_verified",
    20: "activity_limit_exceeded",
    21: "size_limit_exceeded",
}
TEXT_OPTIONS = {"image_name": "image", "environment_name": "environment"}
NUMBER_OPTIONS = {"retry_count": "retry", "timeout_seconds": "timeout"}
OPTION_SEPARATOR = ": "


def merge_builds(extracts: DataFrame, target: Table) -> None:
    """Upsert the latest version of each build updated at or after the target's high-water mark.

    Older versions are skipped, so late-arriving data cannot overwrite a newer record. The table is
    partitioned by ``id_range``, and only the partitions in the batch are scanned and rewritten.
    """
    updates_df = extracts.filter(F.col("updated_at") >= get_high_water_mark(target))
    latest_df = current_rows(updates_df).withColumns(
        {
            "failure_name": decode("failure_reason", FAILURE_REASONS),
            "id_range": id_range("id"),
        }
    )
    batch = materialize_batch(latest_df, "id_range", "updated_at")
    target.upsert(batch.rows, ["id"], within=batch.partitions, progress=batch.progress)


def _extract_option_values(lines_col: str, key: str) -> Column:
    """Extract all values for a key from ``key: value`` lines, stripping enclosing single quotes."""
    prefix = key + OPTION_SEPARATOR

    def extract_value(line: Column) -> Column:
        return F.btrim(F.substr(line, F.lit(len(prefix) + 1)), F.lit("'"))

    return F.transform(
        F.filter(lines_col, lambda line: line.startswith(prefix)), extract_value
    )


def parse_build_options(builds: DataFrame) -> DataFrame:
    """Parse each build's top-level options into columns, using array functions instead of a pivot.

    For duplicate keys, the maximum valid value is used.
    """

    def parse_int(value: Column) -> Column:
        return F.when(full_match(value, "[0-9]{1,9}"), value.cast("int"))

    lines = F.split(F.coalesce("build_options", F.lit("")), "\n")
    options = F.filter(lines, lambda line: line.contains(OPTION_SEPARATOR))
    return builds.withColumn("options", options).select(
        "id",
        *[
            null_if_empty(F.array_max(_extract_option_values("options", key))).alias(
                name
            )
            for name, key in TEXT_OPTIONS.items()
        ],
        *[
            F.array_max(
                F.transform(_extract_option_values("options", key), parse_int)
            ).alias(name)
            for name, key in NUMBER_OPTIONS.items()
        ],
        F.size("options").alias("option_count"),
    )


def build_dedupe_merge(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    earlier_runs: Sequence[date] = (date(2023, 12, 1), DEFAULT_PREVIOUS_RUN),
) -> DataFrame:
    """Deduplicate and upsert builds, replaying ``earlier_runs`` first if the table is new."""
    extracts = RawTables(spark, data_dir)["ci_builds"]
    target = Warehouse(spark, warehouse).table(
        "current_builds", partition_by="id_range"
    )
    for run_date in get_runs_to_replay(target, earlier_runs):
        merge_builds(
            extracts.filter(F.col("_uploaded_at") < to_epoch(run_date)), target
        )
    merge_builds(extracts, target)
    return target.read().select(
        "id",
        "namespace_id",
        "user_id",
        "build_status",
        "failure_name",
        "finished_at",
        "updated_at",
    )


def build_options_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each build's serialized options into typed columns."""
    return parse_build_options(current_rows(RawTables(spark, data_dir)["ci_builds"]))
