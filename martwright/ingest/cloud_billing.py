"""Ingest the cloud billing export, which has no primary key and restates lines in later exports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_PREVIOUS_RUN
from martwright.functions.dates import month_of, timestamp_literal
from martwright.functions.keys import content_hash
from martwright.functions.numbers import zero_if_null
from martwright.functions.text import full_match
from martwright.operators.dimensions import add_new_members
from martwright.operators.incremental import (
    get_high_water_mark,
    materialize_batch,
    get_runs_to_replay,
)
from martwright.session import run_concurrently
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse

COST_TYPE = "decimal(38,6)"
CHILD_TABLES = {"billing_credits": "credits", "billing_labels": "resource_labels"}


def _sum_credits() -> Column:
    """Sum the amounts in a row's ``credits`` array; return null if it has no credits."""
    amount_type = "decimal(24,6)"
    total = F.aggregate(
        "credits",
        F.lit(0).cast(amount_type),
        lambda acc, credit: (acc + zero_if_null(credit["amount"])).cast(amount_type),
    )
    return F.when(F.size("credits") > 0, total)


def billing_lines(exports: DataFrame) -> DataFrame:
    """Deduplicate billing lines by content, computing costs from each line's latest export.

    Identical rows within an export are separate charges, counted in ``occurrences``.
    """
    content_cols = [name for name in exports.columns if name != "exported_at"]
    gross_cost = (F.col("gross_cost") * F.col("occurrences")).cast(COST_TYPE)
    month = F.col("invoice_month")
    first_day = F.make_date(month.substr(1, 4), month.substr(5, 2), F.lit(1))
    return (
        exports.groupBy(*content_cols, "exported_at")
        .count()
        .groupBy(*content_cols)
        .agg(
            F.max("exported_at").alias("exported_at"),
            F.max_by("count", "exported_at").alias("occurrences"),
        )
        .withColumns(
            {
                "line_key": content_hash(*content_cols),
                "invoice_month": F.when(
                    full_match(month, "[0-9]{4}(0[1-9]|1[0-2])"), first_day
                ),
                "usage_month": month_of("usage_start_time"),
                "cost_before_credits": gross_cost,
                "total_credits": (_sum_credits() * F.col("occurrences")).cast(
                    COST_TYPE
                ),
            }
        )
        .withColumn(
            "total_cost", (gross_cost + zero_if_null("total_credits")).cast(COST_TYPE)
        )
    )


def merge_exports(exports: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert billing lines exported after the high-water mark, with their credits and labels.

    Credits and labels are part of the line key, so their tables are append-only. The lines table
    stores the high-water mark and is committed last, so a run that fails earlier is safe to retry.
    The key also covers the usage month, so only the batch's month partitions are scanned.
    """
    target = warehouse.table("billing_lines", partition_by="usage_month")
    new_exports = exports.filter(F.col("exported_at") > get_high_water_mark(target))
    lines_df, months, progress = materialize_batch(
        billing_lines(new_exports), "usage_month", "exported_at"
    )

    def merge_child_table(name: str) -> None:
        child_df = lines_df.select(
            "line_key", "usage_month", F.inline(CHILD_TABLES[name])
        )
        child_table = warehouse.table(name, partition_by="usage_month")
        add_new_members(
            child_table, child_df, "line_key", F.col("usage_month").isin(months)
        )

    run_concurrently(warehouse.spark, merge_child_table, CHILD_TABLES)
    costs_df = lines_df.drop(*CHILD_TABLES.values())
    return target.upsert(
        costs_df, ["line_key"], within=months, progress=progress
    ).read()


def cloud_billing_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    earlier_runs: Sequence[date] = (DEFAULT_PREVIOUS_RUN,),
) -> DataFrame:
    """Upsert exported billing lines, replaying ``earlier_runs`` first if the table is new."""
    exports = RawTables(spark, data_dir)["cloud_billing"]
    tables = Warehouse(spark, warehouse)
    for run_date in get_runs_to_replay(tables.table("billing_lines"), earlier_runs):
        merge_exports(
            exports.filter(F.col("exported_at") < timestamp_literal(run_date)), tables
        )
    return merge_exports(exports, tables).select(
        "usage_start_time",
        "project_id",
        F.col("sku.id").alias("sku_id"),
        "invoice_month",
        "exported_at",
        "occurrences",
        "cost_before_credits",
        "total_credits",
        "total_cost",
    )
