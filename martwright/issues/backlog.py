"""Daily snapshots of the issue backlog."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import date_of, date_sequence, shift_months
from martwright.functions.rules import first_match, is_true
from martwright.issues.labels import adds_labels, removes_labels
from martwright.operators.ordered import cumulative_window
from martwright.operators.periods import with_last_day
from martwright.session import repartition_by_keys
from martwright.sources.raw import RawTables

SEVERITY_LABELS = {f"S{level}": f'~"severity::{level}"' for level in (1, 2, 3, 4)}
REPORTED_MONTHS = 24


def _get_state_changes() -> dict[str, Column]:
    """Return a column per state flag: true if a note sets it, false if it clears it, else null."""
    text = F.col("note_text")
    changes_labels = adds_labels() | removes_labels()
    changes_state = F.col("is_system") & text.isin("closed", "reopened")
    return {"is_closed": F.when(changes_state, text == "closed")} | {
        name: F.when(changes_labels & text.contains(label), adds_labels())
        for name, label in SEVERITY_LABELS.items()
    }


def build_daily_issue_states(notes: DataFrame, as_of: date) -> DataFrame:
    """Build a daily snapshot of each recent issue's state, age and highest severity.

    An issue still counts as open on the day it is closed, whereas label changes apply the same
    day. Notes are aggregated to one row per issue and day before any window function runs, and
    missing dates are only filled in the final step.
    """
    changes = _get_state_changes()
    latest_flags = [
        F.max(F.when(F.isnotnull(name), F.struct("created_at", "id", name)))[
            name
        ].alias(name)
        for name in changes
    ]
    daily_changes = (
        notes.filter(F.col("noteable_type") == "Issue")
        .withColumns(changes)
        .groupBy(
            F.col("noteable_id").alias("issue_id"), date_of("created_at").alias("day")
        )
        .agg(*latest_flags)
    )
    issue_window = Window.partitionBy("issue_id").orderBy("day")
    running_window = cumulative_window(["issue_id"], ["day"])
    states = (
        with_last_day(
            repartition_by_keys(daily_changes, "issue_id"), ["issue_id"], "day", as_of
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in changes
            }
        )
        .withColumn("created_on", F.first("day").over(running_window))
        .withColumn("was_closed", F.lag("is_closed").over(issue_window))
        .filter(F.col("created_on") > shift_months(as_of, -REPORTED_MONTHS))
    )
    is_same_day = F.col("report_date") == F.col("day")
    is_closed = F.when(is_same_day, F.col("was_closed")).otherwise(F.col("is_closed"))
    age_days = F.datediff("report_date", "created_on")
    severity = first_match(
        [(F.col(name), name) for name in SEVERITY_LABELS], "No Severity"
    )
    return states.withColumn(
        "report_date", F.explode(date_sequence("day", "last_day"))
    ).select(
        "issue_id",
        "report_date",
        F.when(is_closed, "closed").otherwise("open").alias("issue_state"),
        F.when(~is_true(is_closed), age_days).alias("open_age_days"),
        severity.alias("severity"),
    )


def open_issue_daily(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the daily state, age and severity of each recent issue."""
    return build_daily_issue_states(RawTables(spark, data_dir)["issue_notes"], as_of)
