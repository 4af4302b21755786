"""Label additions and removals, parsed from system notes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import all_matches
from martwright.sources.raw import RawTables
from martwright.staging.application import THREAD_KEY

LABEL_PATTERN = '~"([^"]*)"'


def adds_labels() -> Column:
    """Return a predicate for system notes that add labels; user comments never match."""
    return F.col("is_system") & F.col("note_text").startswith("added ")


def removes_labels() -> Column:
    """Return a predicate for system notes that remove labels."""
    return F.col("is_system") & F.col("note_text").startswith("removed ")


def current_labels(notes: DataFrame) -> DataFrame:
    """Return the latest addition per thread and label, and the latest removal if strictly later."""
    added_at = F.max(F.when(F.col("is_addition"), F.col("created_at")))
    last_changed_at = F.max("created_at")
    removed_at = F.when(~last_changed_at.eqNullSafe(added_at), last_changed_at)
    return (
        notes.filter(adds_labels() | removes_labels())
        .withColumn("is_addition", adds_labels())
        .withColumn("label_name", F.explode(all_matches("note_text", LABEL_PATTERN)))
        .groupBy(*THREAD_KEY, "label_name")
        .agg(
            added_at.alias("added_at"),
            removed_at.alias("removed_at"),
            F.when(removed_at.isNull(), "added")
            .otherwise("removed")
            .alias("latest_state"),
        )
    )


def label_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each label's current state on each thread."""
    return current_labels(RawTables(spark, data_dir)["issue_notes"])
