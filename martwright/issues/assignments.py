"""Merge request assignment and unassignment events, parsed from notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import all_matches
from martwright.operators.joins import skewed_fan_out_join, lookup
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.staging.application import current_rows, deduplicate_rows

ASSIGNMENT_NOTE_PATTERN = r"\A(assigned to|unassigned|Reassigned)"
MENTION_PATTERN = r"@([^\s,]+)"
UNASSIGNED_MARKER = "unassigned "


def extract_assignments(notes: DataFrame, users: DataFrame) -> DataFrame:
    """Return one row per assignment mention and matching user, excluding blocked users."""
    text = F.col("note_text")
    parts = F.split(text, UNASSIGNED_MARKER)
    segments = [
        F.when(text.startswith("Reassigned"), text).alias("reassigned"),
        F.when(text.startswith("assigned"), F.get(parts, 0)).alias("assigned"),
        F.get(parts, 1).alias("unassigned"),
    ]
    is_assignment = (F.col("noteable_type") == "MergeRequest") & text.rlike(
        ASSIGNMENT_NOTE_PATTERN
    )
    note_columns = ["id", "noteable_id", "author_id", "created_at"]
    usernames = F.posexplode(all_matches("segment", MENTION_PATTERN))
    mentions = (
        deduplicate_rows(notes.filter(is_assignment))
        .unpivot(note_columns, segments, "event_kind", "segment")
        .select(
            *note_columns, "event_kind", usernames.alias("rank_in_event", "username")
        )
    )
    is_blocked = F.col("user_state").eqNullSafe("blocked")
    blocked_authors = users.filter(is_blocked).select(F.col("id").alias("author_id"))
    valid_users = users.filter(~is_blocked).select(
        "username", F.col("id").alias("event_user_id")
    )
    valid_mentions = materialize(
        lookup(mentions, blocked_authors, "author_id", "left_anti")
    )
    return skewed_fan_out_join(valid_mentions, valid_users, "username").select(
        F.col("id").alias("note_id"),
        "event_kind",
        "rank_in_event",
        "event_user_id",
        F.col("noteable_id").alias("merge_request_id"),
        F.col("created_at").alias("note_created_at"),
    )


def assignment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse merge request notes into assignment events with resolved user ids."""
    raw = RawTables(spark, data_dir)
    return extract_assignments(raw["issue_notes"], current_rows(raw["app_users"]))
