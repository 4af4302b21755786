"""Redirect resolution for moved and duplicate issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import join_array
from martwright.operators.dedupe import latest_per_key
from martwright.operators.hierarchy import trace_to_root
from martwright.sources.raw import RawTables

REDIRECT_PATTERN = r"\A(?:moved to|marked as a duplicate of) #([0-9]{1,18})\z"


def resolve_redirects(notes: DataFrame) -> DataFrame:
    """Resolve each issue's redirect chain, excluding chains with cycles or missing targets.

    If an issue has several redirects, moves take precedence over duplicates, and ties are broken
    by the highest note id.
    """
    target_id = F.regexp_extract("note_text", REDIRECT_PATTERN, 1).try_cast("bigint")
    is_move = F.when(
        F.col("target").isNotNull(), F.col("note_text").startswith("moved")
    )
    candidates = (
        notes.filter(F.col("noteable_type") == "Issue")
        .withColumn("target", F.when(F.col("is_system"), target_id))
        .select(
            F.col("noteable_id").alias("issue_id"),
            "id",
            "target",
            is_move.alias("is_move"),
        )
    )
    issues = latest_per_key(candidates, ["issue_id"], ["is_move", "id"])
    return trace_to_root(issues, "issue_id", "target", F.col("issue_id")).select(
        "issue_id",
        F.col("root").alias("final_issue_id"),
        join_array(F.reverse("path")).alias("issue_lineage"),
        (F.col("depth") > 1).alias("is_redirected"),
    )


def issue_redirect_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map moved and duplicate issues to their final target issue."""
    return resolve_redirects(RawTables(spark, data_dir)["issue_notes"])
