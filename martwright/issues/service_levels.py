"""First-reply times of issue threads, evaluated against the support SLAs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import FRIDAY, SATURDAY, SUNDAY, seconds_between
from martwright.functions.rules import any_of, decode, is_true
from martwright.functions.text import all_matches
from martwright.issues.labels import adds_labels
from martwright.operators.dedupe import deduplicate_by_key, latest_per_key
from martwright.operators.joins import lookup
from martwright.session import materialize
from martwright.sources.raw import RawTables

NOTE_ORDER = ("created_at", "id")
PRIORITY_PATTERN = '~"priority::([^"]*)"'
# First-reply SLA in minutes, and the Friday cutoff hour from which a weekend grace period applies.
REPLY_SLA_MINUTES = {"urgent": 30, "high": 240, "normal": 480, "low": 1440}
WEEKEND_FROM_HOUR = {"high": 20, "normal": 16, "low": 1}
WEEKEND_MINUTES = 2880


def meets_service_level(opened_at: str, priority: str, reply_minutes: str) -> Column:
    """Return whether the first reply met the SLA.

    Only urgent tickets are handled on weekends. Other priorities have no limit if opened on
    Saturday, and every ticket opened on Sunday gets the longest SLA plus the weekend grace period.
    """
    weekday = F.dayofweek(opened_at)
    minutes = F.col(reply_minutes)
    is_past_cutoff = F.hour(opened_at) >= decode(priority, WEEKEND_FROM_HOUR)
    grace_minutes = F.when(
        (weekday == FRIDAY) & is_past_cutoff, WEEKEND_MINUTES
    ).otherwise(0)
    is_within_sla = any_of(
        [
            minutes <= decode(priority, REPLY_SLA_MINUTES) + grace_minutes,
            (weekday == SATURDAY) & F.col(priority).isin(*WEEKEND_FROM_HOUR),
            (weekday == SUNDAY)
            & (minutes <= max(REPLY_SLA_MINUTES.values()) + WEEKEND_MINUTES),
        ]
    )
    return is_true(is_within_sla)


def get_first_replies(notes: DataFrame) -> DataFrame:
    """Return when each ticket was opened and first replied to by someone other than its opener."""
    first_notes = deduplicate_by_key(notes, ["ticket_id"], NOTE_ORDER).select(
        "ticket_id",
        F.col("author_id").alias("opener_id"),
        F.col("created_at").alias("opened_at"),
    )
    user_comments = notes.filter(~F.col("is_system") & F.col("author_id").isNotNull())
    is_other_author = ~F.col("author_id").eqNullSafe(F.col("opener_id"))
    return (
        lookup(user_comments, first_notes, "ticket_id", "inner", is_other_author)
        .groupBy("ticket_id", "opened_at")
        .agg(F.min("created_at").alias("replied_at"))
    )


def evaluate_reply_sla(notes: DataFrame) -> DataFrame:
    """Return each answered ticket's first-reply time, priority as of that reply and SLA result."""
    replies = materialize(get_first_replies(notes))
    priority = F.try_element_at(all_matches("note_text", PRIORITY_PATTERN), F.lit(-1))
    labels = notes.filter(adds_labels()).select(
        "ticket_id", *NOTE_ORDER, priority.alias("priority")
    )
    as_of_reply = F.col("created_at") <= F.col("replied_at")
    priorities = lookup(labels.dropna(), replies, "ticket_id", "left_semi", as_of_reply)
    minutes = F.floor(seconds_between("opened_at", "replied_at") / 60).cast("bigint")
    return (
        replies.join(
            latest_per_key(priorities, ["ticket_id"], NOTE_ORDER), "ticket_id", "left"
        )
        .select("ticket_id", "opened_at", minutes.alias("reply_minutes"), "priority")
        .withColumn(
            "sla_met", meets_service_level("opened_at", "priority", "reply_minutes")
        )
    )


def support_first_reply_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each issue's first reply against the SLA for its priority at the time of reply."""
    notes = RawTables(spark, data_dir)["issue_notes"].filter(
        F.col("noteable_type") == "Issue"
    )
    return evaluate_reply_sla(notes.withColumnRenamed("noteable_id", "ticket_id"))
