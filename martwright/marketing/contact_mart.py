"""Contact mart for campaign targeting, with one row per contact.

A contact is identified by email address and covers all users who share it. Plans, trials and
subscriptions are joined to a contact through the top-level namespaces that those users own.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import date_of, month_start, timestamp_literal
from martwright.functions.numbers import to_money, zero_if_null
from martwright.functions.rules import (
    bucketize_inclusive,
    decode,
    matching_labels,
    is_true,
)
from martwright.functions.text import join_array
from martwright.marketing.mailing_list import (
    classify_contact,
    is_mailable,
    with_contact_email,
)
from martwright.operators.joins import lookup
from martwright.pings.customers import get_monthly_license_usage
from martwright.product.active_users import GROUP_STAGES, build_product_group_events
from martwright.sources.raw import RawTables
from martwright.staging import billing
from martwright.staging.application import (
    BLOCKED_STATES,
    FREE_PLAN,
    PAID_PLANS,
    TRIAL_PLAN,
    snapshot_date,
    current_rows,
    newest_copy,
)

PLANS = (FREE_PLAN, TRIAL_PLAN, *PAID_PLANS)
STAGES = sorted(set(GROUP_STAGES.values()))
# Post-trial campaign cutoffs in days: follow-up, offer (while most conversions occur), win-back.
TRIAL_CAMPAIGN_DAYS = (10, 60, 400)


def _summarize_subscriptions(
    charges: DataFrame, pings: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate subscriptions and the account's self-managed users per paying namespace ``id``."""
    last_month = month_start(as_of, -1)
    license_usage = get_monthly_license_usage(
        pings.filter(F.col("created_at") >= timestamp_literal(last_month))
    )
    account_usage = (
        lookup(billing.get_account_licenses(charges), license_usage, "license", "inner")
        .groupBy("account_id")
        .agg(F.max("active_users").alias("self_managed_users"))
    )
    active_charges = billing.get_reportable_charges(charges, as_of).filter(
        F.col("last_month") == last_month
    )
    return (
        lookup(active_charges, account_usage, "account_id")
        .groupBy(F.col("namespace_id").alias("id"))
        .agg(
            F.count_distinct("subscription_name").alias("subscriptions"),
            billing.total_arr().alias("arr"),
            F.min("effective_start_date").alias("subscribed_on"),
            F.max("term_end_date").alias("term_end_date"),
            F.max("self_managed_users").alias("self_managed_users"),
        )
    )


def _get_owned_namespaces(snapshots: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per current top-level namespace, with its owner as ``user_id``."""
    trials = (
        snapshots.filter(F.col("plan_name") == TRIAL_PLAN)
        .groupBy("id")
        .agg(
            F.min(snapshot_date()).alias("first_trial_day"),
            F.max(snapshot_date()).alias("last_trial_day"),
        )
    )
    return (
        newest_copy(snapshots)
        .filter(F.col("parent_id").isNull())
        .select("id", F.col("owner_id").alias("user_id"), "plan_name")
        .join(trials, "id", "left")
        .join(subscriptions, "id", "left")
        .fillna({"plan_name": FREE_PLAN})
        .drop("id")
    )


def _get_last_stage_usage(builds: DataFrame, notes: DataFrame) -> DataFrame:
    """Return the latest event time per user and stage. Taking the max needs no deduplication."""
    return (
        build_product_group_events(builds, notes.filter(~F.col("is_system")))
        .groupBy("user_id", decode("group_name", GROUP_STAGES).alias("stage"))
        .agg(F.max("event_at").alias("last_event_at"))
    )


def bucket_days(days: Column, upper_bounds: Sequence[int]) -> Column:
    """Bucket ``days`` by inclusive ``upper_bounds``, with labels such as 'up to 60 days'."""
    labels = {bound: f"up to {bound} days" for bound in sorted(upper_bounds)}
    return bucketize_inclusive(days, labels, f"over {max(upper_bounds)} days")


def _build_contact_aggregates(
    as_of: date, trial_bands: Sequence[int]
) -> dict[str, Column]:
    """Build the aggregate expressions over a contact's users, namespaces and stages."""

    def days_since(timestamp: Column) -> Column:
        return F.datediff(F.lit(as_of), date_of(timestamp))

    def any_match(condition: Column) -> Column:
        return F.count_if(condition) > 0

    stages = matching_labels(
        (any_match(F.col("stage") == stage), stage) for stage in STAGES
    )
    is_on_trial = any_match(F.col("plan_name") == TRIAL_PLAN)
    days_since_trial = F.when(~is_on_trial, days_since(F.max("last_trial_day")))
    return {
        "user_id": F.max("user_id"),
        "full_name": F.max_by("full_name", "user_id"),
        "job_title": F.max_by("job_title", "user_id"),
        "owned_namespaces": F.count("plan_name"),
        **{
            f"owns_{plan}_plan": any_match(F.col("plan_name") == plan) for plan in PLANS
        },
        "first_trial_date": F.min("first_trial_day"),
        "days_since_trial": days_since_trial,
        "days_since_trial_band": bucket_days(days_since_trial, trial_bands),
        "paid_subscriptions": zero_if_null(F.sum("subscriptions")),
        "arr": to_money(zero_if_null(F.sum("arr"))),
        "days_since_subscription": days_since(F.min("subscribed_on")),
        "latest_term_end_date": F.max("term_end_date"),
        "self_managed_users": F.max("self_managed_users"),
        "adopted_stages": join_array(stages),
        "adopted_stage_count": F.size(stages),
        "days_since_sign_up": days_since(F.min("created_at")),
        "days_since_last_activity": days_since(F.max("last_activity_on")),
        "days_since_last_usage_event": days_since(F.max("last_event_at")),
    }


def build_contact_mart(
    raw: RawTables, as_of: date, trial_bands: Sequence[int]
) -> DataFrame:
    """Aggregate non-blocked users to one row per email address, using the newest user's profile."""
    users = current_rows(raw["app_users"])
    is_blocked = is_true(F.col("user_state").isin(*BLOCKED_STATES))
    contact_users = with_contact_email(users.filter(~is_blocked)).withColumnRenamed(
        "id", "user_id"
    )
    subscriptions = _summarize_subscriptions(
        raw["subscription_charges"], raw["usage_pings"], as_of
    )
    facts = _get_owned_namespaces(raw["namespace_copies"], subscriptions).unionByName(
        _get_last_stage_usage(raw["ci_builds"], raw["issue_notes"]),
        allowMissingColumns=True,
    )
    # Keep facts on the left so partitions skewed by users with many namespaces can be split.
    contact_facts = lookup(
        facts, contact_users.select("user_id", "contact_email"), "user_id", "inner"
    )
    measures = _build_contact_aggregates(as_of, trial_bands)
    return (
        contact_users.unionByName(
            contact_facts.drop("user_id"), allowMissingColumns=True
        )
        .groupBy("contact_email")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .select("*", *classify_contact(), is_mailable().alias("is_mailable"))
    )


def marketing_contact_mart(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    trial_bands: Sequence[int] = TRIAL_CAMPAIGN_DAYS,
) -> DataFrame:
    """Build a wide table of plans, trials, subscriptions, stages and milestones per contact."""
    return build_contact_mart(RawTables(spark, data_dir), as_of, trial_bands)
