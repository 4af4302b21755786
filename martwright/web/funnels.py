"""Funnels for the self-service purchase flow, from the pricing page to the new subscription."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_of
from martwright.functions.numbers import safe_divide
from martwright.functions.rules import any_of, first_match
from martwright.functions.text import full_match
from martwright.operators.joins import lookup
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.staging.application import PAID_PLANS
from martwright.staging.tracker import get_valid_events

PURCHASE_PATH = "/subscriptions/new"
PRICING_HOST = "www.example.com"
SUCCESS_PATH = "/subscriptions/[a-zA-Z0-9-]+/success/create_subscription"
CHECKOUT_CATEGORY = "checkout"
# Checkout steps in order, each mapped to the (action, label) of the event that marks it.
CHECKOUT_STEPS = {
    "plan shown": ("render", "plan_step"),
    "billing entered": ("click_button", "continue_billing"),
    "purchase confirmed": ("click_button", "confirm_purchase"),
}


def build_session_funnel(events: DataFrame) -> DataFrame:
    """Return one row per session that started a paid plan purchase from the pricing page."""
    is_view = F.col("event_type") == "page_view"
    path = F.col("page_urlpath")
    has_paid_plan = any_of(
        F.col("page_urlquery").contains(f"plan_id={plan}") for plan in PAID_PLANS
    )
    from_pricing = F.col("refr_urlhost") == PRICING_HOST
    in_checkout = (F.col("event_type") == "struct") & (
        F.col("se_category") == CHECKOUT_CATEGORY
    )
    milestones = {
        "is_start": is_view & (path == PURCHASE_PATH) & from_pricing & has_paid_plan,
        "is_success": is_view & full_match(path, SUCCESS_PATH),
        "is_click": in_checkout & (F.col("se_action") == "click_button"),
    }
    event_filter = F.col("domain_sessionid").isNotNull() & any_of(milestones.values())
    flags = [flag.alias(name) for name, flag in milestones.items()]
    succeeded_at = F.min(F.when(F.col("is_success"), F.col("event_at")))
    return (
        get_valid_events(events, event_filter, ["domain_sessionid", *flags])
        .groupBy("domain_sessionid")
        .agg(
            F.min(F.when(F.col("is_start"), F.col("event_at"))).alias("started_at"),
            succeeded_at.alias("succeeded_at"),
            succeeded_at.isNotNull().alias("has_success"),
            F.count_if("is_click").alias("checkout_clicks"),
        )
        .filter(F.col("started_at").isNotNull())
    )


def compute_session_progress(events: DataFrame) -> DataFrame:
    """Return ``started_at`` and ``steps_reached`` for each session that entered checkout.

    A step is reached by its first event at or after the time the previous step was reached.
    """
    step_number = first_match(
        ((F.col("se_action") == action) & (F.col("se_label") == label), number)
        for number, (action, label) in enumerate(CHECKOUT_STEPS.values(), start=1)
    )
    in_checkout = (F.col("event_type") == "struct") & (
        F.col("se_category") == CHECKOUT_CATEGORY
    )
    event_filter = (
        in_checkout & step_number.isNotNull() & F.col("domain_sessionid").isNotNull()
    )
    columns = ["domain_sessionid", step_number.alias("step")]
    step_events = materialize(get_valid_events(events, event_filter, columns))
    first_step_sessions = (
        step_events.filter("step = 1")
        .groupBy("domain_sessionid")
        .agg(F.min("event_at").alias("started_at"))
        .withColumns({"reached_at": F.col("started_at"), "steps_reached": F.lit(1)})
    )
    sessions_by_step = [first_step_sessions]
    for number in range(2, len(CHECKOUT_STEPS) + 1):
        is_next_step = (F.col("step") == number) & (
            F.col("event_at") >= F.col("reached_at")
        )
        sessions_by_step.append(
            lookup(
                step_events,
                sessions_by_step[-1],
                "domain_sessionid",
                "inner",
                is_next_step,
            )
            .groupBy("domain_sessionid", "started_at")
            .agg(
                F.min("event_at").alias("reached_at"),
                F.lit(number).alias("steps_reached"),
            )
        )
    sessions = reduce(DataFrame.union, sessions_by_step).groupBy(
        "domain_sessionid", "started_at"
    )
    return sessions.agg(F.max("steps_reached").alias("steps_reached"))


def build_step_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reached each step in order, by the month they entered checkout.

    ``lost_sessions`` counts sessions that dropped off after the previous step, and ``conversion``
    is the share of the previous step's sessions that reached this one.
    """
    step = F.col("step_number")
    steps_reached = F.col("steps_reached")
    step_count = F.count_if(steps_reached >= step)
    previous_step_count = F.count_if(steps_reached >= step - 1)
    return (
        compute_session_progress(events)
        .select(
            "*", F.posexplode(F.lit(list(CHECKOUT_STEPS))).alias("place", "step_name")
        )
        .withColumn("step_number", F.col("place") + 1)
        .groupBy(month_of("started_at").alias("event_month"), step, "step_name")
        .agg(
            step_count.alias("session_count"),
            (previous_step_count - step_count).alias("lost_sessions"),
            F.when(step > 1, safe_divide(step_count, previous_step_count)).alias(
                "conversion"
            ),
        )
    )


def purchase_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track sessions from the purchase page through checkout clicks to the success page."""
    return build_session_funnel(RawTables(spark, data_dir)["web_events"])


def checkout_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly session drop-off at each checkout step."""
    return build_step_funnel(RawTables(spark, data_dir)["web_events"])
