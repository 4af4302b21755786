"""Marketing channel attribution for self-service purchases."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import hour_index, month_of
from martwright.functions.numbers import safe_divide
from martwright.functions.payloads import prevent_filter_pushdown
from martwright.functions.rules import first_match, is_true
from martwright.functions.text import full_match, url_parameter
from martwright.operators.ordered import with_running_total
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.staging.tracker import get_valid_events
from martwright.web.funnels import SUCCESS_PATH

# Maps each channel to a regex for the lowercased utm_source of a campaign link.
CAMPAIGN_CHANNELS = {
    "Paid Search": "search",
    "Email": "letter|mail",
    "Partner": "partner",
}
DIRECT_CHANNEL = "Direct"
INTERNAL_HOST_PATTERN = r"(.*\.)?example\.com|"


def classify_channel() -> Column:
    """Return a page view's marketing channel, or null for direct visits and internal navigation."""
    utm_source = F.lower(url_parameter("page_urlquery", "utm_source"))
    referrer = F.lower("refr_urlhost")
    return first_match(
        [
            *[
                (utm_source.rlike(pattern), name)
                for name, pattern in CAMPAIGN_CHANNELS.items()
            ],
            (utm_source.isNotNull(), "Other Campaign"),
            (full_match(referrer, INTERNAL_HOST_PATTERN), None),
            (referrer.startswith("search."), "Organic Search"),
            (referrer.isNotNull(), "Referral"),
        ]
    )


def _build_journeys(events: DataFrame) -> DataFrame:
    """Return touchpoints and purchases with ``visitor`` and ``journey`` (prior purchase count)."""
    is_purchase = is_true(full_match("page_urlpath", SUCCESS_PATH)).alias("is_purchase")
    visitor = F.struct(
        "domain_userid", F.when(F.isnull("domain_userid"), F.col("event_id"))
    )
    columns = [
        visitor.alias("visitor"),
        prevent_filter_pushdown(classify_channel()).alias("channel"),
        is_purchase,
    ]
    views = get_valid_events(events, F.col("event_type") == "page_view", columns)
    journey_events = materialize(
        views.filter(F.col("is_purchase") | F.col("channel").isNotNull())
    )
    purchase_flag = F.col("is_purchase").cast("int")
    order_by = ["event_at", "is_purchase", "event_id"]
    with_purchase_count = with_running_total(
        journey_events,
        "purchases",
        purchase_flag,
        ["visitor"],
        order_by,
        hour_index("event_at"),
    )
    return with_purchase_count.withColumn("journey", F.col("purchases") - purchase_flag)


def attribute_purchases_to_channels(events: DataFrame) -> DataFrame:
    """Attribute purchases to channels using first-touch, last-touch and linear models.

    Each purchase is credited to the visitor's touchpoints since their previous purchase, or to
    Direct if there are none, so each model's credits sum to the total purchase count. Each page
    view without a cookie counts as a separate visitor. Touchpoints are pre-aggregated by channel
    before the attribution windows are applied.
    """
    sort_key = F.struct("event_at", "event_id")
    journey_window = Window.partitionBy("visitor", "journey")
    journey_aggregates = {
        "bought_at": F.max("bought_at").over(journey_window),
        "all_touches": F.sum("touches").over(journey_window),
    }
    credits = {
        "first_touch_purchases": (
            F.col("first") == F.min("first").over(journey_window)
        ).cast("int"),
        "last_touch_purchases": (
            F.col("last") == F.max("last").over(journey_window)
        ).cast("int"),
        "linear_purchases": F.coalesce(
            safe_divide("touches", "all_touches"), F.lit(1.0)
        ),
    }
    return (
        _build_journeys(events)
        .groupBy("visitor", "journey", "channel")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("channel").alias("touches"),
            F.max(F.when(F.col("is_purchase"), F.col("event_at"))).alias("bought_at"),
        )
        .withColumns(journey_aggregates)
        .filter(
            F.isnotnull("bought_at")
            & (F.isnotnull("channel") | (F.col("all_touches") == 0))
        )
        .withColumns(credits)
        .fillna(DIRECT_CHANNEL, "channel")
        .groupBy(month_of("bought_at").alias("purchase_month"), "channel")
        .agg(*[F.sum(name).alias(name) for name in ("touches", *credits)])
    )


def web_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each month's self-service purchases to marketing channels under three models."""
    return attribute_purchases_to_channels(RawTables(spark, data_dir)["web_events"])
