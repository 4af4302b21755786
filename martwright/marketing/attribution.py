"""Marketing attribution for deal revenue and lead qualification."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.numbers import zero_if_null, safe_divide, sum_if
from martwright.operators.joins import lookup


def attribute_linearly(deals: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Allocate each deal's ``net_arr`` evenly across touchpoints and, separately, across campaigns.

    Both inputs have ``deal_id``. ``touchpoints`` has one row per touchpoint, with a null
    ``campaign_id`` for those outside any campaign. Touchpoints are pre-aggregated, so the window
    processes only one row per deal and campaign.
    """
    # Match the keys ``lookup`` uses so the window and the join share one shuffle and sort.
    partition_keys = ["deal_id", F.hash("deal_id")]
    deal_totals = {
        "deal_touches": F.sum("touch_count").over(Window.partitionBy(*partition_keys)),
        "deal_campaigns": F.count("campaign_id").over(
            Window.partitionBy(*partition_keys)
        ),
    }
    touch_counts = (
        touchpoints.groupBy("deal_id", "campaign_id")
        .agg(F.count("*").alias("touch_count"))
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
        .withColumns(deal_totals)
    )
    deal_arr = deals.select("deal_id", "net_arr")
    net_arr = F.col("net_arr")
    has_campaign = F.col("campaign_id").isNotNull()
    shares = {
        "linear_net_arr": safe_divide(net_arr * F.col("touch_count"), "deal_touches"),
        "per_campaign_net_arr": F.when(
            has_campaign, safe_divide(net_arr, "deal_campaigns")
        ),
    }
    return (
        lookup(touch_counts, deal_arr, "deal_id", "inner")
        .withColumns(shares)
        .drop("net_arr")
    )


def summarize_qualifications(
    leads: DataFrame, contacts: DataFrame, touchpoints: DataFrame
) -> DataFrame:
    """Summarize each qualified person's MQL events and the touchpoints before their first MQL.

    All inputs have ``person_id`` and ``event_date``; ``touchpoints`` also has ``touchpoint_id``. A
    lead converted to a contact qualifies in both systems on the same day, which is counted once.
    """
    daily_keys = ["person_id", "event_date"]
    first_touches = touchpoints.groupBy("person_id", "touchpoint_id").agg(
        F.min("event_date").alias("event_date")
    )
    sources = {"lead": leads, "contact": contacts, "touch": first_touches}
    lead_df, contact_df, touch_df = (
        df.select(*daily_keys, F.lit(k).alias("kind")) for k, df in sources.items()
    )
    is_lead = F.col("lead") > 0
    is_contact = (F.col("lead") == 0) & (F.col("contact") > 0)
    mql_date = F.when(is_lead | is_contact, F.col("event_date"))
    is_before_first_mql = F.col("event_date") < F.col("first_mql_date")
    return (
        lead_df.union(contact_df)
        .union(touch_df)
        .groupBy(daily_keys)
        .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in sources])
        .withColumn(
            "first_mql_date", F.min(mql_date).over(Window.partitionBy("person_id"))
        )
        .filter(F.col("first_mql_date").isNotNull())
        .groupBy("person_id", "first_mql_date")
        .agg(
            F.max(mql_date).alias("last_mql_date"),
            F.count_if(is_lead).alias("lead_count"),
            F.count_if(is_contact).alias("contact_count"),
            F.count(mql_date).alias("mql_count"),
            sum_if(is_before_first_mql, "touch").alias("touches_before_first"),
            zero_if_null(F.sum("touch")).alias("touches_total"),
        )
    )
