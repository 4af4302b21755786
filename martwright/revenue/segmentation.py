"""Customer segmentation: subscriptions, accounts and parent accounts ranked by latest ARR."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import month_start
from martwright.functions.rules import bucketize_exclusive, bucketize_inclusive
from martwright.operators.dedupe import latest_per_key
from martwright.operators.ordered import with_rank
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.staging import billing

LEVELS = {
    "subscription": "subscription_name",
    "account": "account_id",
    "parent": "parent_id",
}
# Upper bounds of the ARR segments (exclusive) and rank bands (inclusive).
SEGMENTS = {
    5000: "Under 5K",
    50_000: "5K to 50K",
    100_000: "50K to 100K",
    500_000: "100K to 500K",
    1_000_000: "500K to 1M",
}
TOP_SEGMENT = "1M and above"
RANK_BANDS = (25, 50, 100, 500, 1000, 5000)


def segment_by_arr(charges: DataFrame, accounts: DataFrame, as_of: date) -> DataFrame:
    """Rank each entity within its level by ARR in its latest revenue month, regardless of age.

    The most recently closed month is excluded because it may still receive late bookings. Charges
    active in an entity's latest month all end in that month, so no explode by month is needed.
    """
    reportable_charges = billing.get_reportable_charges(charges, month_start(as_of, -1))
    entity_id_cols = [F.col(column).alias(level) for level, column in LEVELS.items()]
    by_last_month = (
        billing.with_parent_id(reportable_charges, accounts)
        .unpivot(["last_month", "mrr"], entity_id_cols, "entity_level", "entity_id")
        .filter(F.col("entity_id").isNotNull())
        .groupBy("entity_level", "entity_id", "last_month")
        .agg(billing.total_arr().alias("arr"))
    )
    latest_arr = latest_per_key(
        by_last_month, ["entity_level", "entity_id"], ["last_month"]
    )
    ranked = with_rank(
        materialize(latest_arr.drop("last_month")), "arr_rank", ["entity_level"], "arr"
    )
    return ranked.withColumns(
        {
            "arr_segment": bucketize_exclusive("arr", SEGMENTS, TOP_SEGMENT),
            "rank_band": bucketize_inclusive(
                "arr_rank", {bound: bound for bound in RANK_BANDS}, None
            ),
        }
    )


def arr_segmentation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank and segment subscriptions, accounts and parent accounts by their latest ARR."""
    raw = RawTables(spark, data_dir)
    return segment_by_arr(raw["subscription_charges"], raw["crm_accounts"], as_of)
