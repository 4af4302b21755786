"""Star schema for sales deals."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_id, utc_now
from martwright.functions.keys import member_key
from martwright.functions.rules import bucketize_exclusive, first_match
from martwright.operators.dimensions import (
    build_single_field_dimension,
    with_audit_columns,
)
from martwright.operators.joins import lookup
from martwright.quality.checks import check_referential_integrity, require_no_failures
from martwright.session import materialize, run_concurrently
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.crm import get_non_deleted_deals

DIMENSIONS = {
    "segment_key": "segment_name",
    "industry_key": "industry",
    "order_type_key": "order_type",
}
# Deal size labels, keyed by exclusive upper bound on net ARR.
DEAL_SIZE_BANDS = {
    5000: "1 - Small (<5k)",
    25_000: "2 - Medium (5k - 25k)",
    100_000: "3 - Big (25k - 100k)",
}
LARGEST_DEAL_SIZE = "4 - Jumbo (>100k)"
UNKNOWN_DEAL_SIZE = "5 - Unknown"
HEAD_OFFICE_TIMEZONE = "America/Los_Angeles"


def segment_name() -> Column:
    """Normalize an account's sales segment name, defaulting to SMB if null or unknown."""
    segment_lower = F.lower("sales_segment")
    return first_match(
        [
            (segment_lower.isNull() | segment_lower.isin("smb", "unknown"), "SMB"),
            (segment_lower.like("mid%market"), "Mid-Market"),
            (segment_lower == "pubsec", "PubSec"),
        ],
        default=F.initcap(segment_lower),
    )


def deal_fact(enriched_deals: DataFrame) -> DataFrame:
    """Build fact rows from deals enriched with their account's segment and industry."""
    modified_at = F.convert_timezone(
        F.lit("UTC"), F.lit(HEAD_OFFICE_TIMEZONE), "system_modstamp"
    )
    deal_size = bucketize_exclusive("net_arr", DEAL_SIZE_BANDS, LARGEST_DEAL_SIZE)
    return enriched_deals.select(
        "opportunity_id",
        "segment_name",
        *[member_key(attribute).alias(key) for key, attribute in DIMENSIONS.items()],
        date_id("close_date").alias("close_date_id"),
        date_id(modified_at).alias("modified_date_pt_id"),
        "net_arr",
        F.coalesce(deal_size, F.lit(UNKNOWN_DEAL_SIZE)).alias("deal_size"),
    )


def publish_deal_star(
    deals: DataFrame, accounts: DataFrame, warehouse: Warehouse, built_at: datetime
) -> DataFrame:
    """Rebuild the star schema, committing the fact table only if referential integrity holds."""
    account_attributes = accounts.select(
        "account_id", segment_name().alias("segment_name"), "industry"
    )
    required_cols = [
        "opportunity_id",
        "system_modstamp",
        "close_date",
        "net_arr",
        *DIMENSIONS.values(),
    ]
    enriched_deals = materialize(
        lookup(deals, account_attributes, "account_id").select(*required_cols)
    )

    def publish_dimension(key: str) -> DataFrame:
        dim_df = build_single_field_dimension(enriched_deals, DIMENSIONS[key], key)
        return (
            warehouse.table(f"deal_{key.removesuffix('_key')}_dim")
            .replace(dim_df)
            .read()
        )

    dimensions = dict(
        zip(
            DIMENSIONS, run_concurrently(warehouse.spark, publish_dimension, DIMENSIONS)
        )
    )

    def validate_foreign_keys(df: DataFrame) -> None:
        check_results = [
            check_referential_integrity(df, key, dim_df, key)
            for key, dim_df in dimensions.items()
        ]
        require_no_failures(
            reduce(DataFrame.union, check_results),
            "a deal's key is not in its dimension",
        )

    fact_df = deal_fact(enriched_deals)
    fact_with_audit_cols = with_audit_columns(fact_df, "deal_fact", built_at)
    fact_table = warehouse.table("deal_fact").replace(
        fact_with_audit_cols, audit=validate_foreign_keys
    )
    return fact_table.read().select(fact_df.columns)


def opportunity_star_fact(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the deal fact table with cleaned attributes, surrogate keys and Missing members."""
    raw = RawTables(spark, data_dir)
    deals = get_non_deleted_deals(raw["opportunity_versions"])
    return publish_deal_star(
        deals, raw["crm_accounts"], Warehouse(spark, warehouse), utc_now()
    )
