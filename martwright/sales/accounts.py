"""CRM account merge resolution and account summaries by fiscal year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import fiscal_month, fiscal_year, month_start
from martwright.functions.keys import MISSING_ID
from martwright.functions.numbers import to_money, zero_if_null, sum_if
from martwright.operators.hierarchy import trace_to_root
from martwright.revenue.renewals import (
    VERSION_KEY,
    deduplicate_terms,
    get_version_terms,
)
from martwright.sales.deal_fact import segment_name
from martwright.sources.raw import RawTables
from martwright.staging import billing, crm

ACCOUNT_YEAR_KEY = ["account_id", "fiscal_year"]
# Maps each output column to the order types of the won deals it sums.
BOOKING_TYPES = {
    "new_net_arr": ["New"],
    "growth_net_arr": ["Growth", "Renewal"],
    "contraction_net_arr": ["Contraction"],
}


def resolve_merged_accounts(accounts: DataFrame) -> DataFrame:
    """Resolve each account to its surviving master record, excluding broken merge chains.

    An account that was deleted without being merged maps to the dimension's Missing member.
    """
    is_merged = F.col("depth") > 1
    dim_account_id = F.when(
        F.col("is_deleted") & ~is_merged, str(MISSING_ID)
    ).otherwise(F.col("root"))
    account_roots = trace_to_root(accounts, "account_id", "master_record_id")
    return account_roots.join(accounts, "account_id").select(
        "account_id",
        F.col("root").alias("merged_account_id"),
        (F.col("depth") - 1).alias("hops"),
        is_merged.alias("is_merged"),
        dim_account_id.alias("dim_account_id"),
    )


def _aggregate_deals_by_year(versions: DataFrame) -> DataFrame:
    """Aggregate won, lost and open deals by account and fiscal year of actual or expected close."""
    is_won = crm.is_won()
    order_type = F.col("order_type")
    amount_filters = {
        "booked_net_arr": is_won,
        **{
            name: is_won & order_type.isin(types)
            for name, types in BOOKING_TYPES.items()
        },
        "web_direct_net_arr": is_won & F.col("is_web_purchase"),
        "open_net_arr": crm.is_open(),
    }
    count_filters = {
        "won_deals": is_won,
        "lost_deals": crm.is_lost(),
        "open_deals": crm.is_open(),
    }
    return (
        crm.get_non_deleted_deals(versions)
        .groupBy("account_id", fiscal_year("close_date").alias("fiscal_year"))
        .agg(
            *[
                to_money(sum_if(condition, "net_arr")).alias(name)
                for name, condition in amount_filters.items()
            ],
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_filters.items()
            ],
        )
    )


def _aggregate_revenue_by_year(charges: DataFrame, as_of: date) -> DataFrame:
    """Aggregate ARR and seats at fiscal year end, or the last closed month for the current year."""
    is_year_end = (fiscal_month("arr_month") == 12) | (
        F.col("arr_month") == month_start(as_of, -1)
    )
    arr_filters = {"saas_arr": billing.is_hosted()} | {
        f"{tier.lower()}_arr": F.col("product_tier") == tier
        for tier in billing.TIER_RANKS
    }
    return (
        billing.explode_by_month(billing.get_reportable_charges(charges, as_of))
        .filter(is_year_end)
        .groupBy("account_id", fiscal_year("arr_month").alias("fiscal_year"))
        .agg(
            billing.total_arr().alias("year_end_arr"),
            *[
                billing.annualize(sum_if(condition, "mrr")).alias(name)
                for name, condition in arr_filters.items()
            ],
            billing.total_seats().alias("seats"),
        )
    )


def _aggregate_renewals_by_year(charges: DataFrame) -> DataFrame:
    """Return each term's renewable ARR with its account and renewal fiscal year."""
    version_accounts = charges.groupBy(*VERSION_KEY).agg(
        F.min("account_id").alias("account_id")
    )
    return (
        deduplicate_terms(get_version_terms(charges))
        .join(version_accounts, list(VERSION_KEY))
        .select("account_id", "renewal_fiscal_year", "arr")
        .toDF(*ACCOUNT_YEAR_KEY, "renewable_arr")
    )


def build_account_year_summary(
    accounts: DataFrame, versions: DataFrame, charges: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per non-deleted account and fiscal year with a deal, revenue or renewal."""
    facts = (
        _aggregate_deals_by_year(versions)
        .unionByName(
            _aggregate_revenue_by_year(charges, as_of), allowMissingColumns=True
        )
        .unionByName(_aggregate_renewals_by_year(charges), allowMissingColumns=True)
    )
    measures = [name for name in facts.columns if name not in ACCOUNT_YEAR_KEY]
    yearly_totals = facts.groupBy(ACCOUNT_YEAR_KEY).agg(
        *[zero_if_null(F.sum(m)).alias(m) for m in measures]
    )
    account_attributes = accounts.filter(~F.col("is_deleted")).select(
        "account_id",
        "account_name",
        F.col("ultimate_parent_account_id").alias("parent_id"),
        segment_name().alias("segment_name"),
        "geo",
        "industry",
    )
    year_window = Window.partitionBy("account_id").orderBy("fiscal_year")
    return account_attributes.join(yearly_totals, "account_id").withColumns(
        {
            "prior_year_end_arr": zero_if_null(
                F.max("year_end_arr").over(year_window.rangeBetween(-1, -1))
            ),
            "next_renewable_arr": zero_if_null(
                F.max("renewable_arr").over(year_window.rangeBetween(1, 1))
            ),
            "is_customer": F.col("year_end_arr") > 0,
        }
    )


def merged_account_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merged CRM accounts to the surviving record."""
    return resolve_merged_accounts(RawTables(spark, data_dir)["crm_accounts"])


def sales_account_year_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Summarize each account's bookings, open deals, renewals and revenue per fiscal year."""
    raw = RawTables(spark, data_dir)
    return build_account_year_summary(
        raw["crm_accounts"],
        raw["opportunity_versions"],
        raw["subscription_charges"],
        as_of,
    )
