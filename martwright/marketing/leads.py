"""Lead-to-revenue funnel: link lead inquiry and qualification to deals by corporate family."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_of
from martwright.functions.rules import is_true
from martwright.operators.joins import skewed_fan_out_join, lookup
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.staging import crm
from martwright.staging.billing import with_parent_id

NEW, GROWTH = "New", "Growth"
LEAD_COLUMNS = (
    "lead_source",
    "inquiry_date",
    "mql_date",
    "touch_count",
    "mql_order_type",
)
DEAL_COLUMNS = ("close_date", "net_arr", "is_won")


def _with_family_id(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    return with_parent_id(rows, accounts).withColumnRenamed("parent_id", "family_id")


def _summarize_family_deals(deals: DataFrame) -> DataFrame:
    """Aggregate deals to one row per corporate family; row size does not grow with deal count."""
    return (
        deals.groupBy("family_id", "order_type")
        .agg(
            F.min("close_date").alias("first_close"),
            F.max("close_date").alias("last_close"),
            F.bool_or("is_won").alias("is_won"),
        )
        .groupBy("family_id")
        .agg(
            F.min("first_close").alias("first_close"),
            F.collect_list(F.struct("order_type", "last_close")).alias("order_types"),
            F.bool_or(F.col("is_won") & (F.col("order_type") == NEW)).alias(
                "has_first_order"
            ),
        )
    )


def _order_type_at_qualification() -> Column:
    """Return the lead's order type as of the MQL date.

    New if a New deal closes after that date; otherwise Growth if a Growth deal closes after it or
    any deal closed before it; otherwise the alphabetically first order type among later deals.
    """
    mql_date = F.col("mql_date")
    later_types = F.filter("order_types", lambda x: x["last_close"] > mql_date)[
        "order_type"
    ]
    return (
        F.when(F.array_contains(later_types, NEW), NEW)
        .when(
            F.array_contains(later_types, GROWTH) | (F.col("first_close") < mql_date),
            GROWTH,
        )
        .otherwise(F.array_min(later_types))
    )


def _enrich_leads(people: DataFrame, touchpoints: DataFrame) -> DataFrame:
    touch_counts = (
        touchpoints.filter(~F.col("is_deleted") & F.isnull("opportunity_id"))
        .groupBy("person_id")
        .agg(F.count_distinct("touchpoint_id").alias("touch_count"))
    )
    dates = {"inquiry_date": date_of("created_at"), "mql_date": date_of("qualified_at")}
    return (
        people.join(touch_counts, "person_id", "left")
        .fillna(0, "touch_count")
        .withColumns(dates)
    )


def join_leads_to_deals(
    people: DataFrame,
    touchpoints: DataFrame,
    accounts: DataFrame,
    deal_versions: DataFrame,
) -> DataFrame:
    """Full outer join leads to deals on corporate family; unmatched records keep one row each.

    Large families are joined in blocks across multiple tasks to mitigate skew.
    """
    base_deals = crm.get_non_deleted_deals(deal_versions).withColumn(
        "is_won", crm.is_won()
    )
    base_deals = base_deals.select(
        "opportunity_id", "account_id", "order_type", *DEAL_COLUMNS
    )
    deals = materialize(_with_family_id(base_deals, accounts))
    families = _summarize_family_deals(deals)
    leads = materialize(
        lookup(
            _with_family_id(_enrich_leads(people, touchpoints), accounts),
            families,
            "family_id",
        )
        .withColumn("mql_order_type", _order_type_at_qualification())
        .select(
            "person_id", "family_id", *LEAD_COLUMNS, "first_close", "has_first_order"
        )
    )
    unmatched_deals = lookup(
        deals, leads.select("family_id").distinct(), "family_id", "left_anti"
    )
    return (
        skewed_fan_out_join(leads, deals, "family_id")
        .unionByName(leads.filter(F.isnull("first_close")), allowMissingColumns=True)
        .unionByName(
            lookup(unmatched_deals, families, "family_id"), allowMissingColumns=True
        )
        .select(
            "person_id",
            "opportunity_id",
            "family_id",
            *LEAD_COLUMNS,
            *DEAL_COLUMNS,
            (~is_true("has_first_order")).alias("is_first_order_available"),
        )
    )


def lead_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lead to its corporate family's deals, distinguishing first orders from growth."""
    raw = RawTables(spark, data_dir)
    table_names = (
        "crm_people",
        "marketing_touchpoints",
        "crm_accounts",
        "opportunity_versions",
    )
    return join_leads_to_deals(*(raw[name] for name in table_names))
