"""Feature requests weighted by the ARR of the CRM accounts linked in their comments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import month_start
from martwright.functions.keys import register_sql_functions
from martwright.functions.numbers import to_money, zero_if_null
from martwright.functions.text import all_matches
from martwright.operators.dedupe import latest_per_key
from martwright.operators.joins import lookup
from martwright.sources.raw import RawTables
from martwright.staging import billing
from martwright.staging.application import THREAD_KEY

REQUEST_THREAD_TYPES = ("Issue", "Epic")
CRM_LINK_PATTERN = r"crm\.example\.com/([A-Za-z0-9]{15,18})"
PRIORITY_PATTERN = "customer priority::([0-9]{1,2})"
DEFAULT_PRIORITY = 1


def extract_customer_requests(notes: DataFrame) -> DataFrame:
    """Return the priority from the latest note for each thread and linked ``account_id``."""
    register_sql_functions(notes.sparkSession)
    parsed_priority = F.regexp_extract("note_text", PRIORITY_PATTERN, 1).try_cast("int")
    links = (
        notes.filter(F.col("noteable_type").isin(*REQUEST_THREAD_TYPES))
        .withColumn("linked_id", F.explode(all_matches("note_text", CRM_LINK_PATTERN)))
        .withColumn("account_id", F.expr("crm_id_18(linked_id)"))
        .withColumn("priority", F.coalesce(parsed_priority, F.lit(DEFAULT_PRIORITY)))
    )
    latest_links = latest_per_key(
        links, [*THREAD_KEY, "account_id"], ["created_at", "id"]
    )
    return latest_links.select(*THREAD_KEY, "account_id", "priority")


def compute_arr_as_of(
    as_of: date, accounts: DataFrame, charges: DataFrame
) -> DataFrame:
    """Compute each account's ARR from the recurring charges in effect on ``as_of``."""
    start = F.col("effective_start_date")
    end = F.col("effective_end_date")
    is_effective = (start <= as_of) & (end.isNull() | (end > as_of))
    active_charges = billing.filter_current_versions(charges).filter(
        billing.is_recurring() & is_effective
    )
    totals = active_charges.groupBy("account_id").agg(billing.total_arr().alias("arr"))
    account_arr = accounts.join(totals, "account_id", "left")
    return account_arr.select("account_id", zero_if_null("arr").alias("arr"))


def summarize_request_priorities(
    requests: DataFrame, account_arr: DataFrame
) -> DataFrame:
    """Aggregate matched accounts per thread: count, priority sum, ARR and priority-weighted ARR."""
    return (
        lookup(requests, account_arr, "account_id", "inner")
        .groupBy(*THREAD_KEY)
        .agg(
            F.count("*").alias("account_count"),
            F.sum("priority").alias("priority_sum"),
            F.sum("arr").alias("linked_arr"),
            to_money(F.sum(F.col("priority") * F.col("arr"))).alias("weighted_arr"),
        )
    )


def user_request_priority(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Weight feature requests by customer ARR at the start of the last closed month."""
    raw = RawTables(spark, data_dir)
    account_arr = compute_arr_as_of(
        month_start(as_of, -1), raw["crm_accounts"], raw["subscription_charges"]
    )
    return summarize_request_priorities(
        extract_customer_requests(raw["issue_notes"]), account_arr
    )
