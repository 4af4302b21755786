"""Matching of billing invoices to their originating sales deals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import to_money, zero_if_null
from martwright.functions.text import all_matches
from martwright.operators.joins import lookup
from martwright.sources.raw import RawTables
from martwright.staging import billing
from martwright.staging.crm import get_non_deleted_deals

POINTS_PER_MATCH_FIELD = 5
MATCH_FIELDS = ("amount", "seats")
# Matches a number at the start of any word but the first. Seat counts have at most ten digits.
NUMBER_IN_NAME_PATTERN = r"[^A-Za-z0-9]([0-9]{1,10})"


def _explode_match_keys(
    rows: DataFrame, amount: Column, seat_candidates: Column
) -> DataFrame:
    """Explode each row into every combination of match field values, using null for omitted fields."""

    def explode_with_null(values: Column) -> Column:
        return F.explode(F.array_union(values, F.array(F.lit(None))))

    with_amounts = rows.withColumn(
        "amount", explode_with_null(F.array(to_money(amount)))
    )
    return with_amounts.withColumn("seats", explode_with_null(seat_candidates))


def _extract_number_prefixes(name_column: str) -> Column:
    """Extract all prefixes of the numbers in a name: 'Acme - 25 Seats' gives '2' and '25'."""

    def get_prefixes(number: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(number)), lambda n: F.left(number, n)
        )

    return F.flatten(
        F.transform(all_matches(name_column, NUMBER_IN_NAME_PATTERN), get_prefixes)
    )


def match_invoices(charges: DataFrame, deals: DataFrame) -> DataFrame:
    """Match each subscription and invoice to the highest-scoring deal with that invoice number.

    A deal scores points if its amount matches the invoice and if its name contains the seat count.
    To avoid scoring every pair on a shared invoice, deals are pre-aggregated to one per combination
    of match field values, and each subscription invoice is joined on its four combinations.
    """
    deal_candidates = (
        _explode_match_keys(
            deals.filter(F.col("invoice_number").isNotNull()),
            F.col("amount"),
            _extract_number_prefixes("opportunity_name"),
        )
        .groupBy("invoice_number", *MATCH_FIELDS)
        .agg(
            F.min("opportunity_id").alias("opportunity_id"), F.count("*").alias("deals")
        )
    )
    invoices = (
        billing.filter_current_versions(charges)
        .filter(billing.is_recurring() & F.col("invoice_number").isNotNull())
        .groupBy("subscription_name", "invoice_number")
        .agg(
            F.sum("tcv").alias("tcv"),
            F.max("quantity").cast("bigint").alias("quantity"),
        )
    )
    invoice_keys = _explode_match_keys(
        invoices, F.col("tcv"), F.array(F.abs("quantity").cast("string"))
    )
    score = (
        sum(F.col(field).isNotNull().cast("int") for field in MATCH_FIELDS)
        * POINTS_PER_MATCH_FIELD
    )
    candidate = F.struct(-score, "opportunity_id", score.alias("match_score"))
    best_match = F.min(F.when(F.col("deals").isNotNull(), candidate))
    return (
        lookup(
            invoice_keys,
            deal_candidates,
            ["invoice_number", *MATCH_FIELDS],
            null_safe=True,
        )
        .groupBy("subscription_name", "invoice_number")
        .agg(
            zero_if_null(F.max("deals")).alias("candidate_count"),
            best_match["opportunity_id"].alias("opportunity_id"),
            best_match["match_score"].alias("match_score"),
        )
    )


def subscription_opportunity_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each subscription invoice to at most one sales deal."""
    raw = RawTables(spark, data_dir)
    return match_invoices(
        raw["subscription_charges"], get_non_deleted_deals(raw["opportunity_versions"])
    )
