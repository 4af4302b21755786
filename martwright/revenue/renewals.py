"""Revenue available to renew (ATR) at the end of each subscription term."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import fiscal_year, month_of
from martwright.functions.numbers import zero_if_null
from martwright.functions.rules import any_of, is_true
from martwright.operators.dedupe import latest_per_key
from martwright.operators.ordered import with_lead_values
from martwright.sources.raw import RawTables
from martwright.staging import billing

VERSION_KEY = ("subscription_name", "subscription_version")
# Number of subsequent amendments within which a renewal can still be backed out.
BACK_OUT_HORIZON = 14
VERSIONS_PER_SLICE = 100_000


def get_version_terms(charges: DataFrame) -> DataFrame:
    """Return each subscription version's ``start_month``, ``renewal_month`` and renewable ARR."""
    by_end_month = (
        billing.exclude_drafts(charges)
        .groupBy(*VERSION_KEY, month_of("effective_end_date").alias("end_month"))
        .agg(
            F.max("term_start_date").alias("term_start_date"),
            F.max("term_end_date").alias("term_end_date"),
            F.sum(F.when(billing.is_recurring(), F.col("mrr"))).alias("mrr"),
        )
    )
    mrr_entry = F.when(F.col("end_month").isNotNull(), F.struct("end_month", "mrr"))
    renewal_month = month_of(F.max("term_end_date"))
    expiring_mrr = F.try_element_at(
        F.map_from_entries(F.collect_list(mrr_entry)), renewal_month
    )
    terms = by_end_month.groupBy(*VERSION_KEY).agg(
        month_of(F.max("term_start_date")).alias("start_month"),
        renewal_month.alias("renewal_month"),
        fiscal_year(renewal_month).alias("renewal_fiscal_year"),
        billing.annualize(zero_if_null(expiring_mrr)).alias("arr"),
    )
    return terms.dropna(subset=["start_month", "renewal_month"])


def deduplicate_terms(terms: DataFrame) -> DataFrame:
    """Keep one version per term to avoid double-counting renewable revenue.

    An amendment with the same start month supersedes the previous version. A remaining version is
    dropped if the next one renews in the same fiscal year, the one after that renews in the same
    month, or any of the next ``BACK_OUT_HORIZON`` versions has an earlier start month.
    """
    version_number = F.coalesce("subscription_version", F.lit(-(2**31)))
    window_args = (
        ["subscription_name"],
        ["subscription_version"],
        F.floor(version_number / VERSIONS_PER_SLICE),
    )
    start_col = "start_month"
    end_col = "renewal_month"
    year_col = "renewal_fiscal_year"

    def matches_lead(column: str, offset: int) -> Column:
        return F.get("later", offset - 1)[column] == F.col(column)

    with_next_start = with_lead_values(
        terms, "later", F.struct(start_col), 1, *window_args
    )
    unamended_terms = with_next_start.filter(~is_true(matches_lead(start_col, 1))).drop(
        "later"
    )
    term_struct = F.struct(start_col, end_col, year_col)
    is_backed_out = F.array_min(F.col("later")[start_col]) < F.col(start_col)
    is_superseded = is_true(
        any_of([matches_lead(end_col, 2), matches_lead(year_col, 1), is_backed_out])
    )
    valid_terms = with_lead_values(
        unamended_terms, "later", term_struct, BACK_OUT_HORIZON, *window_args
    ).filter(~is_superseded)
    latest_terms = latest_per_key(
        valid_terms, ["subscription_name", "start_month"], ["subscription_version"]
    )
    return latest_terms.select(
        *VERSION_KEY, "renewal_month", "renewal_fiscal_year", "arr"
    )


def available_to_renew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ARR available to renew per subscription term and fiscal year."""
    return deduplicate_terms(
        get_version_terms(RawTables(spark, data_dir)["subscription_charges"])
    )
