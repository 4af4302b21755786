"""Account propensity scores for expansion and for contraction or churn in the next quarter."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start
from martwright.functions.numbers import zero_if_null, safe_divide
from martwright.operators.joins import lookup
from martwright.pings.customers import get_monthly_license_usage
from martwright.science.account_features import (
    DEFAULT_BASE_MONTH,
    OUTCOME_MONTHS,
    build_account_months,
    history_columns,
    month_range_window,
    outcome_columns,
)
from martwright.science.scoring import Propensity
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging import billing

# Utilization cap: all licenses above this value are treated as equally overutilized.
MAX_UTILIZATION = 1.5


def _compute_license_utilization(
    pings: DataFrame, charges: DataFrame, last_month: date
) -> DataFrame:
    """Compute the maximum ratio of active to licensed users per account and month."""
    license_months = billing.explode_by_license(
        billing.explode_licensed_months(charges, None, last_month)
    )
    licenses = license_months.select("account_id", "month", "license").distinct()
    return (
        lookup(
            licenses, get_monthly_license_usage(pings), ["license", "month"], "inner"
        )
        .groupBy("account_id", F.col("month").alias("arr_month"))
        .agg(F.max(safe_divide("active_users", "licensed_users")).alias("utilization"))
    )


def _model_features() -> dict[str, Column]:
    """Return candidate features. All windows end at the row's month to avoid label leakage."""

    def log_scale(amount: str | Column) -> Column:
        return F.log1p(F.greatest(amount, F.lit(0)))

    def log_arr_growth(months: int) -> Column:
        return log_scale("arr") - log_scale(
            F.first("arr").over(month_range_window(-months, 0))
        )

    year_window = month_range_window(-11, 0)
    has_ping = F.col("utilization").isNotNull()
    return {
        "log_arr": log_scale("arr"),
        "log_seats": log_scale("seats"),
        "log_employees": log_scale(F.coalesce("employee_count", "seats")),
        "log_subscriptions": log_scale("subscription_count"),
        "log_tenure": log_scale("tenure_months"),
        "log_prior_year_arr": log_scale("prior_year_arr"),
        "on_top_tier": F.col("has_ultimate"),
        "month_growth": log_arr_growth(1),
        "quarter_growth": log_arr_growth(3),
        "year_growth": log_arr_growth(12),
        "growing_months": F.sum("has_grown").over(year_window)
        / (F.count("*").over(year_window) + 2),
        "anniversary_due": F.col("months_to_anniversary") <= OUTCOME_MONTHS,
        "term_end_due": F.col("months_to_term_end") <= OUTCOME_MONTHS,
        "has_ping": has_ping,
        "license_use": F.least(zero_if_null("utilization"), F.lit(MAX_UTILIZATION)),
    }


def build_account_examples(raw: RawTables, base_month: date) -> DataFrame:
    """Build features and labels for each paying account and month through ``base_month``."""
    charges = raw["subscription_charges"]
    account_months = build_account_months(
        charges, month_start(base_month, OUTCOME_MONTHS)
    )
    previous_arr = F.lag("arr").over(
        Window.partitionBy("account_id").orderBy("arr_month")
    )
    features = {name: value.cast("double") for name, value in _model_features().items()}
    utilization = _compute_license_utilization(raw["usage_pings"], charges, base_month)
    return (
        account_months.join(utilization, ["account_id", "arr_month"], "left")
        .join(
            raw["crm_accounts"].select("account_id", "employee_count"),
            "account_id",
            "left",
        )
        .withColumns(history_columns() | outcome_columns())
        .withColumn(
            "has_grown", zero_if_null((F.col("arr") > previous_arr).cast("int"))
        )
        .withColumns(features)
        .filter((F.col("arr") > 0) & (F.col("arr_month") <= base_month))
        .select("account_id", "arr_month", *features, "is_expanded", "is_contracted")
    )


def score_accounts(
    raw: RawTables,
    model_name: str,
    label_col: str,
    base_month: date,
    warehouse: Warehouse,
) -> DataFrame:
    """Train on months whose labels were known by the end of ``base_month``, then score it."""
    model = Propensity(model_name, "account_id", list(_model_features()), label_col)
    examples = materialize(build_account_examples(raw, base_month))
    month = F.col("arr_month")
    training_set = examples.filter(month <= month_start(base_month, -OUTCOME_MONTHS))
    path = model.with_stable_features(training_set, "arr_month").train(
        training_set, warehouse
    )
    scores = model.score(
        examples.filter(month == base_month), path, base_month, warehouse
    )
    return scores.select("account_id", "score", "decile", label_col)


def propensity_to_expand(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    base_month: date = DEFAULT_BASE_MONTH,
) -> DataFrame:
    """Score each account's probability of growing its ARR by over 10% within the next quarter."""
    raw = RawTables(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    return score_accounts(raw, "expansion", "is_expanded", base_month, tables)


def propensity_to_contract(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    base_month: date = DEFAULT_BASE_MONTH,
) -> DataFrame:
    """Score each account's probability of having contracted or churned one quarter later."""
    raw = RawTables(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    return score_accounts(raw, "contraction", "is_contracted", base_month, tables)
