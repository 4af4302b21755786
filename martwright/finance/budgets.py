"""Budget vs. actuals by department for each budget scenario."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import fiscal_quarter, fiscal_year
from martwright.functions.numbers import to_money, zero_if_null
from martwright.operators.joins import lookup
from martwright.operators.ordered import cumulative_window
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging import ledger

# Inclusive account number range covering cost of sales and expenses, compared as strings.
SPENDING_ACCOUNTS = ("5000", "6999")
UNCLASSIFIED = "zNeed Accounting Reclass"
DEPARTMENT_PERIOD = ["department_id", "period_month"]


def _filter_spending_accounts(lines_df: DataFrame, setup_df: DataFrame) -> DataFrame:
    accounts_df = ledger.accounts(setup_df).filter(
        F.col("account_number").between(*SPENDING_ACCOUNTS)
    )
    return lookup(lines_df, accounts_df, "account_number", "inner")


def aggregate_expenses(lines_df: DataFrame, setup_df: DataFrame) -> DataFrame:
    """Sum unrounded expenses per transaction and account; lines with no FX rate are only counted."""
    return (
        _filter_spending_accounts(ledger.valued_actuals(lines_df, setup_df), setup_df)
        .groupBy(
            "transaction_id", "account_number", "cost_category", *DEPARTMENT_PERIOD
        )
        .agg(
            zero_if_null(F.sum("value")).alias("value"),
            F.count_if(F.isnull("average_rate")).alias("unconverted_lines"),
        )
    )


def aggregate_budgets(lines_df: DataFrame, setup_df: DataFrame) -> DataFrame:
    """Sum budget amounts by budget category, account, department and period."""
    budget_lines_df = ledger.get_posted_lines(lines_df.dropna(subset="budget_category"))
    return (
        _filter_spending_accounts(budget_lines_df, setup_df)
        .groupBy(
            "budget_category", "account_number", "cost_category", *DEPARTMENT_PERIOD
        )
        .agg(zero_if_null(F.sum("amount")).alias("amount"))
    )


def compute_budget_variances(
    expenses_df: DataFrame, budgets_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    """Compute variance to each budget for every department and period with expenses or a budget."""
    join_keys = [*DEPARTMENT_PERIOD, "budget_category"]
    categories = budgets_df.agg(F.collect_set("budget_category")).scalar()
    budget_totals_df = budgets_df.groupBy(join_keys).agg(
        F.sum("amount").alias("allowed")
    )
    actuals_df = (
        expenses_df.unionByName(
            budgets_df.select(DEPARTMENT_PERIOD), allowMissingColumns=True
        )
        .groupBy(DEPARTMENT_PERIOD)
        .agg(
            *[
                zero_if_null(F.sum(name)).alias(name)
                for name in ("value", "unconverted_lines")
            ]
        )
        .withColumn("categories", categories)
        .withColumn("budget_category", F.explode("categories"))
    )
    joined_df = lookup(actuals_df, budget_totals_df, join_keys, null_safe=True)
    actual = ledger.round_to_cents(F.col("value"))
    budget = to_money(zero_if_null("allowed"))
    year = fiscal_year("period_month")
    ytd_window = cumulative_window(
        ["department_id", "budget_category", year], ["period_month"]
    )
    enriched_df = lookup(joined_df, departments_df, "department_id")
    return enriched_df.fillna(UNCLASSIFIED, "parent_department_name").select(
        *join_keys,
        "parent_department_name",
        year.alias("fiscal_year"),
        fiscal_quarter("period_month").alias("fiscal_quarter"),
        actual.alias("actual_amount"),
        budget.alias("budget_amount"),
        to_money(actual - budget).alias("variance"),
        to_money(F.sum(actual - budget).over(ytd_window)).alias("ytd_variance"),
        "unconverted_lines",
    )


def budget_against_actuals(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Write account-level expenses and budgets, and return budget variances per department."""
    raw = RawTables(spark, data_dir)
    tables = Warehouse(spark, warehouse)
    lines_df = raw["ledger_lines"]
    setup_df = raw["ledger_setup"]
    expenses_df = (
        tables.table("expenses").replace(aggregate_expenses(lines_df, setup_df)).read()
    )
    budgets_df = (
        tables.table("budgets").replace(aggregate_budgets(lines_df, setup_df)).read()
    )
    return compute_budget_variances(
        expenses_df, budgets_df, ledger.departments(setup_df)
    )
