"""The consolidated income statement: all subsidiaries' results in the reporting currency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import fiscal_quarter, fiscal_year
from martwright.functions.keys import content_hash
from martwright.functions.rules import first_match
from martwright.operators.joins import lookup
from martwright.plans.models import Model, ModelRun, require_successful_run
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging import ledger

INCOME = "1-income"
# Inclusive account number range for each statement group, compared as strings.
STATEMENT_GROUPS = {
    INCOME: ("4000", "4999"),
    "2-cost of sales": ("5000", "5999"),
    "3-expense": ("6000", "6999"),
}
GRAIN = ("transaction_id", "account_number", "department_id", "period_month")


def statement_lines(
    actuals: DataFrame, accounts: DataFrame, departments: DataFrame
) -> DataFrame:
    """Sum actuals per transaction, account, department and period, reporting income as positive.

    Excludes lines with unknown accounts and foreign-currency lines with no FX rate record.
    """
    account_number = F.col("account_number")
    period = F.col("period_month")
    statement_group = first_match(
        (account_number.between(*bounds), name)
        for name, bounds in STATEMENT_GROUPS.items()
    )
    totals_df = (
        actuals.filter(F.col("has_rate") & statement_group.isNotNull())
        .groupBy(*GRAIN)
        .agg(ledger.round_to_cents(F.sum("value")).alias("total"))
    )
    account_lookup_df = accounts.select(account_number, "account_name", "cost_category")
    joined_df = lookup(totals_df, account_lookup_df, "account_number", "inner")
    enriched_df = lookup(
        joined_df,
        departments.select("department_id", "department_name"),
        "department_id",
    )
    is_income = statement_group == INCOME
    total = F.col("total")
    quarter_name = F.format_string(
        "FY%02d-Q%d", fiscal_year(period) % 100, fiscal_quarter(period)
    )
    return enriched_df.select(
        *GRAIN,
        statement_group.alias("statement_group"),
        F.concat_ws(" - ", account_number, "account_name").alias("unique_account_name"),
        F.when(is_income, "N/A")
        .otherwise(F.col("cost_category"))
        .alias("cost_category"),
        "department_name",
        quarter_name.alias("fiscal_quarter_name"),
        F.when(is_income, -total).otherwise(total).alias("actual_amount"),
        content_hash(*GRAIN).alias("_line_key"),
    )


LEDGER_MODELS = (
    Model(
        "ledger_accounts",
        ["ledger_setup"],
        ledger.accounts,
        ["account_number"],
        ["ledger"],
    ),
    Model(
        "departments",
        ["ledger_setup"],
        ledger.departments,
        ["department_id"],
        ["ledger"],
    ),
    Model(
        "ledger_actuals",
        ["ledger_lines", "ledger_setup"],
        ledger.valued_actuals,
        ["line_id"],
        ["ledger"],
    ),
    Model(
        "income_statement",
        ["ledger_actuals", "ledger_accounts", "departments"],
        statement_lines,
        ["_line_key"],
        ["ledger"],
        partition_by="period_month",
    ),
)


def income_statement_run(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build and test ledger models in dependency order and return the income statement fact table."""
    tables = Warehouse(spark, warehouse)
    require_successful_run(
        ModelRun(LEDGER_MODELS, RawTables(spark, data_dir), tables).build()
    )
    fact_df = tables.table("income_statement").read()
    return fact_df.select(
        [name for name in fact_df.columns if not name.startswith("_")]
    )
