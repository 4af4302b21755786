"""General ledger accounts, departments and lines, with amounts in the reporting currency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import to_money
from martwright.operators.joins import lookup

REPORTING_SUBSIDIARY = "HQ"


def _filter_by_record_type(setup: DataFrame, record_type: str) -> DataFrame:
    return setup.filter(F.col("record_type") == record_type)


def accounts(setup: DataFrame) -> DataFrame:
    """Return the chart of accounts."""
    accounts_df = _filter_by_record_type(setup, "account").dropna(
        subset="account_number"
    )
    account_name = F.col("record_name").alias("account_name")
    return accounts_df.select("account_number", account_name, "cost_category")


def departments(setup: DataFrame) -> DataFrame:
    """Return each department with its parent's name: its own if top-level, null if unknown."""
    departments_df = _filter_by_record_type(setup, "department").dropna(
        subset="department_id"
    )
    parents_df = departments_df.select("department_id", "record_name").toDF(
        "above", "parent_department_name"
    )
    children_df = departments_df.withColumn(
        "above", F.coalesce("parent_department_id", "department_id")
    )
    return lookup(children_df, parents_df, "above").select(
        "department_id",
        F.col("record_name").alias("department_name"),
        "parent_department_name",
        "sales_geo",
    )


def get_posted_lines(lines: DataFrame) -> DataFrame:
    """Return the distinct, non-deleted lines that are posted to a period."""
    return lines.filter(~F.col("is_deleted") & F.isnotnull("period_month")).distinct()


def valued_actuals(lines: DataFrame, setup: DataFrame) -> DataFrame:
    """Return actuals with their unrounded ``value``, converted at the period's ``average_rate``.

    ``has_rate`` is false for a foreign line without a rate record; a record's rate may be null too.
    """
    rates = _filter_by_record_type(setup, "rate").filter(
        F.col("to_subsidiary") == REPORTING_SUBSIDIARY
    )
    rates = rates.select(
        "period_month", "from_subsidiary", F.struct("average_rate").alias("rate")
    )
    actuals = get_posted_lines(lines.filter(F.isnull("budget_category")))
    actuals_with_rates = lookup(
        actuals.withColumn("from_subsidiary", F.col("subsidiary")),
        rates,
        ["period_month", "from_subsidiary"],
    )
    is_domestic = F.col("subsidiary") == REPORTING_SUBSIDIARY
    rate = F.when(is_domestic, 1).otherwise(F.col("rate.average_rate"))
    return actuals_with_rates.select(
        "line_id",
        "transaction_id",
        "account_number",
        "department_id",
        "period_month",
        (is_domestic | F.isnotnull("rate")).alias("has_rate"),
        rate.alias("average_rate"),
        (F.col("amount") * rate).alias("value"),
    )


def round_to_cents(value: Column) -> Column:
    """Round a value to cents, half away from zero. Reports round once, after summing."""
    return to_money(F.round(value, 2))
