"""The quarterly management report: bookings against target, with subtotals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import fiscal_quarter_start
from martwright.functions.numbers import to_money, zero_if_null, safe_divide, sum_if
from martwright.operators.joins import lookup
from martwright.staging import crm

DIMENSIONS = ("geo", "industry", "order_type")


def get_won_or_lost_deals(versions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return won and lost deals with their closing quarter and the report dimensions."""
    closed_deals = crm.get_non_deleted_deals(versions).filter(
        crm.is_won() | crm.is_lost()
    )
    return lookup(
        closed_deals, accounts.select("account_id", "geo", "industry"), "account_id"
    ).select(
        fiscal_quarter_start("close_date").alias("quarter_start"),
        *DIMENSIONS,
        "account_id",
        "net_arr",
        crm.is_won().alias("is_won"),
    )


def build_management_rollup(
    deals: DataFrame, targets: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Roll up quarterly bookings, target, win rate and account count over ``dimensions``.

    ``targets`` has ``quarter_start``, the dimensions and ``target_arr``. ``rolled_up`` counts the
    dimensions labelled 'Total' in a row, which distinguishes subtotals from null-valued groups.
    Deals and targets are unioned before aggregation, so groups present in only one are retained.
    """
    is_total = {name: F.grouping(name) == 1 for name in dimensions}
    grouping_sets = [
        ["quarter_start", *dimensions[:depth]] for depth in range(len(dimensions) + 1)
    ]
    actual = sum_if(F.col("is_won"), "net_arr")
    target = zero_if_null(F.sum("target_arr"))
    measures = {
        "actual_arr": to_money(actual),
        "target_arr": to_money(target),
        "attainment": safe_divide(actual, target),
        "win_rate": safe_divide(F.count_if("is_won"), F.count("is_won")),
        "account_count": F.count_distinct("account_id"),
    }
    totals = (
        deals.unionByName(targets, allowMissingColumns=True)
        .groupingSets(grouping_sets, "quarter_start", *dimensions)
        .agg(
            sum(flag.cast("int") for flag in is_total.values()).alias("rolled_up"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
    )
    labels = [
        F.when(F.col("rolled_up") >= len(dimensions) - index, "Total").otherwise(
            F.col(name)
        )
        for index, name in enumerate(dimensions)
    ]
    labelled = totals.withColumns(dict(zip(dimensions, labels)))
    return labelled.select("quarter_start", "rolled_up", *dimensions, *measures)
