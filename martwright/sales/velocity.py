"""Pipeline velocity: daily won and open value against each quarter's planned target."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import (
    NORMALISED_QUARTER_DAYS,
    date_sequence,
    fiscal_quarter_end,
    fiscal_quarter_start,
)
from martwright.functions.numbers import to_money, zero_if_null, safe_divide, sum_if
from martwright.functions.text import null_if_empty
from martwright.operators.joins import lookup
from martwright.operators.ordered import cumulative_window
from martwright.sales.coverage import UNKNOWN_GEO
from martwright.sources.raw import RawTables
from martwright.staging import crm, ledger

TARGET_BUDGET, TARGET_ACCOUNT = "Plan", "9000"
MONTHS_AHEAD = 6
PIPELINE_ORDER_TYPES = ("New", "Growth")
# Open value is reported from each of these stages through the last open stage.
FIRST_STAGES, LAST_OPEN_STAGE = (1, 3, 4), 7
REGION_QUARTER_KEY = ["quarter_start", "geo"]


def _measure_conditions() -> dict[str, Column]:
    """Map each measure name to the predicate that selects its deals."""
    in_pipeline = F.col("order_type").isin(*PIPELINE_ORDER_TYPES)
    stage = F.col("stage_name")
    return {"won_net_arr": crm.is_won()} | {
        f"open_{min_stage}plus_net_arr": in_pipeline
        & stage.rlike(f"^[{min_stage}-{LAST_OPEN_STAGE}]-")
        for min_stage in FIRST_STAGES
    }


def _with_quarter_and_region(rows: DataFrame, date_col: str, geo_col: str) -> DataFrame:
    region = F.coalesce(null_if_empty(geo_col), F.lit(UNKNOWN_GEO))
    return rows.withColumns(
        {"quarter_start": fiscal_quarter_start(date_col), "geo": region}
    )


def get_planned_targets(lines: DataFrame, setup: DataFrame) -> DataFrame:
    """Return the planned sales target per quarter and region."""
    is_target = (lines.budget_category == TARGET_BUDGET) & (
        lines.account_number == TARGET_ACCOUNT
    )
    targets = ledger.get_posted_lines(lines.filter(is_target))
    department_targets = lookup(targets, ledger.departments(setup), "department_id")
    regional_targets = _with_quarter_and_region(
        department_targets, "period_month", "sales_geo"
    )
    return regional_targets.groupBy(REGION_QUARTER_KEY).agg(
        F.sum("amount").alias("target")
    )


def _compute_daily_deltas(states: DataFrame) -> DataFrame:
    """Compute the daily change in each measure per quarter and region.

    A state's value is added on its first reported day and subtracted the day after its last.
    """
    start_date = F.greatest("first_day", F.add_months("quarter_start", -MONTHS_AHEAD))
    delta = F.when(F.col("edge") == "begins", F.col("net_arr")).otherwise(
        -F.col("net_arr")
    )
    id_cols = [*REGION_QUARTER_KEY, "stage_name", "order_type", "net_arr"]
    return (
        states.withColumns({"begins": start_date, "ends": F.date_add("last_day", 1)})
        .filter(F.col("begins") < F.col("ends"))
        .unpivot(id_cols, ["begins", "ends"], "edge", "snapshot_date")
        .groupBy(*REGION_QUARTER_KEY, "snapshot_date")
        .agg(
            *[
                sum_if(condition, delta).alias(name)
                for name, condition in _measure_conditions().items()
            ]
        )
    )


def compute_pipeline_velocity(
    versions: DataFrame, accounts: DataFrame, targets: DataFrame, as_of: date
) -> DataFrame:
    """Compute daily won and open value for each quarter and region with a target or a deal.

    Reporting begins two quarters before the quarter starts. ``coverage`` is the open value divided
    by the remaining gap to target, or null if the target is met.
    """

    def prepare_deals(deals: DataFrame) -> DataFrame:
        non_deleted = deals.filter(~F.col("is_deleted"))
        regions = accounts["account_id", "geo"]
        return _with_quarter_and_region(
            lookup(non_deleted, regions, "account_id"), "close_date", "geo"
        )

    quarter_end = fiscal_quarter_end("quarter_start")
    end_date = F.least(quarter_end, F.lit(as_of - timedelta(days=1)))
    dates = date_sequence(F.add_months("quarter_start", -MONTHS_AHEAD), end_date)
    date_spine = (
        targets.unionByName(
            prepare_deals(versions).select(REGION_QUARTER_KEY), allowMissingColumns=True
        )
        .groupBy(REGION_QUARTER_KEY)
        .agg(to_money(zero_if_null(F.sum("target"))).alias("target_net_arr"))
        .withColumn("snapshot_date", F.explode(dates))
    )
    deltas = _compute_daily_deltas(
        prepare_deals(crm.build_deal_states(versions, as_of))
    )
    window = cumulative_window(REGION_QUARTER_KEY, ["snapshot_date"])
    totals = date_spine.join(
        deltas, [*REGION_QUARTER_KEY, "snapshot_date"], "left"
    ).select(
        *REGION_QUARTER_KEY,
        "snapshot_date",
        (NORMALISED_QUARTER_DAYS - F.datediff(quarter_end, "snapshot_date")).alias(
            "quarter_day"
        ),
        *[
            to_money(zero_if_null(F.sum(name).over(window))).alias(name)
            for name in _measure_conditions()
        ],
        "target_net_arr",
    )
    gap = F.col("target_net_arr") - F.col("won_net_arr")
    return totals.withColumn(
        "coverage", F.when(gap > 0, safe_divide("open_1plus_net_arr", gap))
    )


def sales_velocity_against_targets(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Track each quarter's daily won and open value by stage against its planned target."""
    raw = RawTables(spark, data_dir)
    targets = get_planned_targets(raw["ledger_lines"], raw["ledger_setup"])
    return compute_pipeline_velocity(
        raw["opportunity_versions"], raw["crm_accounts"], targets, as_of
    )
