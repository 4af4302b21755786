"""Deal movement: stage transitions, quarterly forecast entries and exits, and value changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import (
    date_of,
    date_sequence,
    fiscal_quarter_end,
    fiscal_quarter_start,
    quarter_day,
)
from martwright.functions.numbers import to_money, zero_if_null
from martwright.functions.rules import any_of, decode, matching_labels, first_match
from martwright.sources.raw import RawTables
from martwright.staging import crm

# Maps legacy stage names to their current names.
RENAMED_STAGES = {
    "2-Developing": "2-Scoping",
    "Developing": "2-Scoping",
    "7 - Closing": "7-Closing",
    "Closed Lost": "8-Closed Lost",
}
OPEN_STAGE_NUMBERS = range(8)
# Deals that are pending acceptance, unqualified or duplicates are excluded from forecasts.
NON_FORECAST_STAGE_PREFIXES = ("0-", "9-", "10-")
OUTCOME_KEYWORDS = ("Won", "Lost", "Unqualified", "Duplicate")
LAST_STARTING_DAY, FIRST_SLIPPING_DAY = 5, 75


def stage_dates(versions: DataFrame) -> DataFrame:
    """Return the date on which each deal first entered each stage.

    A deal observed in only one stage has no stage history, so its creation date is used.
    """
    stage = F.col("stage")
    stage_conditions = {
        f"stage_{n}_date": stage.startswith(f"{n}-") for n in OPEN_STAGE_NUMBERS
    }
    stage_conditions |= {
        "lost_date": stage == "8-Closed Lost",
        "won_date": stage == crm.WON_STAGE,
    }
    entry_dates = [
        F.when(F.count("*") > 1, F.min(F.when(is_stage, F.col("entered_on"))))
        .when(F.bool_or(is_stage), F.min("created_date"))
        .alias(name)
        for name, is_stage in stage_conditions.items()
    ]
    return (
        versions.withColumn(
            "stage", decode("stage_name", RENAMED_STAGES, F.col("stage_name"))
        )
        .groupBy("opportunity_id", "stage")
        .agg(
            date_of(F.min("system_modstamp")).alias("entered_on"),
            F.min("created_date").alias("created_date"),
        )
        .groupBy("opportunity_id")
        .agg(*entry_dates, F.count("*").alias("stages_hit"))
    )


def _build_forecast_spans(versions: DataFrame, as_of: date) -> DataFrame:
    """Return forecast states with ``first_date``, ``last_date`` and the deal's ``latest`` state.

    A state is in the forecast where its date range overlaps the quarter of its close date, so the
    bounds can be computed without exploding to one row per day.
    """
    state = F.struct("quarter_start", "stage_name", "close_date")
    latest_first_window = Window.partitionBy("opportunity_id").orderBy(
        F.desc("first_day")
    )
    is_forecast = ~any_of(
        F.col("stage_name").startswith(prefix) for prefix in NON_FORECAST_STAGE_PREFIXES
    )
    return (
        crm.build_deal_states(versions, as_of)
        .withColumn("quarter_start", fiscal_quarter_start("close_date"))
        .withColumn("latest", F.first(state).over(latest_first_window))
        .withColumn("first_date", F.greatest("first_day", "quarter_start"))
        .withColumn("last_date", F.least("last_day", fiscal_quarter_end("close_date")))
        .filter(
            ~F.col("is_deleted")
            & is_forecast
            & (F.col("first_date") <= F.col("last_date"))
        )
    )


def quarter_movement(versions: DataFrame, as_of: date) -> DataFrame:
    """Classify each deal's forecast entry and resolution for every quarter it was due to close."""
    spans = _build_forecast_spans(versions, as_of)
    quarter = F.col("quarter_start")
    entry_type = first_match(
        [
            (F.col("is_web_purchase"), "4. Web Direct"),
            (quarter_day("first_date") <= LAST_STARTING_DAY, "1. Starting"),
            (fiscal_quarter_start("created_date") == quarter, "2. Created & Landed"),
        ],
        default="3. Pulled in",
    )
    quarter_changed = F.col("latest.quarter_start") != quarter
    resolution = first_match(
        [
            (
                quarter_changed & (quarter_day("last_date") >= FIRST_SLIPPING_DAY),
                "Slipped",
            ),
            (quarter_changed, "Pushed Out"),
            *[
                (F.col("latest.stage_name").contains(keyword), keyword)
                for keyword in OUTCOME_KEYWORDS
            ],
        ],
        default="Open",
    )
    exit_date = F.date_add("last_date", 1)
    resolved_on = F.when(quarter_changed, exit_date).otherwise(
        F.col("latest.close_date")
    )
    return spans.groupBy("opportunity_id", quarter).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.min_by("net_arr", "first_day").alias("start_net_arr"),
        F.max_by("net_arr", "first_day").alias("end_net_arr"),
        F.min_by(entry_type, "first_day").alias("entry_type"),
        F.max_by(resolution, "first_day").alias("resolution"),
        F.max(resolved_on).alias("resolved_on"),
    )


def compute_daily_movement(versions: DataFrame, as_of: date) -> DataFrame:
    """Return each deal's daily status and value in a quarter's forecast, from its entry date.

    Open deals use that day's value. Once a deal is resolved, its final value is carried forward.
    """
    quarter_end = fiscal_quarter_end("quarter_start")
    dates = date_sequence(
        F.greatest("first_day", "first_date"), F.least("last_day", quarter_end)
    )
    is_resolved = (F.col("resolution") != "Open") & (
        F.col("report_date") >= F.col("resolved_on")
    )
    return (
        quarter_movement(versions, as_of)
        .join(crm.build_deal_states(versions, as_of), "opportunity_id")
        .withColumn("report_date", F.explode(dates))
        .select(
            "opportunity_id",
            "report_date",
            quarter_day("report_date").alias("quarter_day"),
            "entry_type",
            F.when(is_resolved, F.col("resolution")).otherwise("Open").alias("status"),
            F.when(is_resolved, F.col("end_net_arr"))
            .otherwise(F.col("net_arr"))
            .alias("net_arr"),
        )
    )


def compute_value_changes(versions: DataFrame, as_of: date) -> DataFrame:
    """Compute daily value deltas for open deals, plus a removal when a deal is won or lost."""
    deal_window = Window.partitionBy("opportunity_id").orderBy("first_day")
    is_not_deleted = ~F.col("is_deleted")
    open_value = F.when(is_not_deleted & crm.is_open(), zero_if_null("net_arr"))
    prior_window = deal_window.rowsBetween(Window.unboundedPreceding, -1)
    states = crm.build_deal_states(versions, as_of).withColumns(
        {
            "delta": open_value
            - zero_if_null(F.last(open_value, ignorenulls=True).over(prior_window)),
            "is_latest": F.lead("first_day").over(deal_window).isNull(),
        }
    )
    has_closed = (crm.is_won() | crm.is_lost()) & (F.col("close_date") < as_of)
    is_removal = (
        F.col("is_latest") & is_not_deleted & has_closed & (F.col("net_arr") != 0)
    )
    motion_labels = matching_labels(
        [(F.col("delta") != 0, "Change"), (is_removal, "Removal")]
    )
    is_change = F.col("motion") == "Change"
    delta = F.when(is_change, F.col("delta")).otherwise(-F.abs("net_arr"))
    return states.withColumn("motion", F.explode(motion_labels)).select(
        "opportunity_id",
        F.when(is_change, F.col("first_day"))
        .otherwise(F.col("close_date"))
        .alias("report_date"),
        "motion",
        first_match([(is_change, "Open"), (crm.is_won(), "Won")], "Lost").alias(
            "deal_status"
        ),
        "owner_id",
        to_money(delta).alias("delta_net_arr"),
    )


def deal_stage_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date on which each deal first entered each sales stage."""
    return stage_dates(RawTables(spark, data_dir)["opportunity_versions"])


def deal_quarter_movement(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Classify how each deal entered and left a fiscal quarter's forecast."""
    versions = RawTables(spark, data_dir)["opportunity_versions"]
    return quarter_movement(versions, as_of).drop("resolved_on")


def deal_movement_daily(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report each deal's daily status and value in its quarter's forecast."""
    return compute_daily_movement(
        RawTables(spark, data_dir)["opportunity_versions"], as_of
    )


def open_deal_deltas(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """List every change in the value of open deals, and their removal when they close."""
    return compute_value_changes(
        RawTables(spark, data_dir)["opportunity_versions"], as_of
    )
