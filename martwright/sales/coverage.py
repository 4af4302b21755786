"""Pipeline coverage: the ratio of open pipeline to a quarter's remaining bookings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.dates import (
    NORMALISED_QUARTER_DAYS,
    date_of,
    date_sequence,
    fiscal_quarter_start,
    month_index,
    quarter_day,
)
from martwright.functions.numbers import to_money, zero_if_null, safe_divide, sum_if
from martwright.functions.rules import matching_labels
from martwright.functions.text import null_if_empty
from martwright.operators.curves import fit_polynomials, evaluate_polynomial
from martwright.operators.joins import lookup
from martwright.operators.ordered import cumulative_window
from martwright.session import create_local_df
from martwright.sources.raw import RawTables
from martwright.staging import crm

UNKNOWN_GEO = "Unknown"
# Open pipeline measures, indexed by the number of quarters until the expected close.
OPEN_MEASURES = ("open_net_arr", "open_next_net_arr", "open_second_net_arr")
MEASURES = (*OPEN_MEASURES, "won_net_arr")

CURVE_DEGREE = 4
# Quarters are normalized to end on day 90, so a 92-day quarter starts on day -1.
FIRST_QUARTER_DAY = -1


def _compute_daily_deltas(deal_states: DataFrame) -> DataFrame:
    """Compute the change in each measure per region and day.

    Each deal state emits a positive delta on the first day it applies and a negative delta the
    day after the last, so the work scales with the number of changes rather than deals times days.
    """
    measure_rules = [
        (crm.is_open(), F.struct(F.lit(name), F.lit(quarters_ahead)))
        for quarters_ahead, name in enumerate(OPEN_MEASURES)
    ] + [(crm.is_won(), F.struct(F.lit("won_net_arr"), F.lit(0)))]
    snapshot_quarter_start = F.add_months(
        fiscal_quarter_start("close_date"), F.col("quarters_ahead") * -3
    )
    interval_start = F.greatest("first_day", snapshot_quarter_start)
    interval_end = F.least(
        F.date_add("last_day", 1), F.add_months(snapshot_quarter_start, 3)
    )
    delta = F.when(F.col("edge") == "begins", F.col("net_arr")).otherwise(
        -F.col("net_arr")
    )
    return (
        deal_states.filter(~F.col("is_deleted"))
        .select(
            "*",
            F.inline(matching_labels(measure_rules)).alias("measure", "quarters_ahead"),
        )
        .withColumns({"begins": interval_start, "ends": interval_end})
        .filter(F.col("begins") < F.col("ends"))
        .unpivot(
            ["geo", "measure", "net_arr"], ["begins", "ends"], "edge", "snapshot_date"
        )
        .groupBy("geo", "snapshot_date")
        .agg(
            *[sum_if(F.col("measure") == name, delta).alias(name) for name in MEASURES]
        )
    )


def compute_daily_regional_pipeline(
    versions: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    """Compute daily snapshots of ``MEASURES`` for every region since the first deal."""
    geo = F.coalesce(null_if_empty("geo"), F.lit(UNKNOWN_GEO))
    states_with_geo = lookup(
        crm.build_deal_states(versions, as_of),
        accounts["account_id", "geo"],
        "account_id",
    )
    first_day = versions.agg(date_of(F.min("system_modstamp"))).scalar()
    snapshot_dates = date_sequence("first_day", F.lit(as_of - timedelta(days=1)))
    region_date_spine = (
        create_local_df(accounts.sparkSession, [(UNKNOWN_GEO,)], "geo string")
        .union(accounts.select(geo))
        .distinct()
        .withColumn("first_day", first_day)
        .select("geo", F.explode(snapshot_dates).alias("snapshot_date"))
    )
    running_window = cumulative_window(["geo"], ["snapshot_date"])
    daily_deltas = _compute_daily_deltas(states_with_geo.withColumn("geo", geo))
    return region_date_spine.join(
        daily_deltas, ["geo", "snapshot_date"], "left"
    ).select(
        "snapshot_date",
        "geo",
        quarter_day("snapshot_date").alias("quarter_day"),
        *[
            to_money(zero_if_null(F.sum(name).over(running_window))).alias(name)
            for name in MEASURES
        ],
    )


def _with_remaining_bookings(snapshots: DataFrame) -> DataFrame:
    """Add the region's full-quarter and remaining bookings; both are null until the quarter ends."""
    is_last_day = F.col("quarter_day") == NORMALISED_QUARTER_DAYS
    won_at_quarter_end = F.last(
        F.when(is_last_day, F.col("won_net_arr")), ignorenulls=True
    )
    quarter_bookings = won_at_quarter_end.over(
        cumulative_window(["geo"], [F.desc("snapshot_date")])
    )
    return snapshots.withColumns(
        {
            "finally_won": quarter_bookings,
            "remaining": quarter_bookings - F.col("won_net_arr"),
        }
    )


def with_coverage(snapshots: DataFrame) -> DataFrame:
    """Add ``coverage``: open pipeline divided by remaining bookings, or null if none remain."""
    coverage = F.when(F.col("remaining") > 0, safe_divide("open_net_arr", "remaining"))
    return _with_remaining_bookings(snapshots).select(
        *snapshots.columns, coverage.alias("coverage")
    )


def compare_year_over_year(snapshots: DataFrame) -> DataFrame:
    """Compare each day's won and open net ARR with the same quarter day in the prior year.

    ``velocity`` is won plus open net ARR, divided by the prior-year quarter's total bookings.
    """
    prior_year_window = (
        Window.partitionBy("geo", "quarter_day")
        .orderBy(month_index(fiscal_quarter_start("snapshot_date")))
        .rangeBetween(-12, -12)
    )
    measures = ["won_net_arr", "open_net_arr"]
    won_plus_open = F.col("won_net_arr") + F.col("open_net_arr")
    return _with_remaining_bookings(snapshots).select(
        "snapshot_date",
        "geo",
        "quarter_day",
        *measures,
        *[
            F.max(name).over(prior_year_window).alias(f"prior_{name}")
            for name in measures
        ],
        safe_divide(won_plus_open, F.max("finally_won").over(prior_year_window)).alias(
            "velocity"
        ),
    )


def fit_quarter_curves(snapshots: DataFrame) -> DataFrame:
    """Fit polynomial curves by quarter day over all closed quarters, per region and for 'All'.

    'coverage' is the pipeline coverage required on that day, and 'linearity' is the cumulative
    share of the quarter's bookings. They serve as benchmarks for the current quarter. Every region
    has both curves; ``fitted_value`` is null if the ``point_count`` observations are insufficient
    to determine a fit.
    """
    geo_rollup = (
        snapshots.withColumn("geo", F.explode(F.array("geo", F.lit("All"))))
        .groupBy("geo", "snapshot_date", "quarter_day")
        .agg(*[F.sum(name).alias(name) for name in ("open_net_arr", "won_net_arr")])
    )
    observed_ratios = [
        F.when(F.col("remaining") > 0, safe_divide("open_net_arr", "remaining")).alias(
            "coverage"
        ),
        F.when(
            F.col("finally_won") > 0, safe_divide("won_net_arr", "finally_won")
        ).alias("linearity"),
    ]
    # Scale days to roughly [-1, 1] to keep the polynomial fit well conditioned.
    scaled_day = F.col("quarter_day") * 2 / NORMALISED_QUARTER_DAYS - 1
    points = _with_remaining_bookings(geo_rollup).unpivot(
        ["geo", scaled_day.alias("x")], observed_ratios, "curve_name", "y"
    )
    quarter_days = F.sequence(F.lit(FIRST_QUARTER_DAY), F.lit(NORMALISED_QUARTER_DAYS))
    return (
        fit_polynomials(points, ["geo", "curve_name"], "x", "y", CURVE_DEGREE)
        .withColumn("quarter_day", F.explode(quarter_days))
        .withColumn("fitted_value", evaluate_polynomial("coefficients", scaled_day))
        .select("geo", "curve_name", "quarter_day", "fitted_value", "point_count")
    )


def open_deals_per_quarter_day(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Report bookings and open pipeline for this and the next two quarters, by region and day."""
    raw = RawTables(spark, data_dir)
    snapshots = compute_daily_regional_pipeline(
        raw["opportunity_versions"], raw["crm_accounts"], as_of
    )
    return with_coverage(snapshots)


def sales_velocity_daily(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each region's daily bookings and pipeline with the same quarter last year."""
    raw = RawTables(spark, data_dir)
    snapshots = compute_daily_regional_pipeline(
        raw["opportunity_versions"], raw["crm_accounts"], as_of
    )
    return compare_year_over_year(snapshots)


def sales_coverage_curves(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Fit each region's pipeline coverage and bookings linearity curves by quarter day."""
    raw = RawTables(spark, data_dir)
    snapshots = compute_daily_regional_pipeline(
        raw["opportunity_versions"], raw["crm_accounts"], as_of
    )
    return fit_quarter_curves(snapshots)
