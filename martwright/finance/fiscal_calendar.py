"""The date dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions import dates
from martwright.sources.raw import RawTables

FIRST_DATE = date(2009, 11, 1)
YEARS_AHEAD = 40
NORMALISED_QUARTER_WEEKS = 12


def build_date_dimension(date_range_df: DataFrame) -> DataFrame:
    """Expand a single-row range into one row per date from ``first_date`` through ``last_date``.

    Normalised days and weeks count back from the quarter end, so the final days of quarters of
    different lengths align. Partial quarters are clamped to the date range.
    """
    day = F.col("date_day")
    year = dates.fiscal_year(day)
    quarter = dates.fiscal_quarter(day)
    quarter_end = F.least(dates.fiscal_quarter_end(day), "last_date")
    days_remaining = F.datediff(quarter_end, day)
    columns = {
        "date_id": dates.date_id(day),
        "day_of_week": F.dayofweek(day),
        "first_day_of_week": dates.week_of(day),
        "days_in_month": dates.days_in_month(day),
        "fiscal_year": year,
        "fiscal_quarter": quarter,
        "month_of_fiscal_year": dates.fiscal_month(day),
        "fiscal_quarter_name": F.format_string("FY%02d-Q%d", year % 100, quarter),
        "first_day_of_fiscal_quarter": F.greatest(
            dates.fiscal_quarter_start(day), "first_date"
        ),
        "last_day_of_fiscal_quarter": quarter_end,
        "quarter_day_normalised": dates.NORMALISED_QUARTER_DAYS - days_remaining,
        "quarter_week_normalised": NORMALISED_QUARTER_WEEKS
        - (days_remaining / 7).cast("int"),
        "is_holiday": dates.is_holiday(day),
    }
    date_spine_df = date_range_df.withColumn(
        "date_day", F.explode(dates.date_sequence("first_date", "last_date"))
    )
    return date_spine_df.withColumns(columns).select(day, *columns)


def fiscal_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar and fiscal date dimension through 40 years after the latest upload."""
    latest_upload_date = dates.date_of(F.max("uploaded_at"))
    date_range_df = RawTables(spark, data_dir)["web_events"].agg(
        F.lit(FIRST_DATE).alias("first_date"),
        F.date_sub(F.add_months(latest_upload_date, 12 * YEARS_AHEAD), 1).alias(
            "last_date"
        ),
    )
    return build_date_dimension(date_range_df)
