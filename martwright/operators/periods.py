"""Collapse dated observations into validity periods, and expand periods into dated rows.

Inputs hold at most one row per key and day or month, so every window here is bounded by the
calendar, however many raw rows the key had.
"""

from collections.abc import Sequence
from datetime import date
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_sequence
from martwright.session import create_local_df


def build_value_periods(
    observations: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Merge a key's consecutive observations with equal ``value_cols`` (null-safe) into periods.

    Returns each period's first row with ``period_number``, ``observation_count``, ``valid_from``
    and ``valid_to``, the next period's start or null. Date gaps do not end a period.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    state = F.struct(*value_cols)
    period_starts = observations.withColumns(
        {
            "_is_start": ~state.eqNullSafe(F.lag(state).over(window)),
            "_place": F.row_number().over(window),
            "_count": F.count("*").over(Window.partitionBy(*keys)),
        }
    ).filter("_is_start")
    next_position = F.coalesce(F.lead("_place").over(window), F.col("_count") + 1)
    return period_starts.select(
        *observations.columns,
        F.row_number().over(window).alias("period_number"),
        (next_position - F.col("_place")).alias("observation_count"),
        F.lead(date_col).over(window).alias("valid_to"),
    ).withColumnRenamed(date_col, "valid_from")


def build_presence_periods(
    snapshots: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_cols: Sequence[str],
    snapshot_dates: Sequence[date],
) -> DataFrame:
    """Build validity periods from full snapshots taken on ``snapshot_dates``.

    Like ``build_value_periods``, except that a key's absence also ends a period. Returns each
    period's first row with ``valid_from`` and ``valid_to``, the first snapshot date on which the
    key was absent or changed, or null.
    """
    snapshot_dates = sorted(snapshot_dates)
    calendar = create_local_df(
        snapshots.sparkSession,
        zip_longest(snapshot_dates, snapshot_dates[1:]),
        f"{date_col} date, _following date",
    )
    window = Window.partitionBy(*keys).orderBy(date_col)
    current_state = F.struct(F.col(date_col).alias("_day"), *value_cols)
    expected_next_state = F.struct(F.col("_following").alias("_day"), *value_cols)
    boundaries = (
        snapshots.join(calendar, date_col)
        .withColumn(
            "_is_start",
            ~current_state.eqNullSafe(F.lag(expected_next_state).over(window)),
        )
        .withColumn(
            "_is_end",
            ~expected_next_state.eqNullSafe(F.lead(current_state).over(window)),
        )
        .filter(F.col("_is_start") | F.col("_is_end"))
    )
    period_end = F.when(F.col("_is_end"), F.col("_following"))
    return (
        boundaries.withColumn(
            "valid_to", period_end.otherwise(F.lead("_following").over(window))
        )
        .filter("_is_start")
        .select(*snapshots.columns, "valid_to")
        .withColumnRenamed(date_col, "valid_from")
    )


def with_last_day(
    states: DataFrame, keys: Sequence[str], date_col: str, as_of: date
) -> DataFrame:
    """Add ``last_day``: the day before the key's next state, capped at the day before ``as_of``."""
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    return states.withColumn(
        "last_day", F.date_sub(F.least(next_date, F.lit(as_of)), 1)
    )


def fill_missing_months(
    rows: DataFrame, keys: Sequence[str], month_col: str, through: Column | None = None
) -> DataFrame:
    """Add a row of nulls for each month missing after a key's first, without joining a calendar.

    ``through`` is evaluated on the key's last row and gives the month in which the series ends.
    """
    next_observed_month = F.lead(month_col).over(
        Window.partitionBy(*keys).orderBy(month_col)
    )
    fill_until = F.coalesce(
        F.add_months(next_observed_month, -1),
        F.col(month_col) if through is None else through,
    )
    is_observed = F.col("_month") == F.col(month_col)
    value_cols = [name for name in rows.columns if name not in (*keys, month_col)]
    return (
        rows.withColumn("_until", fill_until)
        .withColumn("_month", F.explode(month_sequence(month_col, "_until")))
        .select(
            *keys,
            F.col("_month").alias(month_col),
            *[F.when(is_observed, F.col(name)).alias(name) for name in value_cols],
        )
    )
