"""Calendar and fiscal date arithmetic.

Timestamps are ``timestamp_ntz`` values in UTC, so no result depends on the session time zone.
Months are represented by their first day. Weeks start on Sunday and fiscal years on 1 February.
"""

import calendar
from datetime import UTC, date, datetime
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column

# Company holidays, as (month, day).
HOLIDAYS = ((1, 1), (12, 25), (12, 26))
# Initial high-water mark for a table that has never been loaded.
MIN_DATE = date(1900, 1, 1)
SUNDAY, FRIDAY, SATURDAY = 1, 6, 7
NORMALISED_QUARTER_DAYS = 90
SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3600}

Moment = TypeVar("Moment", bound=date)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, for load timestamps and run logs."""
    return datetime.now(UTC).replace(tzinfo=None)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the given date."""
    return datetime(day.year, day.month, day.day)


def to_epoch(moment: date) -> int:
    """Convert a date or naive UTC datetime to Unix epoch seconds."""
    return calendar.timegm(moment.timetuple())


def shift_months(moment: Moment, months: int) -> Moment:
    """Add whole months, clamping the day to the end of a shorter target month."""
    year, month = divmod(moment.year * 12 + moment.month - 1 + months, 12)
    day = min(moment.day, calendar.monthrange(year, month + 1)[1])
    return moment.replace(year=year, month=month + 1, day=day)


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months from ``day``."""
    return shift_months(date(day.year, day.month, 1), offset)


def month_list(start: date, end: date) -> list[date]:
    """Return the first day of each month from ``start``'s month to ``end``'s, inclusive."""
    month_count = (end.year - start.year) * 12 + end.month - start.month + 1
    return [month_start(start, offset) for offset in range(month_count)]


def timestamp_literal(moment: date) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` would interpret a datetime in the local zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a timestamp."""
    return F.timestamp_add("SECOND", seconds, timestamp_literal(date(1970, 1, 1)))


def epoch_seconds(moment: ColumnOrName) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounded down."""
    return (as_column(moment) - timestamp_literal(date.min)).cast("bigint") + to_epoch(
        date.min
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return exact elapsed seconds. ``timestampdiff`` would apply the session zone's DST shifts."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def date_of(moment: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(moment).cast("date")


def hour_index(moment: ColumnOrName) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.unix_date(date_of(moment)) * 24 + F.hour(moment)


def week_of(moment: ColumnOrName) -> Column:
    """Return the Sunday on or before a date or timestamp."""
    return F.date_sub(F.next_day(date_of(moment), "Sun"), 7)


def month_of(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_of(moment), "month")


def month_index(moment: ColumnOrName) -> Column:
    """Return a sequential month number, for month differences and window range frames."""
    return F.year(moment) * 12 + F.month(moment)


def days_in_month(day: ColumnOrName) -> Column:
    """Return the number of days in a date's month."""
    return F.dayofmonth(F.last_day(day))


def date_id(moment: ColumnOrName) -> Column:
    """Return the date dimension key: yyyyMMdd as an integer."""
    return F.year(moment) * 10000 + F.month(moment) * 100 + F.dayofmonth(moment)


def count_unit_boundaries(unit: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the unit boundaries crossed between two times: 31 January to 1 February is one month.

    Spark's ``timestampdiff`` counts elapsed units instead, which would give 0.
    """
    if unit in SECONDS_PER_UNIT:
        seconds = SECONDS_PER_UNIT[unit]
        return F.floor(epoch_seconds(end) / seconds) - F.floor(
            epoch_seconds(start) / seconds
        )
    match unit:
        case "day":
            return F.datediff(date_of(end), date_of(start))
        case "week":
            return (F.datediff(week_of(end), week_of(start)) / 7).cast("int")
        case "month":
            return month_index(end) - month_index(start)
        case "year":
            return F.year(end) - F.year(start)
    raise ValueError(f"Unknown unit of time: {unit}")


def date_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of dates in ``[start, end]``; null (explodes to no rows) if reversed."""
    return F.when(as_column(start) <= as_column(end), F.sequence(start, end))


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of months in ``[start, end]``; null (explodes to no rows) if reversed."""
    months = F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))
    return F.when(as_column(start) <= as_column(end), months)


def month_starts_in_interval(
    start: ColumnOrName, end: ColumnOrName, min_month: date | None, max_month: date
) -> Column:
    """Return the month starts in ``[start, end)``, limited to ``[min_month, max_month]``.

    A null ``end`` means the interval is open-ended. A null ``start`` returns null.
    """
    first_month = F.date_add(F.last_day(F.date_sub(start, 1)), 1)
    return F.when(
        as_column(start).isNotNull(),
        month_sequence(
            F.greatest(first_month, F.lit(min_month)),
            F.least(F.date_sub(end, 1), F.lit(max_month)),
        ),
    )


def fiscal_year(day: ColumnOrName) -> Column:
    """Return the fiscal year, named after the calendar year in which it ends."""
    return F.year(F.add_months(day, 11))


def fiscal_month(day: ColumnOrName) -> Column:
    """Return the fiscal month, from 1 (February) to 12 (January)."""
    return F.month(F.add_months(day, -1))


def fiscal_quarter(day: ColumnOrName) -> Column:
    """Return the fiscal quarter, from 1 (February to April) to 4 (November to January)."""
    return F.quarter(F.add_months(day, -1))


def fiscal_quarter_start(day: ColumnOrName) -> Column:
    """Return the first day of a date's fiscal quarter."""
    return F.add_months(F.trunc(F.add_months(day, -1), "quarter"), 1)


def fiscal_quarter_end(day: ColumnOrName) -> Column:
    """Return the last day of a date's fiscal quarter."""
    return F.date_sub(F.add_months(fiscal_quarter_start(day), 3), 1)


def quarter_day(day: ColumnOrName) -> Column:
    """Return the day of the fiscal quarter, normalised so that every quarter ends on day 90."""
    return NORMALISED_QUARTER_DAYS - F.datediff(fiscal_quarter_end(day), day)


def is_holiday(day: ColumnOrName) -> Column:
    """Return whether a date is a company holiday."""
    return (F.month(day) * 100 + F.dayofmonth(day)).isin(
        [m * 100 + d for m, d in HOLIDAYS]
    )


def is_business_day(day: ColumnOrName) -> Column:
    """Return whether a date is a weekday and not a company holiday."""
    return ~F.dayofweek(day).isin(SATURDAY, SUNDAY) & ~is_holiday(day)
