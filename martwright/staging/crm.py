"""Current and historical states of sales deals, derived from replicated CRM record versions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_of
from martwright.functions.rules import any_of
from martwright.operators.dedupe import latest_per_key
from martwright.operators.periods import with_last_day

WON_STAGE = "Closed Won"
# A stage whose name contains one of these keywords is considered closed.
CLOSED_STAGE_KEYWORDS = ("Closed", "Unqualified", "Duplicate")


def is_won() -> Column:
    """Return whether a deal is in the won stage."""
    return F.col("stage_name") == WON_STAGE


def is_lost() -> Column:
    """Return whether a deal is in the lost stage, under its current or legacy stage name."""
    return F.col("stage_name").contains("Lost")


def is_open() -> Column:
    """Return whether a deal is in an open stage."""
    return ~any_of(
        F.col("stage_name").contains(keyword) for keyword in CLOSED_STAGE_KEYWORDS
    )


def get_latest_deals(versions: DataFrame) -> DataFrame:
    """Return the latest version of each deal, including soft-deleted deals."""
    return latest_per_key(versions, ["opportunity_id"], ["system_modstamp"])


def get_non_deleted_deals(versions: DataFrame) -> DataFrame:
    """Return the latest version of each deal, unless that version is soft-deleted."""
    return get_latest_deals(versions).filter(~F.col("is_deleted"))


def build_deal_states(versions: DataFrame, as_of: date) -> DataFrame:
    """Return the latest version per deal and change date, valid from ``first_day`` to ``last_day``.

    States that start on or after ``as_of`` are not valid on any day. A deal has at most one state
    per day, which bounds the size of any window over its states.
    """
    changes_df = versions.withColumn("first_day", date_of("system_modstamp"))
    daily_df = latest_per_key(
        changes_df, ["opportunity_id", "first_day"], ["system_modstamp"]
    )
    return with_last_day(daily_df, ["opportunity_id"], "first_day", as_of)
