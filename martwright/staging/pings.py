"""Usage ping validation, monthly deduplication and version parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import month_of
from martwright.operators.dedupe import latest_per_key
from martwright.session import repartition_by_range
from martwright.staging.application import deduplicate_rows
from martwright.staging.billing import LICENSE_COLUMNS

INSTALLATION_KEY = ("uuid", "host_id")
PING_ORDER = ("created_at", "id")
# The value an installation reports for a counter whose query timed out.
TIMEOUT_SENTINEL = -1
# The payload section with each stage's usage over the last 28 days.
MONTHLY_STAGE_USAGE = "usage_by_stage_monthly"
VERSION_PATTERN = r"\A([0-9]+)\.([0-9]+)"


def _is_valid() -> Column:
    return F.col("uuid").isNotNull() & ~F.col("app_version").contains("VERSION")


def get_valid_pings(pings: DataFrame) -> DataFrame:
    """Return deduplicated pings from installations with a UUID and a released version."""
    return deduplicate_rows(pings.filter(_is_valid()))


def get_valid_pings_ordered(pings: DataFrame) -> DataFrame:
    """Range-partition valid pings by time and deduplicate them in a single shuffle."""
    return repartition_by_range(pings.filter(_is_valid()), *PING_ORDER).dropDuplicates(
        list(PING_ORDER)
    )


def get_latest_monthly_pings(pings: DataFrame) -> DataFrame:
    """Return the last ping per installation and ``ping_month``; only these need payload parsing."""
    identified_df = pings.filter(
        F.col("uuid").isNotNull() & F.col("host_id").isNotNull()
    )
    pings_with_month = identified_df.withColumn("ping_month", month_of("created_at"))
    return latest_per_key(
        pings_with_month, [*INSTALLATION_KEY, "ping_month"], PING_ORDER
    )


def get_licensed_pings(pings: DataFrame) -> DataFrame:
    """Return the pings that have a license hash, with their payload and ``month``."""
    return pings.dropna(how="all", subset=LICENSE_COLUMNS).select(
        *PING_ORDER, *LICENSE_COLUMNS, month_of("created_at").alias("month"), "payload"
    )


def version_columns() -> dict[str, Column]:
    """Return expressions for a ping's main edition, version numbers and pre-release flag."""
    return {
        "main_edition": F.when(F.col("edition") == "CE", "CE").otherwise("EE"),
        "major_version": F.regexp_extract("app_version", VERSION_PATTERN, 1).try_cast(
            "int"
        ),
        "minor_version": F.regexp_extract("app_version", VERSION_PATTERN, 2).try_cast(
            "int"
        ),
        "is_prerelease": F.lower("app_version").endswith("-pre"),
    }
