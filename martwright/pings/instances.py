"""Ping instance dimension and source IP geolocation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright import DEFAULT_PREVIOUS_RUN
from martwright.functions.dates import month_of, timestamp_literal, week_of
from martwright.functions.keys import surrogate_key
from martwright.functions.rules import decode, is_true
from martwright.functions.text import ipv4_to_long
from martwright.operators.dedupe import latest_per_key
from martwright.operators.dimensions import add_new_members
from martwright.operators.incremental import get_runs_to_replay
from martwright.operators.joins import range_lookup
from martwright.sources.raw import RawTables
from martwright.sources.tables import Table, Warehouse
from martwright.staging.pings import (
    INSTALLATION_KEY,
    PING_ORDER,
    get_valid_pings,
    version_columns,
)

FREE_TIER = "Core"
# Maps each edition that a ping can report to its product tier.
EDITION_TIERS = {
    "CE": FREE_TIER,
    "EE Free": FREE_TIER,
    "EE": "Starter",
    "EES": "Starter",
    "EEP": "Premium",
    "EEU": "Ultimate",
}
LAST_PING_FLAGS = {"is_last_ping_of_month": "month", "is_last_ping_of_week": "week"}


def _compute_last_ping_flags(pings: DataFrame) -> DataFrame:
    """Compute last-ping flags, considering only the latest ping per installation, month and week."""
    dated_pings = pings.withColumns(
        {"month": month_of("created_at"), "week": week_of("created_at")}
    )
    candidates = latest_per_key(
        dated_pings, [*INSTALLATION_KEY, "month", "week"], PING_ORDER
    )
    installation_window = Window.partitionBy(*INSTALLATION_KEY).orderBy("created_at")
    return candidates.select(
        "id",
        *[
            (~F.lead(period).over(installation_window).eqNullSafe(F.col(period))).alias(
                flag
            )
            for flag, period in LAST_PING_FLAGS.items()
        ],
    )


def product_tier() -> Column:
    """Map a ping's edition to its product tier, or to the free tier if the licence has expired."""
    has_expired = F.col("license_expires_on").cast("timestamp_ntz") < F.col(
        "created_at"
    )
    return F.when(has_expired, FREE_TIER).otherwise(decode("edition", EDITION_TIERS))


def describe_pings(pings: DataFrame) -> DataFrame:
    """Return the installation, tier and version attributes of each valid ping."""
    valid_pings = get_valid_pings(pings)
    version_fields = version_columns()
    return valid_pings.join(_compute_last_ping_flags(valid_pings), "id", "left").select(
        F.col("id").alias("ping_id"),
        surrogate_key("host_id", "uuid").alias("installation_id"),
        version_fields.pop("main_edition").alias("main_edition"),
        product_tier().alias("product_tier"),
        *[column.alias(name) for name, column in version_fields.items()],
        *[is_true(flag).alias(flag) for flag in LAST_PING_FLAGS],
    )


def geolocate_new_ip_addresses(
    pings: DataFrame, ip_ranges: DataFrame, table: Table, salt: str
) -> None:
    """Append the CIDR block and country of each new IP, storing the address only as a salted hash."""
    distinct_ips = pings.select("source_ip").distinct()
    addresses = distinct_ips.select(
        F.sha2(F.concat("source_ip", F.lit(salt)), 256).alias("ip_hash"),
        ipv4_to_long("source_ip").alias("address"),
    )
    cidr_blocks = ip_ranges.select("first_ip", "last_ip", "cidr_block", "country_code")
    joined = range_lookup(addresses, cidr_blocks, "address", "first_ip", "last_ip")
    matched = joined.filter(F.col("first_ip").isNotNull())
    add_new_members(
        table, matched.select("ip_hash", "cidr_block", "country_code"), "ip_hash"
    )


def ping_instance_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension of valid pings, flagging each installation's last ping per week and month."""
    return describe_pings(RawTables(spark, data_dir)["usage_pings"])


def ip_country_map(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    salt: str = "ip-salt",
    earlier_runs: Sequence[date] = (DEFAULT_PREVIOUS_RUN,),
) -> DataFrame:
    """Update the mapping of IP hashes to countries, replaying ``earlier_runs`` if the table is new."""
    raw = RawTables(spark, data_dir)
    pings = raw["usage_pings"]
    table = Warehouse(spark, warehouse).table("ip_countries")
    replay_dates = get_runs_to_replay(table, earlier_runs)
    batches = [
        pings.filter(F.col("created_at") < timestamp_literal(run_date))
        for run_date in replay_dates
    ]
    for batch in [*batches, pings]:
        geolocate_new_ip_addresses(batch, raw["ip_ranges"], table, salt)
    return table.read()
