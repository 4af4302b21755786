"""Installation settings and node service topology extracted from usage pings."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_of
from martwright.functions.numbers import zero_if_null
from martwright.functions.payloads import (
    prevent_filter_pushdown,
    extract_integer,
    parse_payload,
)
from martwright.operators.dedupe import latest_per_key
from martwright.operators.joins import lookup
from martwright.operators.ordered import with_global_row_number
from martwright.operators.periods import build_value_periods
from martwright.session import materialize, materialize_with_metrics
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse
from martwright.staging.application import deduplicate_rows
from martwright.staging.pings import INSTALLATION_KEY, PING_ORDER

# Variant types for JSON strings, booleans and integers. Integers over 64 bits parse as decimals.
SETTING_TYPE_PATTERN = r"\A(STRING|BOOLEAN|BIGINT|DECIMAL\((19|[23][0-9]),0\))\z"


def _settings() -> Column:
    """Extract a ping's string, integer and boolean settings as a map, or null if settings are absent."""
    settings = parse_payload("payload", "struct<settings: map<string, variant>>")[
        "settings"
    ]
    return F.map_filter(
        settings,
        lambda _, value: F.schema_of_variant(value).rlike(SETTING_TYPE_PATTERN),
    )


def get_latest_settings(pings: DataFrame) -> DataFrame:
    """Return each installation's latest settings as a JSON object."""
    settings_json = F.coalesce(F.to_json(_settings()), F.lit("{}"))
    latest_pings = latest_per_key(
        pings.dropna(subset=INSTALLATION_KEY), INSTALLATION_KEY, PING_ORDER
    )
    return latest_pings.select(*INSTALLATION_KEY, settings_json.alias("settings"))


def build_setting_periods(pings: DataFrame) -> DataFrame:
    """Build validity periods during which an installation's setting value was unchanged."""
    dated_pings = pings.dropna(subset=INSTALLATION_KEY).withColumn(
        "day", date_of("created_at")
    )
    entries = F.explode(_settings().cast("map<string, string>"))
    daily_settings = latest_per_key(
        dated_pings, [*INSTALLATION_KEY, "day"], PING_ORDER
    ).select(*INSTALLATION_KEY, "day", entries.alias("setting_name", "setting_value"))
    setting_key = [*INSTALLATION_KEY, "setting_name"]
    return build_value_periods(
        daily_settings, setting_key, "day", ["setting_value"]
    ).select(
        *setting_key, "valid_from", "valid_to", "setting_value", "observation_count"
    )


def column_names(setting_names: Iterable[str]) -> dict[str, str]:
    """Map each setting to a sanitized column name, unique under Spark's case-insensitive matching."""
    used_names = set(INSTALLATION_KEY)
    column_mapping = {}
    for setting in setting_names:
        name = re.sub(r"\W", "_", setting) or "_"
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_mapping[setting] = name
    return column_mapping


def _parse_settings(settings: DataFrame) -> DataFrame:
    return settings.withColumn(
        "settings", F.parse_json("settings").cast("map<string, string>")
    )


def profile_settings(settings: DataFrame) -> DataFrame:
    """Count installations per setting and value, including null for unset settings.

    ``column_position`` ranks the settings by descending frequency.
    """
    value_counts = materialize(
        _parse_settings(settings)
        .select(F.explode("settings").alias("setting_name", "setting_value"))
        .groupBy("setting_name", "setting_value")
        .agg(F.count("*").alias("installation_count"))
    )
    setting_counts = value_counts.groupBy("setting_name").agg(
        F.sum("installation_count").alias("uses")
    )
    ranked = with_global_row_number(
        setting_counts, "column_position", [F.desc("uses"), "setting_name"]
    )
    missing_count = settings.agg(F.count("*")).scalar() - F.col("uses")
    null_counts = ranked.withColumn("installation_count", missing_count).filter(
        "installation_count > 0"
    )
    return (
        lookup(value_counts, ranked, "setting_name")
        .unionByName(null_counts, allowMissingColumns=True)
        .select(*value_counts.columns, F.col("column_position").cast("int"))
    )


def write_wide_settings(
    settings: DataFrame,
    profile: DataFrame,
    warehouse: Warehouse,
    columns_per_table: int,
) -> None:
    """Write one column per setting. Overflow columns go to ``settings_wide_2`` and so on."""
    position = F.col("column_position")
    setting_names, (setting_count,) = materialize_with_metrics(
        profile.select(position, "setting_name").distinct(), F.count("*")
    )
    for table_number, offset in enumerate(
        range(0, setting_count or 1, columns_per_table), start=1
    ):
        chunk = setting_names.filter(
            position.between(offset + 1, offset + columns_per_table)
        ).collect()
        column_mapping = column_names(name for _, name in sorted(chunk))
        columns = [
            F.col("settings")[setting].alias(name)
            for setting, name in column_mapping.items()
        ]
        table = warehouse.table(
            f"settings_wide_{table_number}" if offset else "settings_wide"
        )
        table.replace(_parse_settings(settings).select(*INSTALLATION_KEY, *columns))


def explode_topology_services(pings: DataFrame) -> DataFrame:
    """Return one row per ping, node and service, keeping nodes without services and pings without nodes."""
    nodes = F.try_variant_get("document", "$.topology.nodes", "array<variant>")
    services = F.try_variant_get("node", "$.services", "array<string>")
    # Select the node lists before deduplicating to avoid shuffling full payloads.
    topologies = (
        pings.withColumn("document", prevent_filter_pushdown(parse_payload("payload")))
        .filter(F.col("document").isNotNull())
        .select("id", nodes.alias("nodes"))
    )
    return (
        deduplicate_rows(topologies)
        .withColumns(
            {"ping_id": F.col("id"), "node_count": zero_if_null(F.array_size("nodes"))}
        )
        .select(
            "ping_id",
            "node_count",
            F.posexplode_outer("nodes").alias("node_index", "node"),
        )
        .withColumn("cpus", extract_integer("node", "$.cpus").try_cast("int"))
        .select(
            "*", F.posexplode_outer(services).alias("service_index", "service_name")
        )
        .select(
            "ping_id",
            "node_index",
            "service_index",
            "node_count",
            "cpus",
            "service_name",
        )
    )


def ping_settings_wide(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    columns_per_table: int = 1000,
) -> DataFrame:
    """Write installation settings as JSON and as a wide table, and return their value profile."""
    tables = Warehouse(spark, warehouse)
    settings = get_latest_settings(RawTables(spark, data_dir)["usage_pings"])
    stored_settings = tables.table("settings").replace(settings).read()
    profile = materialize(profile_settings(stored_settings))
    write_wide_settings(stored_settings, profile, tables, columns_per_table)
    return profile


def ping_settings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each installation's settings."""
    return build_setting_periods(RawTables(spark, data_dir)["usage_pings"])


def ping_topology_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the services that run on each node of each ping's installation."""
    return explode_topology_services(RawTables(spark, data_dir)["usage_pings"])
