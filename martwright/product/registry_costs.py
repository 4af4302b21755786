"""Container image download costs by client cloud region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_of
from martwright.functions.rules import decode
from martwright.functions.text import ipv4_to_long
from martwright.ingest.registry_logs import (
    REQUEST_KEY,
    parse_access_entries,
    parse_download_entries,
)
from martwright.operators.dedupe import deduplicate_by_key
from martwright.operators.joins import lookup, range_lookup
from martwright.sources.raw import RawTables
from martwright.staging.application import newest_copy

COST_PER_GIB = 0.066


def compute_download_costs(
    logs: DataFrame, ip_ranges: DataFrame, namespaces: DataFrame
) -> DataFrame:
    """Aggregate downloads, bytes and cost by day, image and cloud region, masking non-public paths.

    Each access entry counts once per download entry of the same request. Access entries are
    pre-aggregated by request and region, so frequent request ids don't cause a join explosion.
    """
    access_entries = parse_access_entries(logs).withColumn(
        "address", ipv4_to_long("remote_ip")
    )
    cloud_ranges = ip_ranges.select("first_ip", "last_ip", "cloud_scope").dropna()
    access_counts = (
        range_lookup(access_entries, cloud_ranges, "address", "first_ip", "last_ip")
        .fillna({"cloud_scope": "Non-Cloud"})
        .groupBy(*REQUEST_KEY, "cloud_scope")
        .count()
    )
    traffic = (
        lookup(parse_download_entries(logs), access_counts, REQUEST_KEY, "inner")
        .withColumn("downloaded_date", date_of("downloaded_at"))
        .groupBy("downloaded_date", "root_repo", "vars_name", "cloud_scope")
        .agg(
            F.sum("count").alias("download_count"),
            F.sum(F.col("size_bytes") * F.col("count")).alias("total_bytes"),
        )
    )
    repo_namespaces = deduplicate_by_key(namespaces, ["namespace_path"], ["id"]).select(
        F.col("namespace_path").alias("root_repo"), "id", "visibility_level"
    )
    path_by_visibility = {
        "public": F.col("vars_name"),
        "internal": "internal - masked",
        "private": "private - masked",
    }
    return lookup(traffic, repo_namespaces, "root_repo").select(
        "downloaded_date",
        F.col("id").alias("namespace_id"),
        decode("visibility_level", path_by_visibility).alias("container_path"),
        "cloud_scope",
        "download_count",
        "total_bytes",
        (F.col("total_bytes") / 2**30 * COST_PER_GIB).alias("est_cost"),
    )


def container_download_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the registry's download costs by day, image and cloud region."""
    raw = RawTables(spark, data_dir)
    namespaces = newest_copy(raw["namespace_copies"])
    return compute_download_costs(raw["registry_logs"], raw["ip_ranges"], namespaces)
