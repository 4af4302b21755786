"""Scan table columns for undeclared PII."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import DEFAULT_AS_OF
from martwright.functions.numbers import safe_divide
from martwright.functions.text import IPV4_PATTERN, full_match
from martwright.session import materialize
from martwright.sources.raw import RawTables
from martwright.sources.tables import Warehouse

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._+-]++@[A-Za-z0-9.-]+\.[A-Za-z]+",
    "ip_address": IPV4_PATTERN,
}
SCANNED_TABLES = ("app_users", "crm_accounts", "usage_pings", "issue_notes")


def _unpivot_string_columns(table_name: str, rows: DataFrame) -> DataFrame:
    string_columns = [column for column, dtype in rows.dtypes if dtype == "string"]
    value_map = F.create_map(
        *[expr for c in string_columns for expr in (F.lit(c), F.col(f"`{c}`"))]
    )
    exploded = F.explode(value_map.cast("map<string, string>")).alias(
        "column_name", "value"
    )
    return rows.select(F.lit(table_name).alias("table_name"), exploded)


def scan_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values in each string column that match a PII pattern, without exposing them."""
    group_keys = ["table_name", "column_name"]
    match_counts = [
        F.count_if(full_match(F.trim("value"), p)).alias(n)
        for n, p in PII_PATTERNS.items()
    ]
    return (
        reduce(
            DataFrame.union,
            [_unpivot_string_columns(name, df) for name, df in tables.items()],
        )
        .groupBy(group_keys)
        .agg(F.count("value").alias("non_null_count"), *match_counts)
        .unpivot(
            [*group_keys, "non_null_count"],
            list(PII_PATTERNS),
            "finding",
            "match_count",
        )
        .filter(F.col("match_count") > 0)
        .select(*group_keys, "finding", "match_count", "non_null_count")
        .withColumn("match_share", safe_divide("match_count", "non_null_count"))
    )


def sensitive_column_scan(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_AS_OF,
    warehouse: str | None = None,
    tables: Sequence[str] = SCANNED_TABLES,
) -> DataFrame:
    """Scan tables for email and IP addresses, and append the findings to the audit table."""
    raw = RawTables(spark, data_dir)
    findings = materialize(scan_tables({name: raw.as_landed(name) for name in tables}))
    audit_table = Warehouse(spark, warehouse).table("sensitive_column_findings")
    audit_table.append(findings.withColumn("scan_date", F.lit(as_of)))
    return findings
