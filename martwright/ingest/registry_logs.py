"""Ingest image registry JSON logs, which record download size and client IP on separate lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.numbers import round_to_bigint
from martwright.functions.payloads import prevent_filter_pushdown, parse_payload
from martwright.operators.joins import skewed_fan_out_join
from martwright.session import materialize, create_local_df
from martwright.sources.files import HadoopFileSystem
from martwright.sources.raw import SCHEMAS
from martwright.sources.tables import Table

ENTRY_SCHEMA = """struct<
    time: string, correlation_id: string, msg: string, root_repo: string, vars_name: string,
    digest: string, size_bytes: string, remote_ip: string>"""
REQUEST_KEY = ["dt", "correlation_id"]
TZ_OFFSET_PATTERN = r"T.*[+-][0-9]{2}(:?[0-9]{2})?\z"


def list_log_dates(spark: SparkSession, log_dir: str) -> list[date]:
    """List the dates that have a ``dt=yyyy-MM-dd`` log partition."""
    names = [
        name
        for name in HadoopFileSystem(spark, log_dir).names(log_dir)
        if name.startswith("dt=")
    ]
    return [date.fromisoformat(name.removeprefix("dt=")) for name in names]


def read_log_lines(
    spark: SparkSession, log_dir: str, dates: Sequence[date]
) -> DataFrame:
    """Read ``dt`` and ``log_line`` for the given dates without listing any other partition."""
    if not dates:
        return create_local_df(spark, [], SCHEMAS["registry_logs"])
    reader = spark.read.schema(SCHEMAS["registry_logs"]).option("basePath", log_dir)
    return reader.text([f"{log_dir}/dt={day}" for day in dates])


def _parse_entries(lines: DataFrame, message: str) -> DataFrame:
    """Parse the valid log lines that have the given message and a correlation id.

    A matching line must contain the literal message or an escape, so most others skip parsing.
    """
    line = F.col("log_line")
    return (
        lines.filter(line.contains(message) | line.contains("\\"))
        .select(
            "dt",
            prevent_filter_pushdown(parse_payload(line, ENTRY_SCHEMA)).alias("entry"),
        )
        .select("dt", "entry.*")
        .filter((F.col("msg") == message) & F.col("correlation_id").isNotNull())
    )


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC. A plain ``timestamp_ntz`` cast would drop any offset."""
    local_ts = text.try_cast("timestamp").cast("timestamp_ntz")
    utc_ts = F.convert_timezone(F.current_timezone(), F.lit("UTC"), local_ts)
    return F.when(text.rlike(TZ_OFFSET_PATTERN), utc_ts).otherwise(
        text.try_cast("timestamp_ntz")
    )


def parse_download_entries(lines: DataFrame) -> DataFrame:
    """Extract the timestamp, repository, digest and size from blob download log entries."""
    return _parse_entries(lines, "blob downloaded").select(
        *REQUEST_KEY,
        _parse_utc_timestamp(F.col("time")).alias("downloaded_at"),
        "root_repo",
        "vars_name",
        "digest",
        round_to_bigint("size_bytes").alias("size_bytes"),
    )


def parse_access_entries(lines: DataFrame) -> DataFrame:
    """Extract each request's client IP address from access log entries."""
    return _parse_entries(lines, "access").select(*REQUEST_KEY, "remote_ip")


def join_request_entries(lines: DataFrame) -> DataFrame:
    """Join download entries to access entries on the request key (many-to-many).

    Duplicate entries are pre-aggregated into counts before the join, and skewed request keys are
    split into blocks that are joined by multiple tasks.
    """

    def count_duplicates(entries: DataFrame, count_col: str) -> DataFrame:
        keyed_df = entries.withColumn("request", F.struct(*REQUEST_KEY)).drop(
            *REQUEST_KEY
        )
        return keyed_df.groupBy(*keyed_df.columns).agg(F.count("*").alias(count_col))

    def replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
        return df.withColumn(count_col, F.explode(F.sequence(F.lit(1), count_col)))

    downloads = parse_download_entries(lines)
    accesses = parse_access_entries(lines)
    # Number duplicate entries so that they can be distributed across different blocks.
    numbered_df = replicate_rows(
        materialize(count_duplicates(downloads, "copy")), "copy"
    )
    joined_df = replicate_rows(
        skewed_fan_out_join(
            numbered_df, count_duplicates(accesses, "accesses"), "request"
        ),
        "accesses",
    )
    return joined_df.select("request.*", "*").select(*downloads.columns, "remote_ip")


def load_downloads(
    log_dir: str, target: Table, dates: Sequence[date] | None = None
) -> DataFrame:
    """Load joined entries for ``dates`` (default all), overwriting only those ``dt`` partitions."""
    dates = list_log_dates(target.spark, log_dir) if dates is None else dates
    lines = read_log_lines(target.spark, log_dir, dates)
    return target.replace_partitions(join_request_entries(lines), dates).read()
