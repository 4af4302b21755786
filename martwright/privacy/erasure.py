"""Process GDPR erasure requests. Requests are email hashes, so the request list holds no addresses.

Matching rows are deleted from current tables. History tables keep them to preserve historical
counts, but with all text redacted. Unlike every other write, an erasure rewrites data files in
place, because the old version must not remain readable.
"""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import lower_trim
from martwright.operators.joins import lookup
from martwright.session import materialize, run_concurrently, create_local_df
from martwright.sources.tables import Table, Warehouse

REDACTED = "GDPR Redacted"
REPORT_SCHEMA = (
    "table_name string, action string, affected_rows bigint, rewritten_files bigint"
)


def hash_email(column: str) -> Column:
    """Return the SHA-256 hash of a normalized email column, as used in erasure requests."""
    return F.sha2(lower_trim(column), 256)


def _get_string_columns(rows: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and not name.startswith("_")
    ]


def get_email_columns(rows: DataFrame) -> list[str]:
    """Return the string columns with 'email' in their name, in schema order."""
    return [name for name in _get_string_columns(rows) if "email" in name.lower()]


def with_erasure_match(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``_match``: the hash of the row's first email that matches a request, or null."""
    rows = rows.withColumn("_match", F.lit(None).cast("string"))
    request_hashes = requests.toDF("_digest").withColumn("_found", F.col("_digest"))
    for name in get_email_columns(rows):
        joined = lookup(
            rows.withColumn("_digest", hash_email(name)), request_hashes, "_digest"
        )
        rows = joined.withColumn("_match", F.coalesce("_match", "_found")).drop(
            "_digest", "_found"
        )
    return rows


def apply_erasure(rows: DataFrame, requests: DataFrame, is_history: bool) -> DataFrame:
    """Drop the rows that match a request, or redact them if ``is_history`` is set."""
    matched = with_erasure_match(rows, requests)
    email_hash = F.col("_match")
    if not is_history:
        return matched.filter(email_hash.isNull()).drop("_match")
    redactions = dict.fromkeys(
        _get_string_columns(rows), F.when(email_hash.isNotNull(), REDACTED)
    )
    redactions |= dict.fromkeys(get_email_columns(rows), email_hash)
    replacements = {
        name: F.coalesce(redaction, name) for name, redaction in redactions.items()
    }
    return matched.withColumns(replacements).drop("_match")


def _rewrite_files(
    table: Table, write_dir: str, requests: DataFrame, is_history: bool
) -> int:
    """Atomically replace each file in ``write_dir`` that has a match, and return the file count."""
    files = table.files
    if not files.names(write_dir):
        return 0
    reader = table.spark.read.option("recursiveFileLookup", "true")
    stored = reader.parquet(write_dir)
    file_path = F.col("_metadata.file_path")
    matches = with_erasure_match(
        stored.withColumn("_file", file_path), requests
    ).dropna(subset="_match")
    matched_files = matches.select(F.md5("_file"), "_file").distinct().collect()
    affected_paths = {path_hash: unquote(url) for path_hash, url in matched_files}
    if not affected_paths:
        return 0
    df = reader.schema(stored.schema).parquet(*affected_paths.values())
    cleaned = apply_erasure(
        df.withColumn("_file", F.md5(file_path)), requests, is_history
    )
    with files.staging_folder(table.path) as staging_dir:
        writer = cleaned.repartition("_file").write.option("maxRecordsPerFile", 0)
        writer.partitionBy("_file").parquet(f"{staging_dir}/rows")

        def replace_file(path_hash: str) -> None:
            partition_dir = f"{staging_dir}/rows/_file={path_hash}"
            if not files.names(partition_dir):
                stored.limit(0).write.parquet(partition_dir)
            (part_file,) = files.names(partition_dir)
            files.put_in_place(
                f"{partition_dir}/{part_file}", affected_paths[path_hash]
            )

        run_concurrently(table.spark, replace_file, affected_paths)
    return len(affected_paths)


def erase_from_tables(
    warehouse: Warehouse,
    current_tables: Collection[str],
    history_tables: Collection[str],
    requests: DataFrame,
    dry_run: bool = False,
) -> DataFrame:
    """Apply ``requests``, a single column of email hashes, and return a report row per table.

    Files of superseded versions are rewritten too. Rerun an interrupted erasure to complete it.
    A ``dry_run`` only counts the rows that would be affected.
    """
    hashes = materialize(requests.dropna().distinct())

    def erase_from_table(name: str) -> tuple:
        table = warehouse.table(name)
        is_history = name in history_tables
        affected_rows = (
            with_erasure_match(table.read(), hashes).dropna(subset="_match").count()
        )
        write_dirs = [] if dry_run else table.all_writes()
        rewrite_counts = run_concurrently(
            warehouse.spark,
            lambda path: _rewrite_files(table, path, hashes, is_history),
            write_dirs,
        )
        return (
            name,
            "redact" if is_history else "delete",
            affected_rows,
            sum(rewrite_counts),
        )

    report = run_concurrently(
        warehouse.spark, erase_from_table, [*current_tables, *history_tables]
    )
    return create_local_df(warehouse.spark, report, REPORT_SCHEMA)
