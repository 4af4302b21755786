"""Archive web pages as WARC files with payload deduplication, and read them back."""

import time
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import ship_library
from martwright.llm.warc_source import RECORD_COLUMNS, WarcSource
from martwright.operators.joins import lookup
from martwright.session import materialize

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` data source and enable filter pushdown."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources via the thread's active session, which a new thread lacks.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = RECORD_COLUMNS,
    where: Column | str = "true",
) -> DataFrame:
    """Read a WARC file or directory; see ``warc_source`` for the columns ``schema`` can include.

    ``where`` is pushed down to the reader. A generator blocks pushdown of later filters: Spark 4.1
    caches one reader per loaded Python source, so one query's filters would leak into the next.
    """
    register_warc(spark)
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    records = spark.read.load(path, "warc", schema, partitionBytes=partition_bytes)
    return records.filter(where).select(F.inline(F.array(F.struct("*"))))


def archive_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Append one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    ID becomes the response record, and the rest become revisit records with no payload.

    A null ``html`` is stored as an empty payload, and payloads are never truncated. A null ID or
    URL omits that header, and null IDs sort last. Rows that duplicate a response's ID and payload
    are also written as responses. Empty input creates an empty directory. Extra columns are ignored.
    """
    register_warc(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    warc_date = F.lit(time.strftime("%Y-%m-%dT%H:%M:%SZ", captured_at.utctimetuple()))
    captures = captures.withColumn("record_id", _build_record_id(warc_date))
    originals = _find_original_captures(
        captures.filter(F.length("payload") >= min_revisit_bytes)
    )

    is_revisit = F.isnotnull("original_record") & ~F.col("page_id").eqNullSafe(
        F.col("original_id")
    )
    http_header = F.format_string(HTTP_HEADER_TEMPLATE, F.length("payload")).cast(
        "binary"
    )
    records = lookup(captures, originals, "digest").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        warc_date.alias("date"),
        F.col("url").alias("target_uri"),
        "page_id",
        F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        F.when(is_revisit, F.col("original_record")).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    records.write.save(folder, "warc", "append")


def list_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived page with the size and SHA-256 digest of its stored payload.

    For revisit records, only headers are read. Their size, digest and ``refers_to`` page ID come
    from the referenced response, and are null if that response is not in ``folder``.
    """

    def read_by_type(record_type: str, extra_columns: str) -> DataFrame:
        schema = f"page_id bigint, record_type string, {extra_columns}"
        return read_warc(spark, folder, schema, F.col("record_type") == record_type)

    payload_stats = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    responses = read_by_type("response", "record_id string, payload binary")
    responses = materialize(responses.withColumns(payload_stats).drop("payload"))
    targets = responses.select(
        "record_id", *payload_stats, F.col("page_id").alias("refers_to")
    )
    revisits = read_by_type("revisit", "refers_to string").withColumnRenamed(
        "refers_to", "record_id"
    )
    resolved_revisits = lookup(revisits, targets.distinct(), "record_id")
    all_records = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return all_records.select("page_id", *payload_stats, "record_type", "refers_to")


def _build_record_id(warc_date: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write identical records."""
    name_hash = F.md5(
        F.to_json(F.struct("page_id", "url", "digest", warc_date.alias("date")))
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _find_original_captures(captures: DataFrame) -> DataFrame:
    """Return the lowest page ID and its record ID for each duplicated digest."""
    first_capture = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id")).alias(
        "first"
    )
    return (
        captures.groupBy("digest")
        .agg(first_capture, F.count("*").alias("copies"))
        .filter("copies > 1")
        .select(
            "digest",
            F.col("first.page_id").alias("original_id"),
            F.col("first.record_id").alias("original_record"),
        )
    )
