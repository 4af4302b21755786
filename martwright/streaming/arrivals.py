"""A streaming file source and an exactly-once table sink for micro-batches."""

from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.sources.raw import SCHEMAS
from martwright.sources.tables import Progress, Table

_QUERY_START_LOCK = Lock()


def read_file_stream(
    spark: SparkSession, source_dir: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using a raw table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def start_table_sink(
    stream: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, Progress], object],
    trigger_interval: str | None = None,
    conf_overrides: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and the progress to commit.

    Spark replays the last batch after a crash. The batch id is committed together with its rows,
    so batches that are already committed are skipped. The query runs every ``trigger_interval``, or
    by default stops once it has caught up. Both modes resume from a checkpoint under the table path.

    ``conf_overrides``, such as the state store provider and partition count, apply to this query only.
    """

    def write_idempotently(batch: DataFrame, batch_id: int) -> None:
        if batch_id > table.progress().get("batch_id", -1):
            write_batch(batch, {"batch_id": batch_id})
        else:
            # A stateful query only saves its state when the batch is computed.
            batch.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(write_idempotently)
        .outputMode("update")
        .option("checkpointLocation", f"{table.path}/stream")
        .trigger(**trigger)
    )
    # A query copies the session config when it starts, so the overrides can then be reverted.
    with _QUERY_START_LOCK:
        conf = stream.sparkSession.conf
        original_conf = {name: conf.get(name, None) for name in conf_overrides or {}}
        try:
            for name in original_conf:
                conf.set(name, conf_overrides[name])
            return writer.start()
        finally:
            for name, value in original_conf.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)
