"""Streaming upserts of extracted changes into a current-state table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.incremental import id_range, materialize_batch
from martwright.sources.tables import Progress, Table
from martwright.staging.application import current_rows
from martwright.streaming.arrivals import start_table_sink


def upsert_builds(
    extracts: DataFrame, builds: Table, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each build into a table partitioned by ``id_range``.

    The table itself holds the state, so there is no cutoff for late data. Existing and incoming
    versions use the same ranking, so the result is independent of batch boundaries and arrival order.
    """

    def upsert_batch(batch: DataFrame, progress: Progress) -> None:
        latest = materialize_batch(
            current_rows(batch).withColumn("id_range", id_range("id")), "id_range"
        )
        builds.upsert(latest.rows, ["id"], current_rows, latest.partitions, progress)

    return start_table_sink(extracts, builds, upsert_batch, trigger_interval)
