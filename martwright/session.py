"""Spark sessions, the cluster's shared scratch directory, and fault-tolerant checkpoints."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_JOBS = 8
# Exceptions raised when query analysis or task execution fails.
QUERY_ERRORS = (PySparkException, Py4JJavaError)

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``conf``."""
    builder = SparkSession.builder.appName("martwright").config(
        map=DEFAULT_SPARK_CONF | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: this application's part of ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and compute small aggregates in the same pass; None may mean no rows."""
    observation = Observation()
    metric_exprs = [
        aggregate.alias(f"measure_{i}") for i, aggregate in enumerate(aggregates)
    ]
    materialized_df = materialize(rows.observe(observation, *metric_exprs))
    metrics = observation.get
    return materialized_df, [
        metrics.get(f"measure_{i}") for i in range(len(aggregates))
    ]


def materialize_with_checks(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[bool]]:
    """Materialize ``rows`` and check, in the same pass, whether any row matches each condition."""
    materialized_df, counts = materialize_with_metrics(
        rows, *map(F.count_if, conditions)
    )
    return materialized_df, list(map(bool, counts))


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def repartition_by_keys(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition rows across all shuffle partitions before a step with high fan-out.

    Adaptive query execution sizes partitions by their input, so it would otherwise coalesce rows
    that are about to expand 100x into a few tasks.
    """
    return rows.repartition(_get_shuffle_partitions(rows), *keys)


def repartition_by_range(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Like ``repartition_by_keys``, but by key range, so each task writes few table partitions."""
    return rows.repartitionByRange(_get_shuffle_partitions(rows), *keys)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently and return results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def summarize_error(error: Exception) -> str:
    """Return a one-line error summary for logs and result tables."""
    if not isinstance(error, Py4JJavaError):
        return f"{type(error).__name__}: {str(error).strip()}".partition("\n")[0]
    cause = error.java_exception
    while (next_cause := cause.getCause()) is not None:
        cause = next_cause
    return cause.toString().partition("\n")[0]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from config or run results, so the optimizer knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
