"""Shared DataFrame utilities: column helpers and wrappers for running Arrow tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import lru_cache, partial
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.session import SHUFFLE_PARTITIONS, new_scratch_path

Batches = Iterator[pa.RecordBatch]
VECTOR_CHUNK_SIZE = 4096


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_checksum() -> Column:
    """Return the CRC32 of ``text``, used as a sort tiebreaker for documents with the same id."""
    return F.crc32(text_or_empty().cast("binary"))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@lru_cache(maxsize=1)
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that don't have it installed."""
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{new_scratch_path(spark, package.name)}.zip"
    )
    with closing(
        path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    ) as stream:
        stream.write(buffer.getvalue())
    spark.sparkContext.addPyFile(path.toString())


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Run ``task`` with ``mapInArrow`` after shipping this library to the executors."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(partial(_run_and_release_memory, task), schema)


def _run_and_release_memory(
    task: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Run ``task``, then release unused pool memory, since workers are reused across tasks."""
    yield from task(batches)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sum_vectors(
    rows: DataFrame, task: Callable[[Batches], np.ndarray], size: int, fan_in: int = 256
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``task`` computes for each materialized partition.

    Vectors are split into chunks and tree-aggregated on the executors, with at most ``fan_in``
    inputs per sum. Only the total is collected to the driver.
    """

    def compute_chunks(batches: Batches) -> Batches:
        vector = task(batches).astype(np.float64)
        chunks = [
            chunk.tobytes()
            for chunk in np.split(
                vector, range(VECTOR_CHUNK_SIZE, size, VECTOR_CHUNK_SIZE)
            )
        ]
        partition_ids = [TaskContext.get().partitionId()] * len(chunks)
        yield pa.record_batch(
            {"slab": range(len(chunks)), "part": partition_ids, "cells": chunks}
        )

    def sum_chunks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Batches:
        chunk_id, group_id = (value.as_py() for value in key)
        chunk_sum = sum(
            np.frombuffer(chunk.as_py())
            for batch in batches
            for chunk in batch["cells"]
        )
        yield pa.record_batch(
            {"slab": [chunk_id], "part": [group_id], "cells": [chunk_sum.tobytes()]}
        )

    schema = "slab bigint, part bigint, cells binary"
    partial_sums = map_batches(rows, compute_chunks, schema)
    n_partials = rows.rdd.getNumPartitions()
    while n_partials > 1:
        groups = partial_sums.withColumn(
            "part", F.floor(F.col("part") / fan_in)
        ).groupBy("slab", "part")
        partial_sums = groups.applyInArrow(sum_chunks, schema)
        n_partials = ceil(n_partials / fan_in)
    total = np.zeros(size)
    for chunk_id, _, chunk_sum in partial_sums.collect():
        total[
            chunk_id * VECTOR_CHUNK_SIZE : (chunk_id + 1) * VECTOR_CHUNK_SIZE
        ] += np.frombuffer(chunk_sum)
    return total
