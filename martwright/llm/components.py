"""Connected components using per-partition union-find, iterated until convergence."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import Batches, map_batches
from martwright.operators.joins import lookup
from martwright.session import materialize, materialize_with_checks

EDGE_SCHEMA = "doc_id bigint, component_id bigint"
EDGES_PER_CHUNK = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with the minimum id in its connected component.

    Input and output both have ``doc_id`` and ``component_id``. Each iteration contracts every
    partition's edges into star graphs, then reattaches each star to its root's parent. Edges are
    partitioned by leaf vertex, so a large component is spread across all tasks. Each iteration is
    materialized in the shared directory.
    """
    while True:
        stars = materialize(
            map_batches(edges.repartition("doc_id"), _contract_edges, EDGE_SCHEMA)
        )
        labels = stars.groupBy("doc_id").agg(
            F.min("component_id").alias("least"),
            F.max("component_id").alias("greatest"),
        )
        labels, (has_conflicts,) = materialize_with_checks(
            labels, F.col("least") != F.col("greatest")
        )
        if not has_conflicts:
            return labels.select("doc_id", F.col("least").alias("component_id"))
        parents = labels.select(F.col("doc_id").alias("component_id"), "least")
        relabeled = lookup(stars, parents, "component_id", "inner")
        edges = relabeled.select("doc_id", F.col("least").alias("component_id"))


def union_find(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Union the given pairs and return, for each of ``size`` elements, the minimum of its set."""
    parents = np.arange(size)
    while (unmerged := parents[src] != parents[dst]).any():
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
    return parents


def _contract_edges(batches: Batches) -> Batches:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= EDGES_PER_CHUNK:
            yield _find_local_components(pa.concat_batches(buffer))
            buffer, n_edges = [], 0
    if n_edges:
        yield _find_local_components(pa.concat_batches(buffer))


def _find_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [edges["doc_id"].to_numpy(), edges["component_id"].to_numpy()]
    )
    ids, indices = np.unique(endpoints, return_inverse=True)
    roots = union_find(*np.split(indices, 2), len(ids))
    return pa.record_batch({"doc_id": ids, "component_id": ids[roots]})
