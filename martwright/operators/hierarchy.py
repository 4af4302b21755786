"""Traversal of trees, redirect chains and renewal graphs of any depth.

Each iteration self-joins the paths found so far, so the number of iterations is logarithmic in
the depth. Iterations are checkpointed to the shared directory and also terminate on cyclic data.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup
from martwright.session import materialize_with_checks

JUMPS_PER_ITERATION = 3


def trace_to_root(
    nodes: DataFrame,
    node_col: str,
    parent_col: str,
    path_value: Column | None = None,
    dated: bool = False,
) -> DataFrame:
    """Follow ``parent_col`` from every node to its root, the node with a null parent.

    Returns ``node_col``, ``root`` and ``depth`` (1 for a root). With ``path_value``, ``path`` lists
    that value for each node from the root down. Nodes that lead to a cycle or a missing parent
    are excluded.

    With ``dated``, a node has one row per validity period ``[valid_from, valid_to)`` (null is
    open-ended), and the result has one row per period in which its whole chain is valid.
    """
    initial_cols = {
        "root": F.col(node_col),
        "depth": F.lit(1),
        "_next": F.col(parent_col),
    }
    if path_value is not None:
        initial_cols["path"] = F.array(path_value)
    if dated:
        initial_cols |= {
            "valid_from": F.col("valid_from"),
            "valid_to": F.col("valid_to"),
        }
    chains = nodes.select(
        node_col, *[value.alias(name) for name, value in initial_cols.items()]
    )

    is_rooted = F.col("_next").isNull()
    rooted_chains, max_depth = [], 1
    while True:
        # Any deeper node has an ancestor at exactly this depth; if none exists, only cycles remain.
        chains, can_extend = materialize_with_checks(
            chains, ~is_rooted, is_rooted & (F.col("depth") == max_depth)
        )
        all_chains = reduce(DataFrame.unionByName, rooted_chains, chains)
        if not all(can_extend):
            return all_chains.filter(is_rooted).drop("_next")
        rooted_chains.append(chains.filter(is_rooted))
        jump_table = all_chains.select(
            F.col(node_col).alias("_via"), F.struct(*initial_cols).alias("_rest")
        )
        chains = chains.filter(~is_rooted)
        for _ in range(JUMPS_PER_ITERATION):
            chains = _jump_pointers(chains, jump_table, node_col)
        max_depth *= JUMPS_PER_ITERATION + 1


def _jump_pointers(
    chains: DataFrame, jump_table: DataFrame, node_col: str
) -> DataFrame:
    """Extend each chain with its next node's chain; completed chains join to themselves."""
    next_chain = F.col("_rest")
    extended_cols = {
        "root": next_chain["root"],
        "depth": F.col("depth") + next_chain["depth"],
        "_next": next_chain["_next"],
    }
    overlaps = None
    if "path" in chains.columns:
        extended_cols["path"] = F.concat(next_chain["path"], "path")
    if "valid_from" in chains.columns:
        valid_from = extended_cols["valid_from"] = F.greatest(
            "valid_from", next_chain["valid_from"]
        )
        valid_to = extended_cols["valid_to"] = F.least(
            "valid_to", next_chain["valid_to"]
        )
        overlaps = valid_to.isNull() | (valid_from < valid_to)
    has_next = F.col("_next").isNotNull()
    updates = {
        name: F.when(has_next, value).otherwise(F.col(name))
        for name, value in extended_cols.items()
    }
    keyed_chains = chains.withColumn("_via", F.coalesce("_next", node_col))
    joined = lookup(keyed_chains, jump_table, "_via", "inner", overlaps)
    return joined.withColumns(updates).drop("_via", "_rest")


def compute_transitive_closure(edges: DataFrame) -> DataFrame:
    """Return each ``source``, every other ``target`` it reaches, and the shortest ``distance``.

    ``edges`` has a source and a target column and may contain branches, merges and cycles. A
    shortest path longer than n is a path of exactly n edges followed by another shortest path,
    so each iteration doubles n.
    """
    is_not_self_loop = F.col("source") != F.col("target")
    paths = (
        edges.toDF("source", "target")
        .filter(is_not_self_loop)
        .withColumn("distance", F.lit(1))
    )
    max_distance = 1
    while True:
        shortest_paths = paths.groupBy("source", "target").agg(
            F.min("distance").alias("distance")
        )
        is_frontier = F.col("distance") == max_distance
        closure, (can_extend,) = materialize_with_checks(shortest_paths, is_frontier)
        if not can_extend:
            return closure
        frontier = closure.filter(is_frontier).select(
            "source", F.col("target").alias("_via")
        )
        extended = lookup(
            frontier, closure.withColumnRenamed("source", "_via"), "_via", "inner"
        )
        paths = closure.unionByName(
            extended.filter(is_not_self_loop)
            .drop("_via")
            .withColumn("distance", F.col("distance") + max_distance)
        )
        max_distance *= 2


def compute_reflexive_transitive_closure(
    nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the transitive closure plus a distance-0 self-pair per row of one-column ``nodes``."""
    self_pairs = nodes.toDF("source").withColumns(
        {"target": F.col("source"), "distance": F.lit(0)}
    )
    return compute_transitive_closure(edges).unionByName(self_pairs)


def find_nearest_targets(
    searches: DataFrame, edges: DataFrame, flag_goals: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Find each search's nearest goal nodes breadth-first, as ``target`` and ``distance``.

    ``searches`` holds distinct rows without nulls, with the start node in ``source``.
    ``flag_goals`` adds ``is_goal`` for each search's current ``target``. Each iteration advances
    the active searches by one edge, so unlike ``compute_transitive_closure`` this never expands
    past a goal or from a source that was not requested.
    """
    search_keys = searches.columns
    adjacency = edges.toDF("target", "_next").distinct()
    candidates = searches.withColumn("target", F.col("source"))
    frontiers = []
    for distance in count():
        flagged = flag_goals(candidates).select(*search_keys, "target", "is_goal")
        frontier, (has_non_goals,) = materialize_with_checks(flagged, ~F.col("is_goal"))
        frontiers.append(frontier.withColumn("distance", F.lit(distance)))
        visited = reduce(DataFrame.union, frontiers)
        if not has_non_goals:
            return visited.filter("is_goal").drop("is_goal")
        active = frontier.join(frontier.filter("is_goal"), search_keys, "left_anti")
        neighbours = lookup(active, adjacency, "target", "inner").withColumn(
            "target", F.col("_next")
        )
        candidates = neighbours.select(*search_keys, "target").distinct()
        candidates = candidates.join(visited, candidates.columns, "left_anti")
