"""Effective access: a grant on a namespace is inherited by all of its descendants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.numbers import strict_greatest
from martwright.operators.hierarchy import compute_reflexive_transitive_closure
from martwright.operators.joins import skewed_fan_out_join, lookup
from martwright.session import materialize


def resolve_effective_access(namespaces: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each user's highest access level, earliest access and membership type per namespace.

    ``grants`` has ``namespace_id``, ``user_id``, ``access_level`` and ``granted_at``. A grant takes
    effect once both it and the namespace exist. It is counted once per namespace, even if the
    hierarchy contains a cycle.
    """
    hierarchy = materialize(namespaces.select("id", "parent_id", "created_at"))
    ids = hierarchy.select("id")
    edges = lookup(
        hierarchy.select("id", "parent_id"),
        ids.toDF("parent_id"),
        "parent_id",
        "left_semi",
    )
    closure = (
        compute_reflexive_transitive_closure(ids, edges)
        .join(hierarchy, F.col("source") == F.col("id"))
        .select("target", "id", "created_at")
        .toDF("granted_in", "namespace_id", "created_at")
    )
    is_direct = F.bool_or(F.col("granted_in") == F.col("namespace_id"))
    return (
        skewed_fan_out_join(
            closure,
            grants.withColumnRenamed("namespace_id", "granted_in"),
            "granted_in",
        )
        .groupBy("namespace_id", "user_id")
        .agg(
            F.max("access_level").alias("access_level"),
            F.min(strict_greatest("granted_at", "created_at")).alias("access_at"),
            F.count("*").alias("grant_count"),
            F.when(is_direct, "Direct").otherwise("Inherited").alias("membership_type"),
        )
    )
