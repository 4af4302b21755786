"""Renewal lineage linking each subscription to its renewals and its original subscription."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import month_of
from martwright.functions.text import join_array, slugify
from martwright.operators.dedupe import deduplicate_by_key
from martwright.operators.hierarchy import compute_reflexive_transitive_closure
from martwright.operators.joins import lookup
from martwright.sources.raw import RawTables
from martwright.staging import billing

RENEWAL_SEPARATOR = r" \|\| "


def subscription_slug() -> Column:
    """Return the slugified subscription name, the join key for manually entered renewal lists."""
    return slugify("subscription_name").alias("subscription_slug")


def build_renewal_edges(charges: DataFrame) -> DataFrame:
    """Build edges from each current subscription (``source``) to its listed renewals (``target``)."""
    return billing.filter_current_versions(charges).select(
        F.col("subscription_name").alias("source"),
        F.explode(F.split("renewal_names", RENEWAL_SEPARATOR)).alias("target"),
    )


def build_slug_edges(charges: DataFrame) -> DataFrame:
    """Slugify ``build_renewal_edges`` output so joins ignore case, punctuation and repeated spaces."""
    return build_renewal_edges(charges).withColumns(
        {column: slugify(column) for column in ("source", "target")}
    )


def build_renewal_lineage(charges: DataFrame) -> DataFrame:
    """Return each subscription's renewals, nearest first, and its ultimate parent and cohort month.

    The ultimate parent is the most distant ancestor and sets the cohort; ties go to the oldest.
    """
    cohorts = (
        billing.filter_current_versions(charges)
        .groupBy(subscription_slug())
        .agg(month_of(F.min("effective_start_date")).alias("cohort_month"))
    )
    slugs = cohorts.select("subscription_slug")
    valid_edges = lookup(
        build_slug_edges(charges), slugs.toDF("target"), "target", "left_semi"
    )
    closure = compute_reflexive_transitive_closure(slugs, valid_edges)

    renewal = F.when(F.col("distance") > 0, F.struct("distance", "target"))
    descendants = closure.groupBy(F.col("source").alias("subscription_slug")).agg(
        join_array(F.sort_array(F.collect_list(renewal))["target"]).alias("lineage"),
        F.count(renewal).alias("renewal_count"),
    )
    ancestors = lookup(
        closure, cohorts.toDF("source", "cohort_month"), "source", "inner"
    )
    ancestor_order = [F.desc("distance"), F.asc_nulls_last("cohort_month"), "source"]
    ultimate_parents = deduplicate_by_key(ancestors, ["target"], ancestor_order).select(
        F.col("target").alias("subscription_slug"),
        F.col("source").alias("ultimate_parent"),
        F.col("distance").alias("parent_distance"),
        "cohort_month",
    )
    return descendants.join(ultimate_parents, "subscription_slug")


def subscription_renewal_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace subscriptions through their renewals to their original subscription and cohort."""
    return build_renewal_lineage(RawTables(spark, data_dir)["subscription_charges"])
