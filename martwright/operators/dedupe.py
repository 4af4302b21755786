"""Key-based deduplication operators."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName
from martwright.functions.dates import timestamp_literal
from martwright.operators.joins import lookup
from martwright.session import SHUFFLE_PARTITIONS, materialize

PARTITION_COLUMN = "_partition"


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted by ``order``.

    Spark plans this with a group limit on both sides of the shuffle, so a hot key shuffles at most
    one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the greatest ``order`` values per key, with nulls sorted last."""
    return deduplicate_by_key(
        rows, keys, [F.desc_nulls_last(column) for column in order]
    )


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return keys that occur more than once, with optional ``aggregates`` over their rows."""
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_count"), *aggregates)
    return key_counts.filter(F.col("_count") > 1).drop("_count")


def _find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return the ``num_partitions`` most frequent keys, with a broadcast hint.

    No remaining key can have more rows than an average partition.
    """
    hot_keys = key_counts.orderBy(F.desc("count"), *keys).limit(num_partitions)
    return F.broadcast(materialize(hot_keys.select(*keys)))


def drop_rows_with_duplicate_keys(
    rows: DataFrame,
    keys: Sequence[str],
    among: DataFrame | None = None,
    gather_by: str | None = None,
) -> DataFrame:
    """Drop every row whose key is duplicated in ``among``, which defaults to ``rows``.

    By default, rows are shuffled by ``keys``. If they are aggregated next and all come from
    ``among``, pass a grouping column as ``gather_by``: rows are then partitioned by that column,
    and duplicate keys are replicated to the matching partitions. This adds ``PARTITION_COLUMN``;
    an aggregation that also groups by it needs no extra shuffle. The largest groups are still
    spread across all partitions to avoid skew.
    """
    among = rows if among is None else among
    if gather_by is None:
        return lookup(rows, find_duplicate_keys(among, keys), keys, "left_anti")

    num_partitions = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    group_hash = F.hash(gather_by).alias("_group")
    hot_groups = _find_hot_keys(
        among.groupBy(group_hash).count(), ["_group"], num_partitions
    )

    def assign_partitions(df: DataFrame) -> DataFrame:
        flagged = lookup(
            df.select("*", group_hash),
            hot_groups.withColumn("_big", F.lit(True)),
            "_group",
        )
        partition_hash = F.when(F.col("_big"), F.hash(*keys)).otherwise(F.col("_group"))
        return flagged.select(
            *df.columns, F.pmod(partition_hash, num_partitions).alias(PARTITION_COLUMN)
        )

    row_count = F.count("*").alias("count")
    partition_ids = F.collect_set(PARTITION_COLUMN).alias("_places")
    duplicate_keys = materialize(
        find_duplicate_keys(assign_partitions(among), keys, row_count, partition_ids)
    )
    # A single hot key cannot be spread across partitions, so drop its rows before the shuffle.
    prefiltered = lookup(
        assign_partitions(rows),
        _find_hot_keys(duplicate_keys, keys, num_partitions),
        keys,
        "left_anti",
    )
    keys_to_drop = duplicate_keys.select(
        *keys, F.explode("_places").alias(PARTITION_COLUMN), F.lit(True).alias("_drop")
    )
    join_sides = [
        side.repartitionById(num_partitions, PARTITION_COLUMN)
        for side in (prefiltered, keys_to_drop)
    ]
    # Use a left join and filter: Spark would push an anti join below the repartition and
    # shuffle the rows twice.
    return (
        lookup(*join_sides, [*keys, PARTITION_COLUMN])
        .filter(F.col("_drop").isNull())
        .drop("_drop")
    )


def merge_at_cutover(
    old: DataFrame, new: DataFrame, keys: Sequence[str], loaded_at: str, cutover: date
) -> DataFrame:
    """Merge two source systems that ran in parallel during a migration into one row per key.

    ``is_preferred`` marks rows whose ``source_system`` was the system of record at load time: 'old'
    before ``cutover``, 'new' from then on. Preferred rows take precedence, with ties broken by the
    latest load time.
    """
    combined = old.withColumn("source_system", F.lit("old")).unionByName(
        new.withColumn("source_system", F.lit("new")), allowMissingColumns=True
    )
    system_of_record = F.when(
        F.col(loaded_at) >= timestamp_literal(cutover), "new"
    ).otherwise("old")
    flagged = combined.withColumn(
        "is_preferred", F.col("source_system") == system_of_record
    )
    return latest_per_key(flagged, keys, ["is_preferred", loaded_at])
