"""Joins that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_of, month_sequence
from martwright.session import repartition_by_keys


def lookup(
    facts: DataFrame,
    details: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split the skewed keys of ``facts``.

    Spark only splits a skewed join whose sides both come straight from a shuffle and whose
    partitioning nothing downstream relies on. Joining to an aggregate on its own key, or grouping
    by the key afterwards, silently rules that out. Adding the key's hash to the join key gives
    the join its own shuffles. A small ``details`` is still broadcast, based on its runtime size.

    ``where`` is an extra join condition. The two sides may share no column names except ``keys``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    right_keys = [f"_their_{key}" for key in keys]
    key_pairs = [
        (F.col(left_key), F.col(right_key))
        for left_key, right_key in zip(keys, right_keys)
    ]
    conditions = [
        left.eqNullSafe(right) if null_safe else left == right
        for left, right in key_pairs
    ]
    cast_right_keys = [
        right.try_cast(facts.schema[key].dataType)
        for key, (_, right) in zip(keys, key_pairs)
    ]
    conditions.append(F.hash(*keys) == F.hash(*cast_right_keys))
    if where is not None:
        conditions.append(where)
    renamed = details.withColumnsRenamed(dict(zip(keys, right_keys)))
    return facts.join(renamed, conditions, how).drop(*right_keys)


def flag_key_exists(
    facts: DataFrame, key: str, known_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: whether the row's ``key`` exists in the one-column table ``known_keys``."""
    flagged_keys = known_keys.toDF(key).distinct().withColumn(flag_col, F.lit(True))
    return lookup(facts, flagged_keys, key).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def skewed_fan_out_join(
    left: DataFrame, right: DataFrame, key: str, block_rows: int = 256
) -> DataFrame:
    """Run a salted many-to-many inner join that spreads a hot key's output across tasks.

    Such a key can have a small input but a huge output, which AQE cannot detect. Each key's left
    rows are therefore salted into blocks, and its right rows are replicated to every block.
    """
    block_counts = left.groupBy(key).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    salt = F.pmod(F.xxhash64(*left.columns), F.col("_blocks"))
    salted = lookup(left, block_counts, key, "inner").select(
        *left.columns, salt.alias("_block")
    )
    replicated = lookup(right, block_counts, key, "inner").select(
        *right.columns,
        F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_block"),
    )
    joined = repartition_by_keys(salted, key, "_block").join(
        repartition_by_keys(replicated, key, "_block"), [key, "_block"]
    )
    return joined.drop("_block")


def _build_state_intervals(
    observations: DataFrame, key: str, observed_at_col: str
) -> DataFrame:
    """Build ``[_from, _to)`` intervals from each month's first observation and each state change.

    Each month is sorted separately, and only its last state enters the window across months.
    """
    value_cols = [
        name for name in observations.columns if name not in (key, observed_at_col)
    ]
    month_window = Window.partitionBy(key, "_month").orderBy("_from")
    month_end_window = Window.partitionBy(key, "_to").orderBy("_from")
    boundary_cols = {
        "_to": F.lead("_from").over(month_window),
        "_opened": F.min("_from").over(month_window),
    }
    return (
        observations.withColumns(
            {"_from": F.col(observed_at_col), "_month": month_of(observed_at_col)}
        )
        .withColumn("_before", F.lag(F.struct(*value_cols)).over(month_window))
        .filter(~F.struct(*value_cols).eqNullSafe(F.col("_before")))
        .withColumns(boundary_cols)
        .withColumn("_to", F.coalesce("_to", F.lead("_opened").over(month_end_window)))
        .dropna(how="all", subset=value_cols)
        .select(key, *value_cols, "_from", "_to")
    )


def as_of_lookup(
    facts: DataFrame,
    observations: DataFrame,
    key: str,
    as_of_col: str,
    observed_at_col: str,
) -> DataFrame:
    """Add the values of the key's latest observation at or before ``as_of_col``, or nulls if none.

    States are joined on key and month, so each fact is compared with only that month's states.
    """
    last_month = observations.agg(month_of(F.max(observed_at_col))).scalar()
    states = (
        _build_state_intervals(observations, key, observed_at_col)
        .withColumn("_month", F.coalesce(month_of("_to"), last_month))
        .withColumn("_month", F.explode(month_sequence(month_of("_from"), "_month")))
    )
    as_of = F.col(as_of_col)
    is_effective = (as_of >= F.col("_from")) & (
        F.col("_to").isNull() | (as_of < F.col("_to"))
    )
    facts_with_month = facts.withColumn(
        "_month", F.least(month_of(as_of_col), last_month)
    )
    return lookup(facts_with_month, states, [key, "_month"], where=is_effective).drop(
        "_from", "_to", "_month"
    )


def range_lookup(
    facts: DataFrame,
    ranges: DataFrame,
    point_col: str,
    start_col: str,
    end_col: str,
    cell_bits: int = 14,
) -> DataFrame:
    """Add the columns of the range that contains the integer ``point_col``, or nulls if none does.

    Both bounds are inclusive; among nested ranges, the one with the greatest start is chosen.
    Ranges are indexed by each cell of ``2 ** cell_bits`` integers that they overlap, which turns a
    nested-loop join into an equi-join that finds one short candidate list per fact.
    """
    cells = F.sequence(
        F.shiftright(start_col, cell_bits), F.shiftright(end_col, cell_bits)
    )
    range_struct = F.struct(
        start_col, *[name for name in ranges.columns if name != start_col]
    )
    range_index = (
        ranges.filter(F.col(start_col) <= F.col(end_col))
        .select(F.explode(cells).alias("_cell"), range_struct.alias("_range"))
        .groupBy("_cell")
        .agg(F.sort_array(F.collect_list("_range"), asc=False).alias("_ranges"))
    )
    matching_ranges = F.filter(
        "_ranges", lambda r: F.col(point_col).between(r[start_col], r[end_col])
    )
    return (
        lookup(
            facts.withColumn("_cell", F.shiftright(point_col, cell_bits)),
            range_index,
            "_cell",
        )
        .withColumn("_range", F.get(matching_ranges, 0))
        .select(*facts.columns, "_range.*")
    )
