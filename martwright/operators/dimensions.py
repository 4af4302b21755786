"""Helpers for building star schema dimensions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_literal
from martwright.functions.keys import member_key, surrogate_key
from martwright.operators.dedupe import deduplicate_by_key
from martwright.session import create_local_df
from martwright.sources.tables import Table


def build_single_field_dimension(
    rows: DataFrame, attribute: str, key: str
) -> DataFrame:
    """Build a dimension from a string attribute, plus a Missing member for facts with no value."""
    missing_member = create_local_df(
        rows.sparkSession, [(None,)], f"{attribute} string"
    )
    label = F.coalesce(F.max(attribute), F.lit(f"Missing {attribute}"))
    values = rows.select(attribute).unionByName(missing_member)
    return values.groupBy(member_key(attribute).alias(key)).agg(label.alias(attribute))


def build_attribute_dimension(
    rows: DataFrame, attributes: Sequence[str], key: str
) -> DataFrame:
    """Build a dimension with one member per surrogate key derived from ``attributes``.

    Nulls and empty strings produce the same key; the combination that sorts first is kept.
    """
    members = (
        rows.select(*attributes).distinct().withColumn(key, surrogate_key(*attributes))
    )
    return deduplicate_by_key(members, [key], attributes)


def add_new_members(
    dimension: Table, members: DataFrame, key: str, among: Column | str = "true"
) -> None:
    """Append members with new keys, checking only stored rows that match the ``among`` filter."""
    if dimension.exists():
        members = members.join(
            dimension.read().filter(among).select(key), key, "left_anti"
        )
    dimension.append(members)


def with_audit_columns(
    rows: DataFrame,
    model: str,
    updated_at: datetime,
    created_at: datetime | None = None,
) -> DataFrame:
    """Add audit columns for the model name, its first build time and the current build time."""
    return rows.withColumns(
        {
            "_model": F.lit(model),
            "_model_created_at": timestamp_literal(created_at or updated_at),
            "_model_updated_at": timestamp_literal(updated_at),
        }
    )
