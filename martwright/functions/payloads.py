"""Strict JSON parsing and typed field extraction using Spark's variant type."""

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName

# Randomly generated per application so that it cannot collide with input data.
SENTINEL = uuid.uuid4().hex


def parse_payload(text: ColumnOrName, schema: str = "variant") -> Column:
    """Parse a JSON string as a variant or DDL type; return null unless the whole string is valid.

    Missing or mistyped fields become null without affecting other fields. For duplicate keys the
    last value is used. As a side effect, duplicate keys are allowed for the whole session.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array with a sentinel and accepted only if the sentinel is the second element.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{SENTINEL}"]')))

    def unwrap_payload(pair: Column) -> Column:
        return F.when(
            extract_text(pair, "$[1]") == SENTINEL,
            F.try_variant_get(pair, "$[0]", schema),
        )

    return F.transform(F.array(wrapped), unwrap_payload)[0]


def is_malformed_json(text: ColumnOrName, parsed: ColumnOrName | None = None) -> Column:
    """Return true for non-empty invalid JSON, else false. Pass ``parsed`` to avoid reparsing."""
    document = parse_payload(text) if parsed is None else parsed
    return F.when(F.octet_length(text) > 0, F.isnull(document)).otherwise(False)


def extract_text(document: ColumnOrName, path: str) -> Column:
    """Extract the value at a JSON path as a string, unquoting JSON strings."""
    return F.try_variant_get(document, path, "string")


def as_integer(value: Column) -> Column:
    """Cast a variant to bigint if it is a JSON integer; numeric strings and fractions give null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_counter(value: Column) -> Column:
    """Cast a variant to bigint if it is a non-negative JSON integer; otherwise return null."""
    return F.when(value.try_cast("bigint") >= 0, as_integer(value))


def extract_integer(document: ColumnOrName, path: str) -> Column:
    """Extract the integer at a JSON path, or null if there is none."""
    return as_integer(F.try_variant_get(document, path, "variant"))


def extract_counter(document: ColumnOrName, path: str) -> Column:
    """Extract the non-negative integer at a JSON path, or null if there is none."""
    return as_counter(F.try_variant_get(document, path, "variant"))


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream filters don't recompute it.

    Spark pushes filters below a projection by inlining its expressions, but not below a generator.
    """
    return F.explode(F.array(value))
