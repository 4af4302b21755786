"""Surrogate keys, content hashes and CRM identifiers."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column

MISSING_ID = -1
# The checksum alphabet of 18-character CRM ids.
CRM_CHECKSUM_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ012345"
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Return the MD5 hash of the columns joined by '-', treating nulls as empty strings."""
    strings = [
        F.coalesce(as_column(column).cast("string"), F.lit("")) for column in columns
    ]
    return F.md5(F.concat_ws("-", *strings))


def member_key(value: ColumnOrName) -> Column:
    """Return the key for a single-attribute dimension; null maps to the Missing member."""
    return F.md5(F.coalesce(as_column(value).cast("string"), F.lit(str(MISSING_ID))))


def content_hash(*columns: ColumnOrName) -> Column:
    """Hash rows that have no natural key. Null, empty and reordered values hash differently."""
    return F.sha2(F.to_json(F.struct(*columns), LOSSLESS_JSON), 256)


def _checksum_sql(offset: int) -> str:
    """Build SQL for the checksum that encodes the case of the five characters after ``offset``."""
    bitmask_sql = " + ".join(
        f"IF(substr(id, {offset + bit + 1}, 1) BETWEEN 'A' AND 'Z', {1 << bit}, 0)"
        for bit in range(5)
    )
    return f"substr('{CRM_CHECKSUM_ALPHABET}', 1 + {bitmask_sql}, 1)"


SQL_FUNCTIONS = {
    "crm_id_18(id STRING)": (
        f"IF(length(id) = 15, concat(id, {', '.join(map(_checksum_sql, (0, 5, 10)))}), id)"
    ),
    "regexp_to_array(content STRING, pattern STRING)": (
        "coalesce(regexp_extract_all(content, pattern, 0), array())"
    ),
}


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``crm_id_18`` and ``regexp_to_array`` as temporary functions in the session.

    ``crm_id_18`` converts a case-sensitive 15-character CRM id to its 18-character form. Both are
    SQL UDFs, which Spark inlines into the calling query.
    """
    for signature, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
