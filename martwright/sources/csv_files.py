"""RFC 4180 CSV I/O for spreadsheets and external systems, preserving arbitrary text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, output_dir: str) -> None:
    """Write uncompressed CSV files, each with a header, to a new directory."""
    options = CSV_DIALECT | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    rows.write.options(**options).csv(output_dir, compression="none")


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files with empty fields as null, failing on a header mismatch or malformed value."""
    reader = spark.read.options(**CSV_DIALECT).schema(schema)
    return reader.csv(paths, multiLine=True, enforceSchema=False, mode="FAILFAST")
