"""Parallel JDBC reads of operational database tables, partitioned by key range."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_READ = 750_000


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC source for extracts. Spark pushes their time and id filters down to the database.

    ``keys`` maps each table to its primary key and ``options`` holds JDBC options such as the
    user and password. ``max_connections`` limits the load on the replica.
    """

    spark: SparkSession
    url: str
    keys: Mapping[str, str]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32

    def read(self, table_name: str) -> DataFrame:
        """Read a table, partitioned by primary key so that executors read it in parallel."""
        key = self.keys[table_name]
        bounds_query = (
            f"SELECT MIN({key}) AS lowest, MAX({key}) AS highest FROM {table_name}"
        )
        lower_bound, upper_bound = self._load(query=bounds_query).first()
        return self._load(
            dbtable=table_name, **self.split_options(key, lower_bound, upper_bound)
        )

    def split_options(
        self, key: str, lower_bound: object, upper_bound: object
    ) -> dict[str, str]:
        """Return the JDBC partitioning options for a key range; empty for non-integer bounds."""
        if not (isinstance(lower_bound, int) and isinstance(upper_bound, int)):
            return {}
        num_partitions = min(
            (upper_bound - lower_bound) // ROWS_PER_READ + 1, self.max_connections
        )
        return {
            "partitionColumn": key,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        }

    def _load(self, **options: str) -> DataFrame:
        defaults = {"url": self.url, "fetchsize": "10000", "preferTimestampNTZ": "true"}
        return self.spark.read.load(
            format="jdbc", **{**defaults, **self.options, **options}
        )
