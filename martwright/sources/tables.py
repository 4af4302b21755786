"""Parquet tables with atomic commits.

Overwriting Parquet in place corrupts the table when a job fails, and cannot record a
high-water mark together with the rows it covers. So every write goes to a new folder, and a
small JSON commit then lists the folders that make up the table::

    orders/commits/0000000002.json
    orders/data/write_id=w3f9c.../order_month=2024-01-01/part-....parquet

An interrupted job changes nothing, readers get snapshot isolation, and a merge rewrites only
the folders that contain an affected row. Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martwright.functions.rules import is_true
from martwright.session import new_scratch_path
from martwright.sources.files import HadoopFileSystem

WRITE_ID = "write_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionValue = date | int | None
Progress = Mapping[str, Any]
Audit = Callable[[DataFrame], None]


class PartitionFolder(NamedTuple):
    """The files that one write added to one partition."""

    write_id: str
    partition: str = NULL_PARTITION

    @property
    def value(self) -> PartitionValue:
        """The parsed partition value."""
        if self.partition == NULL_PARTITION:
            return None
        is_number = self.partition.removeprefix("-").isdigit()
        return int(self.partition) if is_number else date.fromisoformat(self.partition)


@dataclass(frozen=True)
class Commit:
    """One version of a table; number 0 means the table doesn't exist yet."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    partition_by: str | None = None
    folders: Sequence[PartitionFolder] = ()
    progress: Progress = field(default_factory=dict)

    def to_json(self) -> str:
        """Serialize the commit to JSON."""
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()}, default=str)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Deserialize a commit from JSON."""
        data = json.loads(text)
        folders = [PartitionFolder(*folder) for folder in data["folders"]]
        return cls(
            **data | {"schema": StructType.fromJson(data["schema"]), "folders": folders}
        )


class Table:
    """A versioned Parquet table, optionally partitioned by one date or integer column.

    Writes accept ``progress``, values such as a high-water mark that are committed with the rows,
    and some accept ``audit``, which validates the written rows and raises to abort the commit.
    New columns are added to the schema and read as null in older rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        log: str = "commits",
    ):
        self.spark = spark
        self.path = path
        self.files = HadoopFileSystem(spark, path)
        self._partition_by = partition_by
        self._log = f"{path}/{log}"
        self._rebalances = True

    def preclustered(self) -> Self:
        """Return a handle that skips the write shuffle, for rows already clustered by partition."""
        table = copy(self)
        table._rebalances = False
        return table

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.files.exists(self._commit_path(1))

    def read(self) -> DataFrame:
        """Read the current version. Filters on the partition column use partition pruning."""
        head = self._head()
        if not head.number:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return self._scan(head, head.folders).drop(WRITE_ID)

    def progress(self) -> Progress:
        """Return the progress committed by earlier writes, with dates and times as ISO strings."""
        return self._head().progress

    def partitions(self) -> list[PartitionValue]:
        """Return the non-null partition values in ascending order."""
        return sorted({folder.value for folder in self._head().folders} - {None})

    def greatest(self, column: str, in_last_partition: bool = False) -> Any:
        """Return a column's maximum value, or None if the table is missing or empty.

        For a time column that determines the partition, ``in_last_partition`` scans only the last.
        """
        head = self._head()
        scope = self.partitions()[-1:] if in_last_partition else None
        folders = [
            folder for folder in head.folders if scope is None or folder.value in scope
        ]
        return (
            self._scan(head, folders).agg(F.max(column)).first()[0] if folders else None
        )

    def current_folders(self) -> list[str]:
        """Return the paths of the folders that make up the current version."""
        head = self._head()
        return [self._location(folder, head.partition_by) for folder in head.folders]

    def all_writes(self) -> list[str]:
        """Return the path of every write, whether current, superseded or uncommitted."""
        return [
            f"{self.path}/data/{name}" for name in self.files.names(f"{self.path}/data")
        ]

    def superseded_folders(self) -> list[str]:
        """Return the folders that neither the current version nor its successor references.

        This includes in-progress writes, so only act on the result while no writer is active.
        """
        referenced = {*self.current_folders(), *self.successor().current_folders()}
        folders = []
        for path in self.all_writes():
            partitions = [
                f"{path}/{name}" for name in self.files.names(path) if "=" in name
            ]
            folders += partitions or [path]
        return [folder for folder in folders if folder not in referenced]

    def replace(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        audit: Audit | None = None,
    ) -> Self:
        """Overwrite the table with ``rows``, resetting its schema and progress."""
        head = self._head()
        empty_commit = Commit(
            head.number, partition_by=self._partition_by or head.partition_by
        )
        return self._change(empty_commit, rows, lambda _: (), progress, audit)

    def append(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        audit: Audit | None = None,
    ) -> Self:
        """Append rows to the table."""
        return self._change(self._head(), rows, lambda _: (), progress, audit)

    def replace_partitions(
        self,
        rows: DataFrame,
        dates: Collection[date | None] | None = None,
        progress: Progress | None = None,
        audit: Audit | None = None,
    ) -> Self:
        """Drop the partitions for ``dates``, by default those in ``rows``, and append ``rows``."""
        head = self._head()

        def get_superseded(
            new_folders: Sequence[PartitionFolder],
        ) -> list[PartitionFolder]:
            dropped = (
                {folder.value for folder in new_folders}
                if dates is None
                else set(dates)
            )
            return [folder for folder in head.folders if folder.value in dropped]

        return self._change(head, rows, get_superseded, progress, audit)

    def replace_where(self, condition: Column, rows: DataFrame) -> Self:
        """Delete the rows that match ``condition`` and append ``rows``."""
        head = self._head()
        affected_folders = self._folders_with(head, lambda df: df.filter(condition))
        if affected_folders:
            retained_df = (
                self._scan(head, affected_folders)
                .drop(WRITE_ID)
                .filter(~is_true(condition))
            )
            rows = retained_df.unionByName(rows, allowMissingColumns=True)
        return self._change(head, rows, lambda _: affected_folders)

    def upsert(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        within: Collection[PartitionValue] | None = None,
        progress: Progress | None = None,
    ) -> Self:
        """Upsert a batch on its non-null ``keys``, rewriting only folders with a matching key.

        Batch rows replace existing rows, unless ``combine`` is given: it receives the existing
        and new rows for the batch's keys and returns them merged. ``within`` lists the partitions
        that can contain those keys; no others are scanned. The batch is read several times, so
        materialize it first if it is expensive or can change between reads.
        """
        head = self._head()
        batch_keys = batch.select(*keys)
        candidates = [
            folder
            for folder in head.folders
            if within is None or folder.value in within
        ]

        def filter_matched(df: DataFrame) -> DataFrame:
            return df.join(batch_keys, list(keys), "left_semi")

        if affected_folders := self._folders_with(
            replace(head, folders=candidates), filter_matched
        ):
            target_df = self._scan(head, affected_folders).drop(WRITE_ID)
            if combine:
                batch = combine(
                    filter_matched(target_df).unionByName(
                        batch, allowMissingColumns=True
                    )
                )
            unmatched_df = target_df.join(batch_keys, list(keys), "left_anti")
            batch = unmatched_df.unionByName(batch, allowMissingColumns=True)
        return self._change(head, batch, lambda _: affected_folders, progress)

    def expire_before(self, cutoff: date) -> Self:
        """Drop the partitions before ``cutoff`` in a metadata-only commit."""
        head = self._head()
        retained = [
            folder
            for folder in head.folders
            if folder.value is None or folder.value >= cutoff
        ]
        if len(retained) < len(head.folders):
            self._commit(replace(head, number=head.number + 1, folders=retained))
        return self

    def keep_columns(self, names: Collection[str]) -> Self:
        """Drop all columns except ``names`` in a metadata-only commit."""
        head = self._head()
        pruned_schema = StructType(
            [column for column in head.schema if column.name in names]
        )
        if len(pruned_schema) < len(head.schema):
            self._commit(replace(head, number=head.number + 1, schema=pruned_schema))
        return self

    def successor(self) -> "Table":
        """Return a shadow table for building this table's replacement over any number of runs."""
        head = self._head()
        partition_by = self._partition_by or head.partition_by
        return Table(self.spark, self.path, partition_by, f"successor-of-{head.number}")

    def swap_in_successor(self) -> Self:
        """Promote the completed successor to the current version without copying data."""
        self._commit(replace(self.successor()._head(), number=self._head().number + 1))
        return self

    def _commit_path(self, version: int) -> str:
        return f"{self._log}/{version:010d}.json"

    def _head(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so a long log need not be listed."""
        version, step = 0, 1
        while step:
            if self.files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version:
            return Commit(partition_by=self._partition_by)
        return Commit.from_json(self.files.read_text(self._commit_path(version)))

    def _commit(self, commit: Commit) -> None:
        self.files.publish_text(self._commit_path(commit.number), commit.to_json())

    def _location(self, folder: PartitionFolder, partition_by: str | None) -> str:
        write_path = f"{self.path}/data/{WRITE_ID}={folder.write_id}"
        return (
            f"{write_path}/{partition_by}={folder.partition}"
            if partition_by
            else write_path
        )

    def _scan(self, commit: Commit, folders: Collection[PartitionFolder]) -> DataFrame:
        schema = StructType([*commit.schema, StructField(WRITE_ID, StringType())])
        reader = self.spark.read.schema(schema)
        if folders:
            reader = reader.option("basePath", f"{self.path}/data")
        paths = [self._location(folder, commit.partition_by) for folder in folders]
        return reader.parquet(*paths).to(schema)

    def _folders_with(
        self, head: Commit, row_filter: Callable[[DataFrame], DataFrame]
    ) -> set[PartitionFolder]:
        """Return the folders with rows that pass ``row_filter``, collecting one row per folder."""
        if not head.folders:
            return set()
        partition_col = (
            F.col(head.partition_by).cast("string")
            if head.partition_by
            else F.lit(None)
        )
        folders_df = (
            row_filter(self._scan(head, head.folders))
            .select(WRITE_ID, partition_col)
            .distinct()
        )
        return {
            PartitionFolder(write_id, value or NULL_PARTITION)
            for write_id, value in folders_df.collect()
        }

    def _write(
        self, rows: DataFrame, partition_by: str | None
    ) -> list[PartitionFolder]:
        folder = PartitionFolder(f"w{uuid.uuid4().hex[:16]}")
        location = self._location(folder, None)
        if not partition_by:
            rows.write.parquet(location)
            return [folder]
        if self._rebalances:
            # Unlike a repartition, a rebalance splits a skewed partition across many tasks.
            rows = rows.hint("rebalance", partition_by)
        rows.write.partitionBy(partition_by).parquet(location)
        return [
            PartitionFolder(folder.write_id, name.split("=")[1])
            for name in self.files.names(location)
        ]

    def _change(
        self,
        head: Commit,
        rows: DataFrame,
        get_superseded: Callable[
            [Sequence[PartitionFolder]], Collection[PartitionFolder]
        ],
        progress: Progress | None = None,
        audit: Audit | None = None,
    ) -> Self:
        schema = _merge_schemas(head.schema, rows.schema)
        new_folders = self._write(rows, head.partition_by)
        superseded = set(get_superseded(new_folders))
        folders = [
            folder for folder in head.folders if folder not in superseded
        ] + new_folders
        merged_progress = {**head.progress, **(progress or {})}
        commit = Commit(
            head.number + 1, schema, head.partition_by, folders, merged_progress
        )
        if audit:
            audit(self._scan(commit, new_folders).drop(WRITE_ID))
        self._commit(commit)
        return self


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema, raising ``TypeError`` on a type change."""
    columns = {column.name: column for column in existing}
    for column in incoming.toNullable():
        target = columns.setdefault(
            column.name, StructField(column.name, column.dataType)
        )
        if target.dataType != column.dataType:
            raise TypeError(
                f"Stored {target.simpleString()} cannot take {column.simpleString()}."
            )
    return StructType(list(columns.values()))


class Warehouse:
    """A directory of tables. Defaults to a new path in the cluster's shared scratch directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "warehouse")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the named table; ``partition_by`` applies when it is created or replaced."""
        return Table(self.spark, f"{self.path}/{name}", partition_by)
