"""The ``warc`` data source: read and write WARC files as DataFrames.

Columns map to WARC headers by name: ``record_type`` to WARC-Type, ``target_uri`` to
WARC-Target-URI, and likewise for custom columns, such as ``page_id`` to WARC-Page-ID. ``block`` is
the record content. Reads also support ``payload`` (the HTTP body), ``headers`` and ``file``.

Filters on header columns are pushed down. A block is only read and decompressed if its record
matches the filters and the schema includes ``block`` or ``payload``. Reload the source for each set
of filters, or use ``web_archive.read_warc``, whose result is safe to reuse.
"""

import io
import operator
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructType

from martwright.llm import warc_records
from martwright.llm.arrays import MEBIBYTE
from martwright.llm.storage import resolve_filesystem

RECORD_COLUMNS = """record_type string, record_id string, date string, target_uri string,
    payload_digest string, refers_to string, content_type string, content_length bigint,
    headers map<string, string>, payload binary, file string"""
CONTENT_COLUMNS = {"block", "payload"}
NON_HEADER_COLUMNS = CONTENT_COLUMNS | {"headers", "file"}
IRREGULAR_HEADERS = {
    "record_type": "WARC-Type",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
WARC_EXTENSIONS = (".warc", ".warc.gz")
FILE_BYTES = 128 * MEBIBYTE
PARTITION_BYTES = 128 * MEBIBYTE
BATCH_BYTES = 8 * MEBIBYTE
BATCH_ROWS = 4096
COMPARISON_OPERATORS: dict[type, Callable] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcSource(api.DataSource):
    """Read option: ``partitionBytes``. Write options: ``fileBytes``, ``gzipLevel`` (0: no gzip)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD_COLUMNS

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", PARTITION_BYTES))
        return WarcReader(self.options["path"], schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are only added to; write with mode 'append'.")
        file_bytes = int(self.options.get("fileBytes", FILE_BYTES))
        return WarcWriter(
            self.options["path"], file_bytes, int(self.options.get("gzipLevel", 3))
        )


@dataclass
class _FilePartition(api.InputPartition):
    paths: list[str]


class WarcReader(api.DataSourceReader):
    """Reads a WARC file, or a directory recursively. Files are never split across tasks."""

    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self._path = path
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._filters: list[api.Filter] = []
        self._header_columns = {}
        for column in schema:
            if column.name in NON_HEADER_COLUMNS:
                continue
            if not isinstance(column.dataType, (StringType, IntegralType)):
                raise TypeError(
                    f"The header column {column.name} must be a string or an integer."
                )
            convert = str if isinstance(column.dataType, StringType) else int
            self._header_columns[column.name] = (
                header_name(column.name).lower(),
                convert,
            )

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        """Push down supported filters on header columns and return the rest for Spark to apply."""
        self._filters = [
            f for f in filters if _get_filter_column(f) in self._header_columns
        ]
        return [f for f in filters if f not in self._filters]

    def partitions(self) -> list[_FilePartition]:
        """Pack files into partitions of at most ``partitionBytes``; a larger file gets its own."""
        partitions, remaining_bytes = [], 0
        for file in _list_warc_files(self._path):
            if not partitions or file.size > remaining_bytes:
                partitions.append(_FilePartition([]))
                remaining_bytes = self._partition_bytes
            partitions[-1].paths.append(file.path)
            remaining_bytes -= file.size
        return partitions or [_FilePartition([])]

    def read(self, partition: _FilePartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's matching records in Arrow batches of bounded size."""
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            batch_bytes += len(row.get("block", b""))
            if batch_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        needs_content = not CONTENT_COLUMNS.isdisjoint(self._schema.names)
        with io.BufferedReader(
            resolve_filesystem(self._path)[0].open_input_file(path), MEBIBYTE
        ) as file:
            for headers, read_block in warc_records.read_records(file):
                row = {
                    column: convert(headers[name]) if name in headers else None
                    for column, (name, convert) in self._header_columns.items()
                }
                if not all(
                    _evaluate_filter(predicate, row) for predicate in self._filters
                ):
                    continue
                if needs_content:
                    row["block"] = read_block()
                    row["payload"] = warc_records.extract_http_payload(
                        headers, row["block"]
                    )
                yield row | {"headers": headers, "file": path}


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    """Stages output in hidden files and commits only those from task attempts Spark accepts."""

    folder: str
    file_bytes: int
    gzip_level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        """Write a partition, rolling over to a new file whenever one reaches ``file_bytes``."""
        filesystem, folder = resolve_filesystem(self.folder)
        filesystem.create_dir(folder)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        prefix = f"part-{TaskContext.get().partitionId():06}-{uuid.uuid4().hex[:12]}"
        names = []
        for first_record in records:
            names.append(
                f"{prefix}-{len(names):04}{WARC_EXTENSIONS[self.gzip_level > 0]}"
            )
            with filesystem.open_output_stream(
                f"{folder}/_{names[-1]}", None, MEBIBYTE
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        """Move the staged files to their final paths."""
        filesystem, folder = resolve_filesystem(self.folder)
        filesystem.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{folder}/_{name}", f"{folder}/{name}")

    def _encode(self, row: dict) -> bytes:
        block = row.pop("block", None) or b""
        headers = {
            header_name(name): value for name, value in row.items() if value is not None
        }
        record = warc_records.encode_record(headers, block)
        return (
            warc_records.compress_record(record, self.gzip_level)
            if self.gzip_level
            else record
        )


@cache
def header_name(column: str) -> str:
    """Return the WARC header name for a column."""
    words = [
        w.upper() if w in ("id", "ip", "uri") else w.title() for w in column.split("_")
    ]
    return IRREGULAR_HEADERS.get(column, "-".join(["WARC", *words]))


def _list_warc_files(path: str) -> list[fs.FileInfo]:
    filesystem, fs_path = resolve_filesystem(path)
    if (file_info := filesystem.get_file_info(fs_path)).is_file:
        return [file_info]
    files = filesystem.get_file_info(fs.FileSelector(fs_path, recursive=True))
    visible = [
        file
        for file in files
        if file.is_file and not file.base_name.startswith(("_", "."))
    ]
    return sorted(
        (file for file in visible if file.path.endswith(WARC_EXTENSIONS)),
        key=lambda f: f.path,
    )


def _get_filter_column(predicate: api.Filter) -> str | None:
    """Return the column a filter references, or None if the filter type is unsupported."""
    if isinstance(predicate, api.Not):
        return _get_filter_column(predicate.child)
    supported_types = (
        *COMPARISON_OPERATORS,
        api.EqualNullSafe,
        api.In,
        api.IsNull,
        api.IsNotNull,
    )
    return (
        ".".join(predicate.attribute)
        if isinstance(predicate, supported_types)
        else None
    )


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return COMPARISON_OPERATORS[type(predicate)](value, predicate.value)
