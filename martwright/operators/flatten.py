"""Flatten JSON documents whose keys and depth aren't known in advance.

Spark has no recursive generator, so documents are traversed in Python over Arrow batches, in one
pass with no shuffle. Use ``functions.payloads`` instead for documents with a known schema.
"""

import json
import sys
from collections.abc import Callable, Collection, Iterable, Iterator
from copy import copy
from functools import partial
from json.scanner import py_make_scanner
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_COLUMNS = "path string, value_type string, number double, text string"
INTEGER_COLUMNS = "path string, section string, subsection string, value bigint"
BIGINT_RANGE = range(-(2**63), 2**63)
ROWS_PER_BATCH = 20_000

Walker = Callable[[Any], Iterator[tuple]]


def flatten_json(rows: DataFrame, column: str) -> DataFrame:
    """Explode a JSON string column into one row per non-root node; invalid JSON yields no rows.

    ``path`` looks like ``nodes[0].cpus``. ``value_type`` is object, array, string, number, boolean
    or null. ``number`` holds numeric values, and ``text`` holds strings and booleans.
    """
    return _explode_json(rows, column, _walk_nodes, NODE_COLUMNS, parse_int=float)


def extract_integer_leaves(
    rows: DataFrame, column: str, sections: Collection[str] | None = None
) -> DataFrame:
    """Explode a JSON string column into one row per integer leaf, skipping arrays.

    ``path`` is dot-separated. ``section`` and ``subsection`` are the keys of the two outermost
    enclosing objects, or null if the leaf isn't nested that deeply. ``sections`` restricts the
    traversal to the given top-level objects.
    """
    return _explode_json(
        rows,
        column,
        partial(_walk_integer_leaves, sections),
        INTEGER_COLUMNS,
        parse_int=int,
    )


def _walk_nodes(document: Any) -> Iterator[tuple]:
    stack = [("", "", document)] if isinstance(document, (dict, list)) else []
    while stack:
        path, separator, container = stack.pop()
        if type(container) is dict:
            children = [
                (f"{path}{separator}{key}", child) for key, child in container.items()
            ]
        else:
            children = [
                (f"{path}[{index}]", child) for index, child in enumerate(container)
            ]
        for child_path, child in children:
            child_type = type(child)
            if child_type is float:
                yield child_path, "number", child, None
            elif child_type is str:
                yield child_path, "string", None, child
            elif child_type is bool:
                yield child_path, "boolean", None, "true" if child else "false"
            elif child is None:
                yield child_path, "null", None, None
            else:
                yield child_path, (
                    "object" if child_type is dict else "array"
                ), None, None
                stack.append((child_path, ".", child))


def _walk_integer_leaves(
    sections: Collection[str] | None, document: Any
) -> Iterator[tuple]:
    if type(document) is not dict:
        return
    if sections is not None:
        document = {
            key: document[key] for key in sections if type(document.get(key)) is dict
        }
    stack = [("", (), document)]
    while stack:
        prefix, parent_keys, node = stack.pop()
        section, subsection, *_ = *parent_keys, None, None
        for key, child in node.items():
            if type(child) is int and child in BIGINT_RANGE:
                yield prefix + key, section, subsection, child
            elif type(child) is dict:
                stack.append((f"{prefix}{key}.", (*parent_keys, key)[:2], child))


def _explode_json(
    rows: DataFrame, column: str, walker: Walker, node_ddl: str, parse_int: type
) -> DataFrame:
    passthrough_schema = rows.drop(column).schema
    node_schema = StructType.fromDDL(node_ddl)
    output_schema = StructType([*passthrough_schema, *node_schema])
    arrow_types = to_arrow_schema(node_schema).types

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(parse_int=parse_int, parse_constant=_reject_constant)
        for batch in batches:
            documents = (
                _try_decode_json(decoder, text) for text in batch[column].to_pylist()
            )
            for doc_indices, node_rows in _chunk_rows(map(walker, documents)):
                take_indices = pa.array(doc_indices)
                passthrough_arrays = [
                    batch[name].take(take_indices) for name in passthrough_schema.names
                ]
                node_arrays = [
                    _to_arrow([row[i] for row in node_rows], t)
                    for i, t in enumerate(arrow_types)
                ]
                yield pa.RecordBatch.from_arrays(
                    passthrough_arrays + node_arrays, output_schema.names
                )

    return rows.mapInArrow(explode_batches, output_schema)


def _chunk_rows(
    rows_by_document: Iterable[Iterator[tuple]],
) -> Iterator[tuple[list[int], list[tuple]]]:
    """Yield ``(doc_indices, node_rows)`` chunks, flushing once ``ROWS_PER_BATCH`` is reached."""
    doc_indices, node_rows = [], []
    for doc_index, doc_rows in enumerate(rows_by_document):
        node_rows.extend(doc_rows)
        doc_indices.extend([doc_index] * (len(node_rows) - len(doc_indices)))
        if len(node_rows) >= ROWS_PER_BATCH:
            yield doc_indices, node_rows
            doc_indices, node_rows = [], []
    if node_rows:
        yield doc_indices, node_rows


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON.")


def _try_decode_json(decoder: json.JSONDecoder, text: str | None) -> Any:
    try:
        return _decode_at_any_depth(decoder, text) if text else None
    except ValueError:
        return None


def _decode_at_any_depth(decoder: json.JSONDecoder, text: str) -> Any:
    """Decode JSON, falling back to the pure-Python scanner for deeply nested documents.

    The C scanner is limited by the native stack, whereas Python's recursion limit can be raised.
    """
    try:
        return decoder.decode(text)
    except RecursionError:
        fallback_decoder = copy(decoder)
        original_limit = sys.getrecursionlimit()
        fallback_decoder.scan_once = py_make_scanner(fallback_decoder)
        sys.setrecursionlimit(original_limit + 2 * len(text))
        try:
            return fallback_decoder.decode(text)
        finally:
            sys.setrecursionlimit(original_limit)


def _to_arrow(values: list, arrow_type: pa.DataType) -> pa.Array:
    try:
        return pa.array(values, arrow_type)
    except UnicodeEncodeError:
        # JSON escapes can produce unpaired surrogates, which cannot be encoded as UTF-8.
        return pa.array(
            [text and text.encode(errors="replace") for text in values], arrow_type
        )
