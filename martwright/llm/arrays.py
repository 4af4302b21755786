"""What the operators share inside a task: blocks of text as flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MEBIBYTE = 1 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class EncodedWords(NamedTuple):
    """The words of several texts, as ``codes`` into ``distinct``, with each text's ``counts``."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MEBIBYTE,
    max_rows: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of bounded size in ``column``; a longer value is a slice alone."""
    for batch in batches:
        bounds = counts_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        first = 0
        while first < len(batch):
            fitting = (
                np.searchsorted(bounds, bounds[first] + max_bytes, side="right")
                - 1
                - first
            )
            count = int(np.clip(fitting, 1, max_rows))
            yield batch.slice(first, count)
            first += count


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of several consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    opens = np.ones(len(values) + 1, dtype=bool)
    opens[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(opens)


def first_occurrence_mask(encoded: pa.DictionaryArray) -> np.ndarray:
    """Which values occur for the first time. Dictionary codes are given in that order."""
    return np.diff(np.maximum.accumulate(encoded.indices.to_numpy()), prepend=-1) > 0


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the known ones, by a hash table."""
    return pc.is_in(pa.array(values), pa.array(known)).to_numpy(zero_copy_only=False)


def unpack_binary(values: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """The content of a string or binary array and its values' bounds; null is empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(content, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def pack_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary array of the runs of ``flat`` between ``bounds``."""
    offsets = pa.array(bounds * flat.itemsize).cast(pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content])


def pack_by_key(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray | pa.Array, ...]:
    """The distinct keys and each column's values for them, packed: few rows for a shuffle."""
    order = np.argsort(keys, kind="stable")
    bounds = find_run_offsets(keys[order])
    return keys[order[bounds[:-1]]], *(
        pack_binary(column[order], bounds) for column in columns
    )


def to_list_array(flat: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A list array of the runs of ``flat`` between ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = flat.filter(is_word).dictionary_encode()
    counts = np.diff(counts_to_offsets(is_word)[pieces.offsets.to_numpy()])
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_values(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    raw = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    mixed = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed
