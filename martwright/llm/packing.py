"""Pack documents into fixed-length training sequences by concatenating and chunking.

The first pass tokenizes each partition and materializes its token ids in shared storage. Prefix
sums of the partition token counts give each document its offset in a global token stream, which the
second pass splits at every multiple of the sequence length. No text is shuffled, and only the last
sequence can be incomplete.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    MEBIBYTE,
    slice_batches,
    counts_to_offsets,
    counts_to_segment_ids,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from martwright.llm.frames import Batches, map_batches
from martwright.llm.tokenization import Tokenizer
from martwright.session import materialize

SEQUENCE_LENGTH = 2048
ID_BYTES = 4
ENCODED_SCHEMA = "doc_id bigint, part bigint, part_end bigint, ids binary"
SEGMENT_SCHEMA = """doc_id bigint, start bigint, length bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids binary"""


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack documents into sequences and return one row per document segment.

    A segment covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and
    is placed at ``offset`` in its sequence. ``ids`` holds the token ids as little-endian unsigned
    32-bit integers.

    Documents are packed in partition order, so sort or shuffle the input first to control it.
    ``end_id`` is appended to every document and is the only token for a null or empty text. Long
    texts span multiple sequences, rows with null or duplicate ids are packed normally, and other
    columns are ignored. Empty input returns no segments.
    """
    if sequence_length < 1:
        raise ValueError("A sequence holds at least one token.")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    # Materializing the first pass also pins the row order, which a recomputed shuffle could change.
    encoded = materialize(
        map_batches(texts, partial(_encode, tokenizer, end_id), ENCODED_SCHEMA)
    )
    partition_sizes = dict(
        sorted(encoded.groupBy("part").agg(F.max("part_end")).collect())
    )
    partition_offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    split_fn = partial(
        _split_at_sequence_boundaries,
        partition_offsets,
        tokenizer.id_type(end_id),
        sequence_length,
    )
    return map_batches(encoded, split_fn, SEGMENT_SCHEMA)


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens`` and segment ``boundaries``."""
    segment_struct = F.struct(
        "offset", "length", "doc_id", "start", F.hex("ids").alias("ids")
    )
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(segment_struct)).alias("pieces"),
    )
    pad_hex = F.lit(pad_id.to_bytes(ID_BYTES, "little").hex())
    padding = F.repeat(pad_hex, (sequence_length - F.col("n_tokens")).cast("int"))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.unhex(F.concat(F.array_join("pieces.ids", ""), padding)).alias("ids"),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode(tokenizer: Tokenizer, end_id: int, batches: Batches) -> Batches:
    total_tokens = 0
    for batch in slice_batches(batches, max_bytes=2 * MEBIBYTE):
        token_ids, offsets = tokenizer.encode(batch["text"], end_id)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), TaskContext.get().partitionId()),
                "part_end": total_tokens + offsets[1:],
                "ids": pack_binary(
                    token_ids.astype(tokenizer.id_type(end_id)), offsets
                ),
            }
        )
        total_tokens += len(token_ids)


def _split_at_sequence_boundaries(
    bases: dict[int, int], id_type: str, sequence_length: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches, "ids", 4 * MEBIBYTE):
        token_ids, offsets = unpack_binary(batch["ids"], id_type)
        doc_lengths = np.diff(offsets)
        doc_ends = batch["part_end"].to_numpy() + [
            bases[partition_id] for partition_id in batch["part"].to_pylist()
        ]
        doc_starts = doc_ends - doc_lengths
        first_sequence_ids = doc_starts // sequence_length
        segment_counts = (doc_ends - 1) // sequence_length - first_sequence_ids + 1
        doc_indices = counts_to_segment_ids(segment_counts)
        sequence_ids = concat_ranges(first_sequence_ids, segment_counts)
        segment_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_length
        )
        segment_lengths = (
            np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
            - segment_starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": segment_starts - doc_starts[doc_indices],
                "length": segment_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": sequence_ids,
                "offset": segment_starts % sequence_length,
                "ids": pack_binary(
                    token_ids.astype("<u4"), counts_to_offsets(segment_lengths)
                ),
            }
        )
