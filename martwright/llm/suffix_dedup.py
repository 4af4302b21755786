"""Exact substring deduplication across a corpus, using sparse suffix arrays.

A *window* is any substring of the minimum match length within one text. Its *anchor* (minimizer)
is the substring, a third as long, with the smallest hash; equal windows have the same anchor at the
same offset. Consecutive windows that share an anchor form its *context*. Only anchors, about one
position in 35, need a suffix array entry, and each anchor's contexts can be sorted independently:

1. Documents are hash-partitioned into shards. Per-shard anchor counts are aggregated to find the
   anchors that occur more than once in the corpus. Only one hash per anchor and shard is shuffled.
2. Each shard deduplicates the contexts of those anchors locally, then emits them. A hot anchor, too
   frequent for one task, is split into individual windows, each partitioned by its own hash.
3. Each anchor's contexts are sorted forwards and backwards from the anchor (``suffix_sort``).
   Windows are equal if they fall in the same run of long enough common prefixes in both arrays.
4. The spans of all but the first occurrence of a window are sent back to their shards and removed.

The texts are shuffled once, and all three passes over the shards reuse that shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from martwright.llm import arrays
from martwright.llm.frames import (
    Batches,
    map_batches,
    ship_library,
    get_shuffle_partitions,
    text_checksum,
)
from martwright.llm.suffix_sort import sort_suffixes
from martwright.session import materialize

SLICE_BYTES = 1 << 16
CONTEXTS_PER_STEP = 20_000
SHARDS_PER_BUCKET = 8
SHARDS_PER_TASK = 64
ROW_OVERHEAD_BYTES = 64

ANCHOR_COUNT_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "shard": pa.int64(),
        "anchors": pa.binary(),
        "counts": pa.binary(),
    }
)
# ``place`` is the anchor's byte offset in its shard; the context extends ``before`` and ``after``
# bytes from it. A row with null ``content`` is a duplicate span already found within its shard.
CONTEXT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "doc_id": pa.int64(),
        "checksum": pa.int64(),
        "shard": pa.int64(),
        "place": pa.int64(),
        "before": pa.int64(),
        "after": pa.int64(),
        "content": pa.binary(),
    }
)
SPAN_SCHEMA = pa.schema(
    {"shard": pa.int64(), "starts": pa.binary(), "ends": pa.binary()}
)
RESULT_SCHEMA = """text string, n_bytes bigint, kept_bytes binary,
    removed_spans array<struct<start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class PassageSettings:
    """Settings for passage deduplication.

    ``window_bytes`` is the minimum duplicate length. Other fields affect task size, not results.
    """

    window_bytes: int = 100
    shard_bytes: int = 4 * arrays.MEBIBYTE
    max_anchor_count: int = 50_000

    @property
    def anchor_bytes(self) -> int:
        """The length of an anchor in bytes."""
        return max(1, self.window_bytes // 3)

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.window_bytes - self.anchor_bytes


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length), ``removed_spans`` and ``kept_bytes`` to each document.

    A byte is removed if a window that covers it also occurs earlier, in the same text or in an
    earlier document. Windows may overlap, never cross documents, and are matched against the
    original input. Spans are maximal and end-exclusive.

    Null or empty texts have zero bytes, and long texts are not truncated. Null ids sort last; rows
    that share an id are ordered by the CRC-32 of their text, and one copy of identical rows keeps
    its text. Empty input gives empty output. Existing columns with the added names are replaced.
    """
    added_columns = ["n_bytes", "removed_spans", "kept_bytes"]
    result = _deduplicate_substrings(docs, settings)
    input_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return result.select(*input_columns, *added_columns)


def strip_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return all documents with duplicate spans removed, dropping any partial UTF-8 characters."""
    deduplicated_row = F.col("row").withField("text", F.col("text"))
    return (
        _deduplicate_substrings(docs, settings)
        .select(deduplicated_row.alias("row"))
        .select("row.*")
    )


def _assign_shards(docs: DataFrame, settings: PassageSettings) -> tuple[DataFrame, int]:
    """Return the rows with a ``shard`` that is stable across task retries, and the shard count.

    Rows are sharded by a hash of id and text, unless enough rows share both to overflow a shard.
    Hashing can't separate those duplicates, so all rows then get materialized unique ids instead.
    """
    rows = docs.select(
        F.xxhash64("doc_id", "text").alias("shard"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        text_checksum().alias("checksum"),
        F.struct("*").alias("row"),
    )
    row_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)) + ROW_OVERHEAD_BYTES
    group_sizes = rows.groupBy("shard").agg(
        F.sum(row_bytes).alias("bytes"), F.count("*").alias("rows")
    )
    is_oversized = (F.col("rows") > 1) & (F.col("bytes") > settings.shard_bytes)
    total_bytes, n_oversized = group_sizes.agg(
        F.sum("bytes"), F.count_if(is_oversized)
    ).first()
    if n_oversized:
        rows = materialize(
            rows.withColumn("shard", F.xxhash64(F.monotonically_increasing_id()))
        )
    min_shards = ceil((total_bytes or 0) / settings.shard_bytes)
    n_shards = max(get_shuffle_partitions(docs.sparkSession), min_shards)
    return rows.withColumn("shard", F.pmod("shard", F.lit(n_shards))), n_shards


def _deduplicate_substrings(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    ship_library(docs.sparkSession)
    sharded_docs, n_shards = _assign_shards(docs, settings)
    n_buckets = max(
        get_shuffle_partitions(docs.sparkSession), n_shards // SHARDS_PER_BUCKET
    )
    n_tasks = max(
        get_shuffle_partitions(docs.sparkSession), n_shards // SHARDS_PER_TASK
    )
    shards = sharded_docs.repartition(n_tasks, "shard").groupBy("shard")

    anchor_counts = shards.applyInArrow(
        lambda rows: _count_shard_anchors(_Shard(rows), n_buckets, settings),
        from_arrow_schema(ANCHOR_COUNT_SCHEMA),
    )
    buckets = anchor_counts.repartition(n_tasks, "bucket").groupBy("bucket")
    repeated_anchors = buckets.applyInArrow(
        _aggregate_anchor_counts, anchor_counts.schema
    )
    contexts = shards.cogroup(repeated_anchors.groupBy("shard")).applyInArrow(
        lambda rows, totals: _extract_anchor_contexts(_Shard(rows), totals, settings),
        from_arrow_schema(CONTEXT_SCHEMA),
    )
    fallback_key = F.xxhash64(
        "content", F.when(F.isnull("content"), F.struct("shard", "place"))
    )
    keyed_contexts = contexts.withColumn("anchor", F.coalesce("anchor", fallback_key))
    sorted_contexts = (
        keyed_contexts.repartition(n_tasks, "anchor")
        .sortWithinPartitions(
            "anchor", F.col("doc_id").asc_nulls_last(), "checksum", "shard", "place"
        )
        .drop("doc_id", "checksum")
    )
    spans = map_batches(
        sorted_contexts,
        lambda rows: _iter_duplicate_spans(rows, settings),
        from_arrow_schema(SPAN_SCHEMA),
    )
    row_type = to_arrow_type(sharded_docs.schema["row"].dataType)
    return shards.cogroup(spans.groupBy("shard")).applyInArrow(
        lambda rows, shard_spans: _remove_spans(_Shard(rows), shard_spans, row_type),
        StructType([sharded_docs.schema["row"], *StructType.fromDDL(RESULT_SCHEMA)]),
    )


class _Shard:
    """One shard's documents in corpus order, with their texts concatenated into a byte array."""

    def __init__(self, rows: pa.Table):
        rows = rows.append_column("text", pc.struct_field(rows["row"], "text"))
        self.rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "checksum", "text")]
        )
        self.number = rows["shard"][0].as_py()
        self.content, self.bounds = arrays.unpack_binary(self.rows["text"])

    def anchors(self, settings: PassageSettings) -> np.ndarray:
        """Return a (4, n) array of each context's anchor hash, anchor position, start and end."""
        window = settings.window_bytes
        is_window_start = np.ones(len(self.content), dtype=bool)
        tail_lengths = np.minimum(np.diff(self.bounds), window - 1)
        is_window_start[
            arrays.concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)
        ] = False
        contexts = [np.empty((4, 0), np.int64)]
        for offset in range(0, len(self.content) - window + 1, SLICE_BYTES):
            chunk = self.content[offset : offset + SLICE_BYTES + window - 1]
            hashes = _substring_hashes(chunk, settings.anchor_bytes)
            min_positions = _sliding_argmin(hashes, settings.reach + 1)
            min_positions[~is_window_start[offset : offset + len(min_positions)]] = -1
            runs = arrays.find_run_offsets(min_positions)
            positions = min_positions[runs[:-1]]
            starts = runs[:-1]
            ends = runs[1:] + window - 1
            columns = (
                hashes[positions].view(np.int64),
                offset + positions,
                offset + starts,
                offset + ends,
            )
            contexts.append(np.stack(columns)[:, positions >= 0])
        return np.concatenate(contexts, axis=1)


def _substring_hashes(content: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every ``length``-byte substring, eight bytes at a time."""
    step = 8 if length >= 8 else 1
    words = np.ndarray(len(content) - step + 1, f"<u{step}", content, strides=1).astype(
        np.uint64
    )
    words ^= words >> 29
    hashes = np.zeros(len(content) - length + 1, np.uint64)
    for offset in [*range(0, length - step, step), length - step]:
        hashes += words[offset : offset + len(hashes)]
        hashes *= arrays.GOLDEN_GAMMA
    return hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the first argmin of each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _count_shard_anchors(
    shard: _Shard, n_buckets: int, settings: PassageSettings
) -> pa.Table:
    anchors, counts = np.unique(shard.anchors(settings)[0], return_counts=True)
    buckets = (arrays.mix64(anchors.view(np.uint64)) % n_buckets).astype(np.int64)
    buckets, *packed = arrays.pack_by_key(buckets, anchors, counts.astype(np.int32))
    return pa.table(
        [buckets, np.full(len(buckets), shard.number), *packed],
        schema=ANCHOR_COUNT_SCHEMA,
    )


def _aggregate_anchor_counts(tallies: pa.Table) -> pa.Table:
    """Return, for each shard, the corpus-wide counts of its anchors that occur more than once."""
    anchors, offsets = arrays.unpack_binary(tallies["anchors"], np.int64)
    codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, arrays.unpack_binary(tallies["counts"], np.int32)[0])[
        codes
    ]
    totals = np.minimum(totals, np.iinfo(np.int32).max).astype(np.int32)
    shards = np.repeat(tallies["shard"].to_numpy(), np.diff(offsets))
    is_repeated = totals > 1
    shards, *packed = arrays.pack_by_key(
        shards[is_repeated], anchors[is_repeated], totals[is_repeated]
    )
    return pa.table(
        [tallies["bucket"][: len(shards)], shards, *packed], schema=ANCHOR_COUNT_SCHEMA
    )


def _extract_anchor_contexts(
    shard: _Shard, totals: pa.Table, settings: PassageSettings
) -> pa.Table:
    repeated_anchors = arrays.unpack_binary(totals["anchors"], np.int64)[0]
    hot_anchors = repeated_anchors[
        arrays.unpack_binary(totals["counts"], np.int32)[0] > settings.max_anchor_count
    ]
    candidates = shard.anchors(settings)
    candidates = candidates[:, arrays.is_in(candidates[0], repeated_anchors)]
    candidates = candidates[:, np.argsort(candidates[0], kind="stable")]
    batches = []
    local_duplicates = [np.empty((4, 0), np.int64)]

    def deduplicate_contexts(contexts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        lengths = contexts[3] - contexts[2]
        context_bytes = shard.content[arrays.concat_ranges(contexts[2], lengths)]
        encoded = arrays.pack_binary(
            context_bytes, arrays.counts_to_offsets(lengths)
        ).dictionary_encode()
        is_first = arrays.first_occurrence_mask(encoded)
        local_duplicates.append(contexts[:, ~is_first])
        return contexts[:, is_first], encoded.dictionary

    for chunk in _iter_column_chunks(candidates, CONTEXTS_PER_STEP):
        distinct, contents = deduplicate_contexts(chunk)
        fits_in_task = ~arrays.is_in(distinct[0], hot_anchors)
        batches.append(
            _build_context_batch(
                shard, *distinct[:, fits_in_task], contents.filter(fits_in_task)
            )
        )
        for hot_chunk in _iter_column_chunks(
            distinct[:, ~fits_in_task], CONTEXTS_PER_STEP // settings.anchor_bytes + 1
        ):
            windows, contents = deduplicate_contexts(
                _split_into_windows(hot_chunk, settings.window_bytes)
            )
            batches.append(
                _build_context_batch(
                    shard, pa.nulls(len(contents)), *windows[1:], contents
                )
            )
    # Merge only overlapping spans here, since adjacent spans may belong to different texts.
    _, _, starts, ends = np.concatenate(local_duplicates, axis=1)
    starts, inclusive_ends = _merge_spans(starts, ends - 1)
    nulls = pa.nulls(len(starts))
    batches.append(
        _build_context_batch(shard, nulls, starts, starts, inclusive_ends + 1, nulls)
    )
    return pa.Table.from_batches(batches)


def _iter_column_chunks(contexts: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (
        contexts[:, start : start + size] for start in range(0, contexts.shape[1], size)
    )


def _split_into_windows(contexts: np.ndarray, window: int) -> np.ndarray:
    """Split contexts into single-window contexts, each anchored at its start."""
    starts = arrays.concat_ranges(contexts[2], contexts[3] - contexts[2] - window + 1)
    return np.stack([np.zeros_like(starts), starts, starts, starts + window])


def _build_context_batch(
    shard: _Shard, anchors, positions, starts, ends, contents
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
    sort_keys = [
        shard.rows[name].take(doc_indices).combine_chunks()
        for name in CONTEXT_SCHEMA.names[1:4]
    ]
    extent = [positions, positions - starts, ends - positions]
    return pa.record_batch(
        [anchors, *sort_keys, *extent, contents], schema=CONTEXT_SCHEMA
    )


def _iter_duplicate_spans(batches: Batches, settings: PassageSettings) -> Batches:
    """Yield duplicate spans from contexts sorted by anchor, then by corpus order.

    The last anchor of a batch may continue in the next, so its contexts are buffered. If the buffer
    grows too large, which only copies of a single window can cause, exact duplicates are evicted.
    """
    pending = None
    for batch in batches:
        local_duplicates = batch.filter(batch["content"].is_null())
        starts = local_duplicates["place"].to_numpy()
        yield _build_span_batch(
            local_duplicates, starts, starts + local_duplicates["after"].to_numpy()
        )
        candidates = batch.filter(batch["content"].is_valid())
        pending = (
            candidates if pending is None else pa.concat_batches([pending, candidates])
        )
        if len(pending) and (
            last_group_start := arrays.find_run_offsets(pending["anchor"].to_numpy())[
                -2
            ]
        ):
            yield _find_duplicate_spans(pending[:last_group_start], settings)
            pending = pending[last_group_start:]
        if len(pending) > settings.max_anchor_count:
            yield _find_duplicate_spans(pending, settings)
            is_first = arrays.first_occurrence_mask(
                pending["content"].dictionary_encode()
            )
            pending = pending.filter(is_first)
    if pending is not None and len(pending):
        yield _find_duplicate_spans(pending, settings)


def _find_duplicate_spans(
    contexts: pa.RecordBatch, settings: PassageSettings
) -> pa.RecordBatch:
    """Find each context's span of windows that also occur in an earlier context of its anchor."""
    window = settings.window_bytes
    max_anchor_offset = settings.reach
    before = contexts["before"].to_numpy()
    after = contexts["after"].to_numpy()
    content, content_offsets = arrays.unpack_binary(contexts["content"])
    symbols = np.pad(content.astype(np.uint16) + 1, (max_anchor_offset, window))
    aligned = sliding_window_view(symbols, max_anchor_offset + window)[
        content_offsets[:-1] + before
    ]
    group_offsets = arrays.find_run_offsets(contexts["anchor"].to_numpy())
    backwards = _SuffixArray(
        aligned[:, :max_anchor_offset][:, ::-1], before, group_offsets
    )
    forwards = _SuffixArray(aligned[:, max_anchor_offset:], after, group_offsets)

    # A context's windows all overlap, so its min and max duplicate offsets define a single span.
    min_offsets = np.full(len(contexts), window)
    max_offsets = np.full(len(contexts), 0)
    for offset in range(max_anchor_offset + 1):
        candidates = np.flatnonzero((before >= offset) & (after >= window - offset))
        left = backwards.runs(candidates, offset)
        right = forwards.runs(candidates, window - offset)
        window_keys = pa.array(left * (len(contexts) + 1) + right).dictionary_encode()
        duplicates = candidates[~arrays.first_occurrence_mask(window_keys)]
        min_offsets[duplicates] = np.minimum(min_offsets[duplicates], offset)
        max_offsets[duplicates] = offset
    positions = contexts["place"].to_numpy()
    return _build_span_batch(
        contexts, positions - max_offsets, positions - min_offsets + window
    )


class _SuffixArray:
    """A per-group suffix array, in which suffixes with a common prefix form a contiguous run."""

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, group_offsets: np.ndarray
    ):
        suffixes = symbols * (np.arange(symbols.shape[1]) < lengths[:, None])
        order, self._common = sort_suffixes(suffixes, group_offsets)
        self._ranks = np.argsort(order)

    def runs(self, suffix_indices: np.ndarray, length: int) -> np.ndarray:
        """Return run ids, shared by the suffixes in a group whose first ``length`` symbols match."""
        return np.cumsum(self._common < length)[self._ranks[suffix_indices]]


def _build_span_batch(
    contexts: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    non_empty = starts < ends
    packed = arrays.pack_by_key(
        contexts["shard"].to_numpy()[non_empty], starts[non_empty], ends[non_empty]
    )
    return pa.record_batch(list(packed), schema=SPAN_SCHEMA)


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _remove_spans(shard: _Shard, spans: pa.Table, row_type: pa.DataType) -> pa.Table:
    starts, ends = (
        arrays.unpack_binary(spans[name], np.int64)[0] for name in ("starts", "ends")
    )
    # Shift spans by their document index so that spans from adjacent texts don't merge.
    doc_indices = np.searchsorted(shard.bounds, starts, side="right") - 1
    starts, ends = _merge_spans(starts + doc_indices, ends + doc_indices)
    doc_offsets = shard.bounds + np.arange(len(shard.bounds))
    span_offsets = np.searchsorted(starts, doc_offsets)
    shift = np.repeat(doc_offsets[:-1], np.diff(span_offsets))
    starts, ends = starts - shift, ends - shift

    texts = shard.rows["text"].cast(pa.binary()).to_pylist()
    kept_bytes = [text or b"" for text in texts]
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        segments = [
            kept_bytes[row][a:b]
            for a, b in zip([0, *ends[row_spans]], [*starts[row_spans], None])
        ]
        texts[row] = "".join(
            segment.decode(errors="ignore") for segment in segments
        ).encode()
        kept_bytes[row] = b"".join(segments)
    removed_spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.table(
        {
            # Input timestamps carry the session time zone, but output must be labelled as UTC.
            "row": shard.rows["row"].combine_chunks().view(row_type),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "n_bytes": np.diff(shard.bounds),
            "kept_bytes": pa.array(kept_bytes, pa.binary()),
            "removed_spans": arrays.to_list_array(removed_spans, span_offsets),
        }
    )
