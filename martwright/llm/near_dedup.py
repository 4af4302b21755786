"""Near-duplicate document detection with SuperMinHash, LSH banding, verification and union-find.

1. Documents with identical shingle sets are deduplicated, then hashed into one bucket per band.
2. A bucket's minimum id is its *hub*, and the buckets that share a hub form a *neighbourhood*. This
   co-locates candidates without enumerating pairs, and shuffles a text once per hub, not per band.
3. A task compares the full shingle sets in a neighbourhood and emits at most one edge per document.
   A large neighbourhood is split into blocks with the hub replicated to each, which is enough to
   connect a large group of near duplicates.
4. If a split neighbourhood still spans several components, documents that share too few shingles
   with other components to have another edge are pruned. The rest are compared in block pairs.

Bucket size is not capped, so every pair that shares a band and meets the similarity threshold ends
up in the same group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm import arrays
from martwright.llm.components import EDGE_SCHEMA, connected_components
from martwright.llm.frames import Batches, map_batches, unique_column_name
from martwright.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from martwright.operators.joins import lookup
from martwright.session import materialize, materialize_with_checks, repartition_by_keys

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
EDGES_PER_BATCH = 50_000


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    32 bands of 4 rows miss about five pairs in a million at exactly 75 percent, and fewer above.
    ``block_shingles`` controls task size and does not affect the results.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    block_shingles: int = 250_000


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Documents are linked if their shingle sets have a Jaccard similarity of ``min_percent`` or more.
    ``component_id`` is the minimum id in the connected component, and that document is kept.

    Null, empty and blank texts never match; long texts are not truncated. A row with a null id is
    excluded from matching and kept, with a null component. Rows with the same id each produce an
    output row and share their edges. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sketches = materialize(
        map_batches(texts, partial(_compute_sketches, settings), SKETCH_SCHEMA)
    )
    comparable = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    canonical_ids = comparable.groupBy("digest").agg(
        F.min("doc_id").alias("component_id")
    )
    labelled = materialize(
        lookup(comparable, canonical_ids, "digest", "inner").drop("digest")
    )
    is_canonical = F.col("doc_id") == F.col("component_id")

    members, (has_multiple_blocks,) = materialize_with_checks(
        _build_neighbourhoods(labelled.filter(is_canonical), settings),
        F.col("n_blocks") > 1,
    )
    candidates = materialize(
        texts.join(members.select("doc_id"), "doc_id", "left_semi")
    )
    duplicate_edges = labelled.filter(~is_canonical).select("doc_id", "component_id")
    components = connected_components(
        _verify_candidates(_assign_blocks(members), candidates, settings).union(
            duplicate_edges
        )
    )
    if (
        has_multiple_blocks
        and not (
            split_members := _filter_split_neighbourhoods(members, components)
        ).isEmpty()
    ):
        unresolved = _find_unresolved_members(split_members, candidates, settings)
        edges = materialize(
            _verify_candidates(
                _build_block_pairs(unresolved, settings), candidates, settings
            )
        )
        if not edges.isEmpty():
            components = connected_components(components.union(edges))

    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return _with_component(
        sketches.select("doc_id", "n_shingles"), components
    ).withColumn("kept", is_kept)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Drop near duplicates, keeping the document with the minimum id in each group unchanged."""
    dropped_id_col = unique_column_name(docs, "dropped_id")
    duplicates = find_near_duplicate_groups(docs, settings).filter(~F.col("kept"))
    duplicates = duplicates.select(F.col("doc_id").alias(dropped_id_col))
    return docs.join(duplicates, F.col("doc_id") == F.col(dropped_id_col), "left_anti")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(rows, components, "doc_id")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _block_count(
    n_shingles: Column, n_documents: Column, settings: NearDuplicateSettings
) -> Column:
    return F.least(F.ceil(n_shingles / settings.block_shingles), n_documents)


def _build_neighbourhoods(
    sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return one row per hub and member, hub included, with the neighbourhood's ``n_blocks``."""
    entries = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("end")
    )
    shared_buckets = id_ranges.filter(F.col("hub") < F.col("end")).drop("end")
    members = materialize(
        lookup(entries, shared_buckets, "bucket", "inner").drop("bucket").distinct()
    )
    n_blocks = _block_count(F.sum("n_shingles"), F.count("*") - 1, settings)
    return lookup(
        members, members.groupBy("hub").agg(n_blocks.alias("n_blocks")), "hub"
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each member to one block of its neighbourhood, and replicate the hub to every block."""
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    assigned_block = F.array(F.pmod(F.xxhash64("hub", "doc_id"), F.col("n_blocks")))
    tiles = F.when(F.col("doc_id") == F.col("hub"), all_blocks).otherwise(
        assigned_block
    )
    return members.select(
        "hub", "doc_id", F.col("doc_id").alias("component_id"), tiles.alias("tiles")
    )


def _filter_split_neighbourhoods(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of neighbourhoods that span multiple blocks and multiple components."""
    labelled = materialize(
        _with_component(members.filter(F.col("n_blocks") > 1), components)
    )
    spans_components = (F.min("component_id") < F.max("component_id")).alias(
        "is_divided"
    )
    hubs = labelled.groupBy("hub").agg(spans_components).filter("is_divided")
    return materialize(lookup(labelled, hubs, "hub", "left_semi"))


def _find_unresolved_members(
    members: DataFrame, candidates: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the members that could still link to another component, with a ``bloc`` group key.

    Members with the same ``bloc`` need not be compared. The key is the component id, or null for
    members that share too few shingles to match any set at least as large as their own.
    """
    texts = candidates.join(
        members.select("doc_id", "component_id").distinct(), "doc_id"
    )
    component_shingles = map_batches(
        texts,
        partial(_emit_component_shingles, settings),
        "component_id bigint, shingle bigint",
    )
    component_shingles = component_shingles.distinct()
    shingle_frequencies = component_shingles.groupBy("shingle").agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("holders")
    )
    # A component's shared shingle count is its total minus the shingles unique to it.
    shared_counts = (
        component_shingles.select("component_id", F.lit(1).alias("change"))
        .union(
            shingle_frequencies.filter("holders = 1").select("component_id", F.lit(-1))
        )
        .groupBy("component_id")
        .agg(F.sum("change").alias("n_shared"))
    )
    n_shared = F.col("n_shared")
    threshold = settings.min_percent * F.col("n_shingles")
    group_key = F.when(
        (100 + settings.min_percent) * n_shared >= 2 * threshold, F.col("component_id")
    )
    unresolved = lookup(members, shared_counts, "component_id").filter(
        100 * n_shared >= threshold
    )
    return materialize(unresolved.withColumn("bloc", group_key))


def _build_block_pairs(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Assign members to tiles (block pairs) for pairwise comparison within each neighbourhood.

    Any two members share a tile unless both are in the main (largest) ``bloc`` group. The other
    groups fill the first blocks, and only those blocks are paired with every block.
    """
    group_sizes = members.groupBy("hub", "bloc").agg(
        F.sum("n_shingles").alias("shingles"), F.count("*").alias("documents")
    )
    totals = group_sizes.groupBy("hub").agg(
        F.max(F.struct("shingles", "documents", "bloc")).alias("main"),
        F.sum("shingles").alias("shingles"),
        F.sum("documents").alias("documents"),
    )
    main_group = F.col("main")
    other_totals = [
        F.col(name) - main_group[name] for name in ("shingles", "documents")
    ]
    layout = totals.select(
        "hub",
        main_group["bloc"].alias("main_bloc"),
        _block_count(main_group["shingles"], main_group["documents"], settings).alias(
            "n_main"
        ),
        _block_count(*other_totals, settings).alias("n_others"),
    ).filter("n_others > 0")

    n_main = F.col("n_main")
    n_others = F.col("n_others")
    doc_hash = F.xxhash64("doc_id")
    in_main = F.col("bloc").eqNullSafe(F.col("main_bloc"))
    n_blocks = n_main + n_others
    block_id = F.when(in_main, n_others + F.pmod(doc_hash, n_main)).otherwise(
        F.pmod(doc_hash, n_others)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_main, n_others).otherwise(n_blocks) - 1
    )
    tiles = F.transform(
        paired_blocks,
        lambda other_id: F.least(block_id, other_id) * n_blocks
        + F.greatest(block_id, other_id),
    )
    members_with_layout = lookup(members, layout, "hub", "inner")
    return members_with_layout.select(
        "hub", "doc_id", "component_id", tiles.alias("tiles")
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Repartition texts by hub and tile, and emit edges between components with similar texts."""
    tiles = assignments.join(texts, "doc_id").select(
        "hub", F.explode("tiles").alias("tile"), "component_id", "text"
    )
    partitioned = repartition_by_keys(tiles, "hub", "tile").sortWithinPartitions(
        "hub", "tile", "component_id"
    )
    return map_batches(partitioned, partial(_link_tiles, settings), EDGE_SCHEMA)


def _compute_sketches(settings: NearDuplicateSettings, batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(shingle_sets, settings.bands * settings.band_rows),
            settings.bands,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": list(map(len, shingle_sets)),
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "buckets": arrays.to_list_array(
                    band_keys.ravel(), np.arange(len(batch) + 1) * settings.bands
                ),
            }
        )


def _emit_component_shingles(
    settings: NearDuplicateSettings, batches: Batches
) -> Batches:
    for batch in arrays.slice_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], settings.shingle_words)
        component_ids = np.repeat(
            batch["component_id"].to_numpy(), list(map(len, shingle_sets))
        )
        pairs = pa.table(
            {
                "component_id": component_ids,
                "shingle": np.concatenate(shingle_sets).view("i8"),
            }
        )
        yield from pairs.group_by(pairs.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def _link_tiles(settings: NearDuplicateSettings, batches: Batches) -> Batches:
    def iter_rows() -> Iterator[tuple]:
        for batch in arrays.slice_batches(batches):
            keys = [
                batch[name].to_numpy().tolist()
                for name in ("hub", "tile", "component_id")
            ]
            yield from zip(
                *keys, build_shingle_sets(batch["text"], settings.shingle_words)
            )

    def iter_edges() -> Iterator[tuple[int, int]]:
        for _, tile_rows in groupby(iter_rows(), itemgetter(0, 1)):
            _, _, labels, shingle_sets = zip(*tile_rows)
            yield from link_similar_labels(
                np.array(labels), shingle_sets, settings.min_percent
            )

    edges = iter_edges()
    while edge_batch := list(islice(edges, EDGES_PER_BATCH)):
        yield pa.record_batch(list(np.array(edge_batch).T), ["doc_id", "component_id"])


def link_similar_labels(
    labels: np.ndarray, shingle_sets: tuple[np.ndarray, ...], min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield an edge from each label to the first label connected to it through similar sets.

    Self-loops are omitted. The traversal intersects each visited set with all unvisited sets in one
    vectorised step, skipping pairs already ruled out by their sizes and shared shingle counts.
    """
    sizes = np.array(list(map(len, shingle_sets)))
    codes = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    is_shared = np.bincount(codes)[codes] > 1
    codes, offsets = (
        codes[is_shared],
        arrays.counts_to_offsets(is_shared)[arrays.counts_to_offsets(sizes)],
    )
    shared_counts = np.diff(offsets)
    in_pivot = np.zeros(len(is_shared), dtype=bool)

    def is_similar(pivot: int, others: np.ndarray) -> np.ndarray:
        thresholds = min_percent * (sizes[pivot] + sizes[others])
        is_match = (100 + min_percent) * np.minimum(
            shared_counts[pivot], shared_counts[others]
        ) >= thresholds
        if len(candidates := others[is_match]):
            pivot_codes = codes[offsets[pivot] : offsets[pivot + 1]]
            in_pivot[pivot_codes] = True
            hits = in_pivot[
                codes[
                    arrays.concat_ranges(offsets[candidates], shared_counts[candidates])
                ]
            ]
            in_pivot[pivot_codes] = False
            intersection_sizes = np.add.reduceat(
                hits,
                arrays.counts_to_offsets(shared_counts[candidates])[:-1],
                dtype=np.int64,
            )
            is_match[is_match] = (100 + min_percent) * intersection_sizes >= thresholds[
                is_match
            ]
        return is_match

    unvisited = np.flatnonzero(
        (100 * shared_counts >= min_percent * sizes) & (shared_counts > 0)
    )
    while len(unvisited) > 1:
        root, stack, unvisited = labels[unvisited[0]], [unvisited[0]], unvisited[1:]
        while stack and len(unvisited):
            pivot = stack.pop()
            is_connected = is_similar(pivot, unvisited) | (
                labels[unvisited] == labels[pivot]
            )
            yield from (
                (label, root) for label in set(labels[unvisited[is_connected]]) - {root}
            )
            stack.extend(unvisited[is_connected])
            unvisited = unvisited[~is_connected]
