"""Word shingling and SuperMinHash signatures (Ertl, 2017), vectorized over a batch of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm import arrays

FRACTION_BITS = 48
EMPTY_SLOT = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``width`` words has one shingle; a null
    text or one without words has none.
    """
    words = arrays.split_words(pc.ascii_lower(texts))
    # Zero padding stops shingles from spanning texts, and completes a short text's only shingle.
    offsets = arrays.counts_to_offsets(words.counts + width)
    hashes = np.zeros(offsets[-1] + width, np.uint64)
    word_hashes = arrays.hash_values(words.distinct)[words.codes]
    hashes[arrays.concat_ranges(offsets[:-1], words.counts)] = word_hashes
    shingles = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        shingles += hashes[step : step + len(shingles)]
        shingles *= arrays.GOLDEN_GAMMA
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = [
        np.sort(shingles[start : start + count])
        for start, count in zip(offsets, counts)
    ]
    return [values[arrays.find_run_offsets(values)[:-1]] for values in sorted_shingles]


def compute_signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``size`` slots for each set.

    The fraction of matching slots in two signatures estimates the sets' Jaccard similarity.

    Each element seeds its own Fisher-Yates shuffle of the slots and draws a value between j and
    j + 1 for the slot of rank j. One element is thus unlikely to be the minimum of several slots,
    which gives lower variance than MinHash. A set exits early once all its slots are filled, since
    later ranks only produce larger values; a long text needs just one rank. All slots of an empty
    set remain ``EMPTY_SLOT``.
    """
    signatures = np.full((len(sets), size), EMPTY_SLOT)
    seeds = np.concatenate(sets)
    set_ids = arrays.counts_to_segment_ids(
        np.array([len(elements) for elements in sets])
    )
    permutations = offsets = None
    for rank in range(size):
        seeds = seeds + arrays.GOLDEN_GAMMA
        draws = arrays.mix64(seeds)
        swap_indices = rank + (((draws & 0xFFFFFFFF) * (size - rank)) >> 32).view(
            np.int64
        )
        slots = permutations[offsets + swap_indices] if rank else swap_indices
        candidates = (draws >> (64 - FRACTION_BITS)) | (rank << FRACTION_BITS)
        np.minimum.at(signatures.ravel(), set_ids * size + slots, candidates)
        is_active = (signatures.max(axis=1) == EMPTY_SLOT)[set_ids]
        if not is_active.any():
            break
        seeds = seeds[is_active]
        set_ids = set_ids[is_active]
        swap_indices = swap_indices[is_active]
        if rank:
            offsets = offsets[is_active]
        else:
            # Only elements of small sets remain active, so only their permutations are stored.
            permutations = np.tile(
                np.arange(size, dtype=np.min_scalar_type(size - 1)), len(seeds)
            )
            offsets = np.arange(len(seeds)) * size
        permutations[offsets + swap_indices] = permutations[offsets + rank]
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band's index and values into one signed 64-bit key per signature and band."""
    banded = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(banded.shape[2]):
        keys = arrays.mix64(keys * arrays.GOLDEN_GAMMA + banded[:, :, row])
    return keys.view(np.int64)
