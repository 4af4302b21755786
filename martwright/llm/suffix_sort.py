"""Hash-based suffix sorting, the task-local step of passage deduplication.

Binary search over polynomial prefix hashes finds the longest common prefix (LCP) of two suffixes,
so a comparison is logarithmic in their length. The result of a mergesort using that comparison is
verified against the actual symbols, and retried with another base if a hash collision corrupted it.
"""

from collections.abc import Iterable

import numpy as np

from martwright.llm.arrays import mix64

HASH_BASES = tuple(mix64(np.arange(1, 17, dtype=np.uint64)) | 1)


def sort_suffixes(
    suffixes: np.ndarray, group_offsets: np.ndarray, bases: Iterable[int] = HASH_BASES
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes within each group and return the suffix array and the LCP array.

    ``suffixes`` has one zero-padded row of symbols per suffix. The sort is stable. Each LCP value
    is relative to the previous entry, and is -1 for the first entry of a group.
    """
    terminated = np.pad(suffixes, ((0, 0), (0, 1)))
    for base in bases:
        order = _mergesort(HashedSuffixes(terminated, base), group_offsets)
        lcp = _compute_verified_lcp(terminated, order, group_offsets)
        if lcp is not None:
            return order, lcp
    raise RuntimeError("The suffixes' hashes collide under every base.")


class HashedSuffixes:
    """Zero-terminated rows of symbols with precomputed prefix hashes."""

    def __init__(self, symbols: np.ndarray, base: int):
        self._width = symbols.shape[1]
        powers = np.cumprod(np.full(self._width - 1, base, np.uint64))
        hashes = np.zeros(symbols.shape, np.uint64)
        np.cumsum(symbols[:, :-1] * powers, axis=1, out=hashes[:, 1:])
        self._hashes = hashes.ravel()
        self._symbols = symbols.ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix with matching hashes for each pair of rows."""
        left_start = left * self._width
        right_start = right * self._width
        max_length = self._width - 1
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(max_length.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_length)
            is_match = (
                self._hashes[left_start + candidate]
                == self._hashes[right_start + candidate]
            )
            lcp = np.where(is_match, candidate, lcp)
        return lcp

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of rows: negative if ``left`` sorts first, zero if equal, else positive."""
        lcp = self.common_extension(left, right)
        left_symbols = self._symbols[left * self._width + lcp].astype(np.int32)
        return left_symbols - self._symbols[right * self._width + lcp]


def _mergesort(suffixes: HashedSuffixes, group_offsets: np.ndarray) -> np.ndarray:
    """Mergesort all groups at once, offsetting each entry by its rank in the run it merges with."""
    sizes = np.diff(group_offsets)
    order = np.arange(group_offsets[-1])
    slots = order.copy()
    group_start = np.repeat(group_offsets[:-1], sizes)
    group_size = np.repeat(sizes, sizes)
    run_length = 1
    while (unsorted := group_size > run_length).any():
        slots = slots[unsorted]
        group_start = group_start[unsorted]
        group_size = group_size[unsorted]
        position = slots - group_start
        entries = order[slots]
        pair_start = position - position % (2 * run_length)
        is_right_run = (position & run_length) > 0
        other_start = np.where(is_right_run, pair_start, pair_start + run_length)
        low = np.zeros_like(position)
        high = np.clip(group_size - other_start, 0, run_length)
        other_start += group_start
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            sign = suffixes.compare(
                order[other_start[active] + middle], entries[active]
            )
            other_precedes = (sign < 0) | ((sign == 0) & is_right_run[active])
            low[active[other_precedes]] = middle[other_precedes] + 1
            high[active[~other_precedes]] = middle[~other_precedes]
        order[group_start + pair_start + position % run_length + low] = entries
        run_length *= 2
    return order


def _compute_verified_lcp(
    symbols: np.ndarray, order: np.ndarray, group_offsets: np.ndarray
) -> np.ndarray | None:
    """Return the exact LCP array, or None if ``order`` is not a correctly sorted permutation."""
    previous = symbols[order[:-1]]
    current = symbols[order[1:]]
    differs = previous != current
    differs[:, -1] = True
    first_mismatch = differs.argmax(axis=1)
    pairs = np.arange(len(previous))
    lcp = np.concatenate([[-1], first_mismatch])
    lcp[group_offsets[:-1]] = -1
    is_sorted = (previous[pairs, first_mismatch] <= current[pairs, first_mismatch]) | (
        lcp[1:] < 0
    )
    return lcp if is_sorted.all() and np.bincount(order).max() == 1 else None
