"""Build a shard's suffix array by bucket-pointer refinement (Schürmann and Stoye, 2005).

Suffixes are first bucketed by their leading q-gram, and each has a pointer to its bucket. A bucket with a common
prefix of length d is refined by sorting its suffixes on the bucket pointers of the suffixes d positions later.
Pointers are updated in place, so later buckets are sorted on progressively finer keys and often need only one pass.
"""

import numpy as np

from deedwatch.llm.arrays import chunk_slices, concat_ranges, run_bounds

# Adjacent buckets are refined in batches of about this many suffixes so that they fit in the CPU cache.
_REFINE_BATCH_SIZE = 2**15


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix offsets, sorted by at least the first `depth` symbols. Requires fewer than 2**31 `symbols`."""
    if not len(symbols):
        return np.empty(0, np.int32)
    order, bounds, q = _q_gram_buckets(symbols, depth)
    buckets = _Buckets(order, bounds, q)
    starts, sizes = bounds[:-1], np.diff(bounds)
    for batch in chunk_slices(sizes, _REFINE_BATCH_SIZE):
        pending = starts[batch], sizes[batch]
        while len(pending[0]):
            pending = buckets.refine(*pending, depth)
    return buckets.order


def _q_gram_buckets(
    symbols: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Sort by the longest q-gram that packs into 64 bits with a position. Return the order, bucket bounds and q."""
    # Ranks start at 1. Zero pads q-grams that extend past the end of the input and must sort before every symbol.
    ranks = np.cumsum(np.bincount(symbols) > 0).astype(np.uint64)
    symbol_bits = max(int(ranks[-1]).bit_length(), 1)
    position_bits = len(symbols).bit_length()
    q = min((64 - position_bits) // symbol_bits, depth, len(symbols))
    dense_ranks = ranks[symbols]
    keys = np.zeros(len(symbols), np.uint64)
    for offset in range(q):
        keys <<= symbol_bits
        keys[: len(keys) - offset] |= dense_ranks[offset:]
    keys <<= position_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    return (
        (keys & (2**position_bits - 1)).astype(np.int32),
        run_bounds(keys >> position_bits),
        q,
    )


class _Buckets:
    """Partially sorted suffixes. Each bucket is a contiguous range of `order`, identified by its start index."""

    def __init__(self, order: np.ndarray, bounds: np.ndarray, q: int):
        self.order = order
        self._shared = np.full(len(order), q, np.int32)
        self._pointer = np.empty(len(order) + q, np.int32)
        self._pointer[order] = np.repeat(bounds[:-1].astype(np.int32), np.diff(bounds))
        # A q-gram may extend past the end of the input. Negative sentinels make the shorter suffix sort first.
        self._pointer[len(order) :] = -1 - np.arange(q)

    def refine(
        self, starts: np.ndarray, sizes: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split the given buckets that are not yet sorted to `depth`, and return the sub-bucket starts and sizes."""
        is_unsorted = (sizes > 1) & (self._shared[starts] < depth)
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        indices = concat_ranges(starts, sizes)
        prefix_lengths = np.repeat(self._shared[starts], sizes)
        suffixes = self.order[indices]
        next_pointers = self._pointer[suffixes + prefix_lengths]

        keys = np.repeat(starts << 32, sizes) + next_pointers
        sort_order = np.argsort(keys, kind="stable")
        bounds = run_bounds(keys[sort_order])
        heads = bounds[:-1]
        sizes = np.diff(bounds)
        suffixes = suffixes[sort_order]

        self._shared[indices[heads]] = np.minimum(
            prefix_lengths[heads] + self._shared[next_pointers[sort_order[heads]]],
            depth,
        )
        self.order[indices] = suffixes
        self._pointer[suffixes] = np.repeat(indices[heads], sizes)
        return indices[heads], sizes
