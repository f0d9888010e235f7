"""A compressed full-text index of one shard (Ferragina and Manzini, 2000), with vectorised search over many texts."""

import numpy as np

from deedwatch.llm.arrays import lengths_to_offsets
from deedwatch.llm.suffix_sort import build_suffix_array


class WaveletTree:
    """Answers rank queries (occurrences of a symbol before a position) without storing the original sequence.

    Each node splits its symbol range at the frequency-weighted median and stores one bit per occurrence.
    Frequent symbols therefore sit near the root, keeping the bits per symbol close to the entropy. A node's ID is
    the first symbol of its right subtree; 0 denotes a leaf.
    """

    def __init__(self, sequence: np.ndarray):
        self.n_below = lengths_to_offsets(np.bincount(sequence, minlength=2))
        n_symbols = len(self.n_below) - 1
        self._first_bit = np.zeros(n_symbols, np.int64)
        self._children = np.zeros(2 * n_symbols, np.int32)

        low, high = np.array([0]), np.array([n_symbols])
        nodes, levels = self._nodes(low, high), []
        self._root = nodes[0]
        while len(nodes):
            sizes = self.n_below[high] - self.n_below[low]
            self._first_bit[nodes] = (
                sum(map(len, levels)) + lengths_to_offsets(sizes)[:-1]
            )
            levels.append(is_right := sequence >= np.repeat(nodes, sizes))
            low, high = np.r_[low, nodes], np.r_[nodes, high]
            self._children[np.r_[2 * nodes, 2 * nodes + 1]] = children = self._nodes(
                low, high
            )
            is_internal = children > 0
            partitioned = np.r_[
                sequence.compress(~is_right), sequence.compress(is_right)
            ]
            sequence = partitioned[
                np.repeat(is_internal, self.n_below[high] - self.n_below[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            nodes = children[is_internal]

        self.n_bits = sum(map(len, levels))
        padding = np.zeros(64 - self.n_bits % 64, bool)
        self._bits = np.packbits(
            np.concatenate([*levels, padding]), bitorder="little"
        ).view("<u8")
        self._ones_before_word = lengths_to_offsets(np.bitwise_count(self._bits))
        self._ones_before_node = self._ones_before(self._first_bit)

    def _nodes(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        median = np.searchsorted(
            self.n_below, (self.n_below[low] + self.n_below[high]) // 2
        )
        return np.where(high - low > 1, np.clip(median, low + 1, high - 1), 0)

    def _ones_before(self, bit_offsets: np.ndarray) -> np.ndarray:
        word_indices = bit_offsets >> 6
        low_mask = (1 << (bit_offsets & 63)).view(np.uint64) - 1
        return self._ones_before_word.take(word_indices) + np.bitwise_count(
            self._bits.take(word_indices) & low_mask
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before each position in its column of `positions`."""
        ranks = np.empty_like(positions)
        active = np.arange(len(symbols))
        nodes = np.full(len(symbols), self._root)
        while len(active):
            n_ones = self._ones_before(
                self._first_bit.take(nodes) + positions
            ) - self._ones_before_node.take(nodes)
            is_right = symbols >= nodes
            positions = np.where(is_right, n_ones, positions - n_ones)
            nodes = self._children.take(2 * nodes + is_right)
            if len(done := np.flatnonzero(nodes == 0)):
                ranks[:, active[done]] = positions[:, done]
                remaining = np.flatnonzero(nodes != 0)
                active = active[remaining]
                symbols = symbols[remaining]
                nodes = nodes[remaining]
                positions = positions.take(remaining, 1)
        return ranks


class FMIndex:
    """The Burrows-Wheeler transform of a set of texts in a wavelet tree. Symbols are positive; 0 terminates a text."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        terminated = np.insert(symbols, offsets[1:], 0)
        # No match is longer than the longest text, so suffixes only need to be sorted to that depth.
        self._tree = WaveletTree(
            terminated[
                build_suffix_array(terminated, int(np.diff(offsets).max()) + 1) - 1
            ]
        )

    def matching_statistics(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        min_count: np.ndarray,
    ) -> np.ndarray:
        """For each span of `query`, return the length of its longest suffix that occurs at least `min_count` times.

        Backward search tracks the suffix array interval of the current match and narrows it with each prepended
        symbol. Spans must be non-empty and contain no symbol greater than the largest in the index.
        """
        cumulative_counts = self._tree.n_below
        match_lengths = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [cumulative_counts[-1]]], len(ends), axis=1)
        length = 0
        while len(active):
            length += 1
            positions = ends[active] - length
            intervals = cumulative_counts[query[positions]] + self._tree.rank(
                query[positions], intervals
            )
            matched = intervals[1] - intervals[0] >= min_count[active]
            match_lengths[active[matched]] = length
            remaining = np.flatnonzero(matched & (positions > starts[active]))
            active = active[remaining]
            intervals = intervals.take(remaining, 1)
        return match_lengths
