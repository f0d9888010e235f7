"""Count hashed n-grams across a corpus while shuffling only a few bytes per n-gram.

One row per n-gram would shuffle several times the size of the text. Instead, each task pre-aggregates a block of text,
sorts the hashes, and emits one compressed row, a *run*, per shard of the hash range. An n-gram is shuffled once per
block regardless of its frequency, and each shard merges its runs in bounded batches however many it receives.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from deedwatch.llm.arrays import (
    representative_indices,
    argsort_hashes,
    owners,
    run_bounds,
)

_MERGE_BATCH_SIZE = 1_000_000


class Counts(NamedTuple):
    """Distinct unsigned 64-bit `keys` in ascending order, and `values` columns with one entry per key."""

    keys: np.ndarray
    values: list[np.ndarray]

    @classmethod
    def summed(cls, keys: np.ndarray, values: Iterable[np.ndarray]) -> "Counts":
        """Sum the values by key."""
        unique_keys, inverse = distinct_keys(keys)
        return cls(unique_keys, [np.bincount(inverse, column) for column in values])

    @classmethod
    def merged(cls, runs: Iterable[pa.BinaryScalar]) -> "Counts":
        """Merge one or more runs, summing the values by key."""

        def merge(parts: list[Counts]) -> Counts:
            keys, values = zip(*parts)
            return cls.summed(np.concatenate(keys), map(np.concatenate, zip(*values)))

        parts, n_pending_keys = [], 0
        for run in runs:
            if n_pending_keys > _MERGE_BATCH_SIZE:
                parts, n_pending_keys = [merge(parts)], 0
            parts.append(cls.unpacked(run))
            n_pending_keys += len(parts[-1].keys)
        return merge(parts)

    @classmethod
    def united(cls, runs: Iterable[pa.BinaryScalar]) -> "Counts":
        """Union one or more runs and deduplicate by key. Duplicate keys must have equal values, as in replies."""
        keys, values = zip(*map(cls.unpacked, runs))
        unique_keys, inverse = distinct_keys(np.concatenate(keys))
        representatives = representative_indices(inverse, len(unique_keys))
        return cls(
            unique_keys,
            [
                np.concatenate(column_chunks)[representatives]
                for column_chunks in zip(*values)
            ],
        )

    def packed(self) -> bytes:
        """Serialise to a compressed run: delta-encoded keys split into byte planes, then values in row-major order."""
        deltas = np.diff(self.keys, prepend=np.uint64(0)).astype("<u8", copy=False)
        byte_planes = deltas.view("u1").reshape(-1, 8).T
        rows = np.array(self.values, "<f8").T
        data = np.concatenate([byte_planes.ravel(), rows.ravel().view("u1")])
        return bytes([len(self.values)]) + zstandard.compress(data, 1)

    @classmethod
    def unpacked(cls, run: pa.BinaryScalar) -> "Counts":
        packed = run.as_py()
        n_columns = packed[0]
        data = np.frombuffer(zstandard.decompress(packed[1:]), "u1")
        byte_planes, rows = np.split(data, [len(data) // (1 + n_columns)])
        deltas = np.stack(byte_planes.reshape(8, -1), axis=1).view("<u8")
        return cls(
            np.cumsum(deltas), [*rows.view("<f8").reshape(len(deltas), n_columns).T]
        )

    def part(self, rows: slice | np.ndarray) -> "Counts":
        return Counts(self.keys[rows], [column[rows] for column in self.values])


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and the inverse indices that map `keys` to them."""
    order = argsort_hashes(keys)
    bounds = run_bounds(keys := keys.take(order))
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = owners(bounds)
    return keys.take(bounds[:-1]), inverse


def shard_ranges(keys: np.ndarray, n_shards: int) -> Iterator[tuple[int, slice]]:
    """Yield each non-empty shard's ID and its slice of the sorted `keys`. Shards split the hash range evenly."""
    shards = (keys >> 32) * np.uint64(n_shards) >> 32
    for start, end in pairwise(run_bounds(shards).tolist()):
        yield int(shards[start]), slice(start, end)
