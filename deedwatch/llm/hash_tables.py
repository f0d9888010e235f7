"""Lookup tables from hashes to counts, written by tasks as sorted arrays and memory-mapped by readers.

Each shard is an Arrow file in a shared folder. The leading bits of a hash select a bucket of a few adjacent
entries, and only the next 32 bits are stored, giving a false positive rate of about one in a billion lookups at
any table size. There are few distinct rows of counts, so they are dictionary-encoded and each key stores only a row
index. An entry takes six or seven bytes, with no count approximated or pruned.
"""

from dataclasses import dataclass, field
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

from deedwatch.llm.arrays import representative_indices, mix, lengths_to_offsets
from deedwatch.llm.hash_counts import Counts, distinct_keys, shard_ranges

_KEYS_PER_CELL = 8


class _Shard(NamedTuple):
    """The arrays in one shard file. `layout` holds the number of low hash bits dropped and the first bucket's index."""

    layout: np.ndarray
    cell_bounds: np.ndarray
    remainders: np.ndarray
    row_of_key: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, row_indices: np.ndarray, rows: np.ndarray, n_shards: int
    ) -> "_Shard":
        n_dropped_bits = max(
            32 - (len(keys) * n_shards // _KEYS_PER_CELL).bit_length(), 0
        )
        buckets = (keys >> n_dropped_bits >> 32).view(np.int64)
        first_bucket = buckets[0] if len(buckets) else 0
        return cls(
            np.array([n_dropped_bits, first_bucket]),
            lengths_to_offsets(np.bincount(buckets - first_bucket)).astype(np.uint32),
            (keys >> n_dropped_bits).astype(np.uint32),
            row_indices.astype(np.min_scalar_type(len(rows))),
            rows.ravel(),
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each key's bucket, and return the matches' positions in `keys` and their row indices."""
        n_dropped_bits, first_bucket = self.layout.tolist()
        buckets = (keys >> n_dropped_bits >> 32).view(np.int64) - first_bucket
        query_remainders = (keys >> n_dropped_bits).astype(np.uint32)
        positions, ends = self.cell_bounds.take(
            [buckets, buckets + 1], mode="clip"
        ).astype(np.int64)
        for bit in reversed(range(int((ends - positions).max()).bit_length())):
            probes = positions + 2**bit
            positions = np.where(
                (probes < ends)
                & (self.remainders.take(probes, mode="clip") <= query_remainders),
                probes,
                positions,
            )
        found = np.flatnonzero(positions < ends)
        found = found[self.remainders.take(positions[found]) == query_remainders[found]]
        return found, self.row_of_key.take(positions[found])


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a file system and path."""
    if uri.startswith("file:"):
        return LocalFileSystem(use_mmap=True), "/" + uri.removeprefix("file:").lstrip(
            "/"
        )
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@dataclass
class HashTable:
    """Maps each key to `width` integers. `folder` is a full URI; only mounted folders can be memory-mapped."""

    folder: str
    n_shards: int
    width: int
    _mapped: dict[int, _Shard] = field(default_factory=dict, repr=False, compare=False)

    @property
    def is_mounted(self) -> bool:
        return self.folder.startswith("file:")

    def write_shard(self, shard: int, counts: Counts) -> tuple[np.ndarray, np.ndarray]:
        """Write a shard, and return its distinct rows and the number of keys per row.

        Data goes to a temporary file that is renamed on completion, so failed or duplicate task attempts are safe.
        """
        row_hashes = np.zeros(len(counts.keys), np.uint64)
        for column in counts.values:
            row_hashes = mix(row_hashes) + np.rint(column).astype(np.uint64)
        row_indices, unique_hashes = pd.factorize(row_hashes)
        representatives = representative_indices(row_indices, len(unique_hashes))
        rows = np.rint(
            np.stack([column[representatives] for column in counts.values], axis=1)
        ).astype(np.int64)

        arrays = _Shard.of(counts.keys, row_indices, rows, self.n_shards)._asdict()
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(array)], array)
                for name, array in arrays.items()
            }
        )
        fs, path = _resolve_uri(self._file(shard))
        fs.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid4().hex}.draft"
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(temp_path, path)
        return rows, np.bincount(row_indices)

    def find(self, keys: np.ndarray, n_columns: int | None = None) -> np.ndarray:
        """Look up each key's row, optionally limited to the first `n_columns`. Missing keys return zeros."""
        keys, inverse = distinct_keys(keys)
        result = np.zeros((len(keys), n_columns or self.width), np.int64)
        for shard, key_slice in shard_ranges(keys, self.n_shards):
            shard_data = self._shard(shard)
            found, row_indices = shard_data.find(keys[key_slice])
            result[key_slice][found] = shard_data.rows.reshape(-1, self.width).take(
                row_indices, axis=0
            )[:, :n_columns]
        return result.take(inverse, axis=0)

    def _file(self, shard: int) -> str:
        return f"{self.folder}/{shard:06}.arrow"

    def _shard(self, shard: int) -> _Shard:
        if shard in self._mapped:
            return self._mapped[shard]
        fs, path = _resolve_uri(self._file(shard))
        with fs.open_input_file(path) as source:
            shard_data = _Shard(
                *(
                    column.values.to_numpy()
                    for column in pa.ipc.open_file(source).get_batch(0).columns
                )
            )
        # Cache only memory-mapped shards: unlike shards read into memory, they need no memory of their own.
        if self.is_mounted:
            self._mapped[shard] = shard_data
        return shard_data
