"""Tokenise documents and pack them into training sequences using best-fit decreasing (Ding et al., 2024).

A document longer than a sequence is first split into full-length chunks. The remainder, like any shorter document,
is kept as a single chunk. Each task packs its own documents in pools of millions of tokens. Pools of that size leave
almost no unused capacity, so no tokens need to be shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from deedwatch.llm.arrays import (
    TextBuffer,
    Words,
    byte_mask,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    text_chunk_slices,
)
from deedwatch.llm.corpus import text_or_empty
from deedwatch.operators.sizing import estimate_size_bytes
from deedwatch.sources.workspace import ship_library

TOKEN_DTYPE = np.dtype("<u4")
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"

# Smaller partitions are coalesced, since each would end with a partially filled sequence.
_MIN_PARTITION_BYTES = 4 * 2**20
_MAX_PARTITIONS = 2**31 - 1

_ENCODE_BATCH_BYTES = 4 * 2**20
_MAX_CACHED_WORDS = 600_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 2048,
    by_word: bool = False,
    pool_tokens: int = 8_000_000,
) -> DataFrame:
    """Return one row per document chunk, with its position in the document, sequence assignment and token ids.

    The columns are `doc_id`, `start` and `length` (within the document's `doc_tokens`), `sequence_id` (unique, not
    consecutive), `offset` (within that sequence) and `ids` (little-endian uint32). Every document ends with `end_id`,
    so an empty or null text is one token. Duplicate rows are each packed, null ids are preserved, other columns
    are ignored, and empty input gives empty output. Chunks of equal length are placed in `doc_id` order.

    `tokenizer_file` is a `tokenizers` file that every executor can read. Set `by_word` if the tokenizer drops
    whitespace and never merges a letter with the punctuation after it: each word is then encoded only once.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(tokenizer_file)
        n_sequences = 0
        encode = encoder.by_word if by_word else encoder.by_text
        sub_batches = (
            batch[rows]
            for batch in batches
            for rows in text_chunk_slices(batch["text"], _ENCODE_BATCH_BYTES)
        )
        encoded = (
            batch.set_column(
                2, "ids", _append_end_token(*encode(batch["text"]), end_id)
            )
            for batch in sub_batches
        )
        for pool in _iter_pools(encoded, pool_tokens * TOKEN_DTYPE.itemsize):
            chunks, n_pool_sequences = _pack_pool(
                pool, capacity, (pool["partition"][0].as_py() << 32) + n_sequences
            )
            n_sequences += n_pool_sequences
            yield chunks

    ship_library(docs.sparkSession)
    n_partitions = min(
        max(estimate_size_bytes(docs) // _MIN_PARTITION_BYTES, 1), _MAX_PARTITIONS
    )
    # Sort within partitions so that a retried task produces the same sequences.
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.coalesce(n_partitions).sortWithinPartitions("doc_id", "text")
    return sorted_texts.select(
        F.spark_partition_id().alias("partition"), "doc_id", "text"
    ).mapInArrow(pack_partition, _PIECES_SCHEMA)


def build_padded_sequences(
    chunks: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence from `pack_documents`: `sequence_id`, `n_tokens`, chunk `offsets` and `ids`.

    `ids` is padded to `capacity` unless the token count is a power of two, which can be batched without padding.
    """
    n_tokens = F.col("n_tokens")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded_length = (
        F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(capacity).cast("int")
    )
    padded_ids = F.rpad(
        ids,
        padded_length * TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        n_tokens,
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


class _OpenSequences:
    """Partially filled sequences indexed by free space, with a segment tree of counts for best-fit lookups."""

    def __init__(self, capacity: int):
        self._n_leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._n_leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence: int, free_space: int) -> None:
        self._with_room[free_space].append(sequence)
        self._count(free_space, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for `length` and return it with its free space, or None if nothing fits."""
        node = self._n_leaves + length
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._n_leaves:
            node = 2 * node if self._counts[2 * node] else 2 * node + 1
        free_space = node - self._n_leaves
        self._count(free_space, -1)
        return self._with_room[free_space].pop(), free_space

    def _count(self, free_space: int, delta: int) -> None:
        node = self._n_leaves + free_space
        while node:
            self._counts[node] += delta
            node //= 2


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based sequence index and its offset within that sequence."""
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    open_sequences = _OpenSequences(capacity)
    n_opened = 0
    longest_first = np.argsort(-lengths, kind="stable")
    for chunk_idx, length in zip(
        longest_first.tolist(), lengths[longest_first].tolist()
    ):
        sequence, free_space = open_sequences.take_tightest(length) or (
            n_opened,
            capacity,
        )
        n_opened = max(n_opened, sequence + 1)
        sequences[chunk_idx], offsets[chunk_idx] = sequence, capacity - free_space
        if free_space > length:
            open_sequences.put(sequence, free_space - length)
    return sequences, offsets


def _pack_pool(
    pool: pa.RecordBatch, capacity: int, first_sequence_id: int
) -> tuple[pa.RecordBatch, int]:
    """Pack a pool of encoded documents and return the chunks and the number of sequences used."""
    ids = TextBuffer(pool["ids"])
    doc_tokens = np.diff(ids.bounds) // TOKEN_DTYPE.itemsize
    n_chunks = (doc_tokens + capacity - 1) // capacity
    doc_idx = np.repeat(np.arange(len(pool)), n_chunks)
    starts = capacity * concat_ranges(0, n_chunks)
    lengths = np.minimum(doc_tokens[doc_idx] - starts, capacity)
    sequences, offsets = best_fit_decreasing(lengths, capacity)
    chunks = {
        "doc_id": pool["doc_id"].take(doc_idx),
        "start": starts,
        "length": lengths,
        "doc_tokens": doc_tokens[doc_idx],
        "sequence_id": first_sequence_id + sequences,
        "offset": offsets,
        "ids": to_binary_array(
            ids.data, lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize
        ),
    }
    return pa.record_batch(chunks), int(sequences.max()) + 1


def _iter_pools(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(buffered.nbytes for buffered in buffer) >= target_bytes:
            pool, buffer = pa.concat_batches(buffer), []
            yield pool
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _append_end_token(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> pa.Array:
    return to_binary_array(
        np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
    )


class _Encoder:
    """Encodes texts as a flat array of token ids plus the offsets of each text in it."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {}

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encoded(texts.to_pylist())

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data = TextBuffer(texts).data
        punctuation_idx = (
            np.flatnonzero(
                byte_mask(data[:-1], ascii_letters.encode())
                & byte_mask(data[1:], b".,:;!?")
            )
            + 1
        )
        words = Words(texts, breaks=punctuation_idx)
        dict_encoded = words.spellings().dictionary_encode()
        word_tokens = TextBuffer(
            self._of_words(
                dict_encoded.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
            )
        )
        word_idx = dict_encoded.indices.to_numpy()
        bounds = word_tokens.bounds // TOKEN_DTYPE.itemsize
        lengths = np.diff(bounds)[word_idx]
        return (
            word_tokens.data.view(TOKEN_DTYPE)[
                concat_ranges(bounds[word_idx], lengths)
            ],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _of_words(self, words: np.ndarray) -> pa.Array:
        encodings = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(encodings) if ids is None]
        ids, bounds = self._encoded(words[cache_misses].tolist())
        for i, (start, end) in zip(cache_misses, pairwise(bounds.tolist())):
            encodings[i] = ids[start:end].tobytes()
        # Frequent words are seen early, so the cache needs no eviction once it is full.
        self._remembered.update(
            (words[i], encodings[i])
            for i in cache_misses[: _MAX_CACHED_WORDS - len(self._remembered)]
        )
        return pa.array(encodings, pa.binary())

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_file: str) -> _Encoder:
    """Return the worker process's cached encoder, so that later tasks reuse its tokenizer and word cache."""
    return _Encoder(tokenizer_file)
