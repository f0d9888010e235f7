"""Vectorized operations on text batches stored as flat byte or word arrays, avoiding per-element Python loops."""

from collections.abc import Iterator
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort an array of unsigned 64-bit hashes.

    Sorting the high bits with each index packed into the low bits is several times faster than a plain argsort,
    and leaves the hashes nearly sorted, so the final merge sort is cheap.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    approx_order = packed.view(np.int64)
    return approx_order.take(np.argsort(hashes.take(approx_order), kind="stable"))


def representative_indices(labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Return the index of one occurrence of each label in `range(n_labels)`."""
    indices = np.empty(n_labels, np.int64)
    indices[labels] = np.arange(len(labels))
    return indices


def find_in_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `targets` present in `sorted_values`, and the indices where they were found."""
    indices = np.searchsorted(sorted_values, targets)
    found = (
        sorted_values.take(indices, mode="clip") == targets
        if len(sorted_values)
        else np.zeros(targets.shape, bool)
    )
    return found, indices[found]


def chunk_slices(sizes: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices that split a sequence into chunks, each exceeding `chunk_size` by at most its last element."""
    for start, end in pairwise(
        run_bounds(lengths_to_offsets(sizes)[:-1] // chunk_size).tolist()
    ):
        yield slice(start, end)


def text_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts totalling about `chunk_bytes` each, to bound memory usage."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values + np.uint64(_GOLDEN_RATIO)
    for shift, multiplier in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def window_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` codes. Each pass combines two shorter windows, up to doubling the width."""
    hashes, current_width = codes, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        left_hashes = hashes[:-step] * np.uint64(
            pow(_GOLDEN_RATIO, current_width, 2**64)
        )
        left_hashes ^= left_hashes >> 29
        hashes = left_hashes + hashes[step:]
        current_width = current_width + step
    return hashes


def byte_mask(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that belong to `byte_set`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of `values`."""
    buffers = [
        None,
        pa.py_buffer((bounds * values.itemsize).astype(np.int64)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build an Arrow array with one list of structs per segment of `fields`."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), structs)


class TextBuffer:
    """A batch of texts in one contiguous byte buffer. Text i spans bytes `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def codes(self) -> np.ndarray:
        """Return each byte as a uint64."""
        return self.data.astype(np.uint64)

    def numbers_at(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to the first eight bytes of each span as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        strided_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract each byte span as a separate text."""
        return to_binary_array(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given spans removed. Spans must be sorted, disjoint and each within one text."""
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.bounds)
        ]
        return to_binary_array(self.data[keep_mask], self.bounds - removed_before)


class Words:
    """A batch of texts tokenized into one flat word sequence. Text i spans words `bounds[i]` to `bounds[i + 1]`.

    Word j spans bytes `starts[j]` to `ends[j]` of `text`. Words are split on `separators` and before each byte
    offset in `breaks`.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = WHITESPACE,
        breaks: np.ndarray | None = None,
    ):
        self.text = TextBuffer(texts)
        self._inside = ~byte_mask(self.text.data, separators)
        is_boundary = np.ones(len(self._inside) + 1, bool)
        is_boundary[1:-1] = ~(self._inside[1:] & self._inside[:-1])
        is_boundary[self.text.bounds] = True
        if breaks is not None:
            is_boundary[breaks] = True
        self.starts = np.flatnonzero(is_boundary[:-1] & self._inside)
        self.ends = np.flatnonzero(is_boundary[1:] & self._inside) + 1
        self.bounds = np.searchsorted(self.starts, self.text.bounds)

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Lowercase valid UTF-8 texts and split them on whitespace and ASCII punctuation."""
        return cls(pc.utf8_lower(texts), WHITESPACE + punctuation.encode())

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        return to_binary_array(
            self.text.data[self._inside], lengths_to_offsets(self.ends - self.starts)
        )

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash per word: the sum of its eight-byte blocks, each mixed with the remaining length."""
        lengths = self.ends - self.starts
        hashes = self._block_hashes(self.starts, lengths)
        if len(long_word_indices := np.flatnonzero(lengths > 8)):
            n_extra_blocks = (lengths[long_word_indices] - 1) // 8
            word_indices = np.repeat(long_word_indices, n_extra_blocks)
            block_offsets = 8 * concat_ranges(1, n_extra_blocks)
            extra_hashes = self._block_hashes(
                self.starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            )
            hashes[long_word_indices] += np.add.reduceat(
                extra_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
            )
        return hashes

    def _block_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix(
            self.text.numbers_at(starts, lengths) ^ mix(lengths.astype(np.uint64))
        )

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract each word span as a separate text, joining its words with single spaces."""
        words = self.spellings().take(concat_ranges(starts, lengths))
        return pc.binary_join(
            pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), words), b" "
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given word spans removed, preserving the surrounding whitespace."""
        return self.text.without(self.starts[starts], self.ends[ends - 1])
