"""Remove duplicate byte sequences from a corpus using one suffix array per shard.

`repeats` partitions the text so that identical sequences land in the same shard. `suffix_sort` builds each shard's
suffix array by bucket-pointer refinement. Occurrences of a repeated window are adjacent in it (Lee et al., 2022).
"""

import numpy as np
from pyspark.sql import DataFrame

from deedwatch.llm.arrays import TextBuffer, concat_ranges
from deedwatch.llm.repeats import RepeatSearch, remove_repeats
from deedwatch.llm.suffix_sort import build_suffix_array


def without_repeated_bytes(
    docs: DataFrame,
    *,
    window: int = 200,
    shard_bytes: int = 2_000_000,
    max_passages_per_anchor: int = 2000,
) -> DataFrame:
    """Remove every sequence of `window` UTF-8 bytes that occurs more than once, within or across documents.

    Occurrences may overlap but never cross document boundaries. All are removed, including the first, and repeats are
    detected on the original input. Adds `n_bytes`, `removed` (`start` and `end` of each maximal span), `n_removed`
    and `kept_bytes`, which is binary because a span may end mid-character. Nothing is removed from texts shorter than
    `window` bytes, including empty and null texts. See the package docstring for other edge cases.

    `shard_bytes` and `max_passages_per_anchor` bound per-task memory and do not affect the result.
    """
    search = RepeatSearch(
        TextBuffer, _find_repeated_windows, window, shard_bytes, max_passages_per_anchor
    )
    return remove_repeats(docs, search, "n_bytes", "kept_bytes")


def _find_repeated_windows(
    passages: TextBuffer, n_copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    # Known occurrence count of the window starting at each byte, capped at 2; 0 if it crosses a passage boundary.
    n_windows = np.diff(passages.bounds) - window + 1
    occurrences = np.zeros(len(passages.data), np.uint8)
    occurrences[concat_ranges(passages.bounds[:-1], n_windows)] = np.repeat(
        np.minimum(n_copies, 2), n_windows
    )

    suffix_array = build_suffix_array(passages.data, window)
    starts = suffix_array[occurrences[suffix_array] > 0]
    adjacent_pairs = np.stack([starts[:-1], starts[1:]])
    for offset in reversed(range(0, window, 8)):
        left, right = passages.numbers_at(adjacent_pairs + offset, window - offset)
        adjacent_pairs = adjacent_pairs.compress(left == right, axis=1)
    occurrences[adjacent_pairs] = 2

    repeat_starts = np.flatnonzero(occurrences == 2)
    return repeat_starts, repeat_starts + window
