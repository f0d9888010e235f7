"""Remove duplicate word sequences from a corpus using one FM-index per shard.

`repeats` partitions the text so that identical sequences land in the same shard. Each shard is indexed, and its
passages are queried by backward search. A match is a repeat if its matching statistic is at least the window size.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.llm.arrays import Words, concat_ranges
from deedwatch.llm.fm_index import FMIndex
from deedwatch.llm.repeats import RepeatSearch, remove_repeats


def without_repeated_words(
    docs: DataFrame,
    *,
    window: int = 35,
    shard_bytes: int = 6 * 2**20,
    max_passages_per_anchor: int = 2000
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Words are split on whitespace and compared exactly. All occurrences are removed, including the first, and repeats
    are detected on the original input. Adds `n_words`, `removed` (`start` and `end` of each maximal span, in words),
    `n_removed` and `kept_text`, which preserves the whitespace around removed spans. Nothing is removed from texts
    shorter than `window` words, including empty and null texts. See the package docstring for other edge cases.

    `shard_bytes` and `max_passages_per_anchor` bound per-task memory and do not affect the result.
    """
    search = RepeatSearch(
        Words, _find_long_matches, window, shard_bytes, max_passages_per_anchor
    )
    deduplicated = remove_repeats(docs, search, "n_words", "kept_text")
    return deduplicated.withColumn("kept_text", F.col("kept_text").cast("string"))


def _find_long_matches(
    passages: Words, n_copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    symbols = passages.spellings().dictionary_encode().indices.to_numpy() + 1
    index = FMIndex(symbols, passages.bounds)
    # Every passage matches itself in the index. The self-match only counts if the passage has duplicates.
    min_count = np.where(n_copies > 1, 1, 2)

    # The match at the end of a passage resolves every window it covers, which is usually all of them.
    starts = passages.bounds[:-1]
    ends = passages.bounds[1:]
    lengths = index.matching_statistics(symbols, starts, ends, min_count)

    n_unresolved = ends - starts - np.maximum(lengths, window)
    unresolved_ends = concat_ranges(starts + window, n_unresolved)
    lengths = np.r_[
        lengths,
        index.matching_statistics(
            symbols,
            unresolved_ends - window,
            unresolved_ends,
            np.repeat(min_count, n_unresolved),
        ),
    ]
    ends = np.r_[ends, unresolved_ends]
    is_repeat = lengths >= window
    return ends[is_repeat] - lengths[is_repeat], ends[is_repeat]
