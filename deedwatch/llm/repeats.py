"""Shard a corpus so that identical text windows are co-located and each shard can be searched independently.

Searching every document against every shard's index would take quadratic time. Instead, windows are partitioned by
their *anchor* (minimizer), the minimum hash over their shorter substrings. The anchor depends only on the window's
content, so identical windows have identical anchors. Adjacent windows usually share an anchor and are grouped into
one *passage*. A passage whose anchor occurs only once contains no repeats and is filtered out before the shuffle; in
most corpora this eliminates most of the text.

Duplicate passages are aggregated into one row with a count. To keep skew from overloading a shard, hot anchors (those
with many distinct passages, as in boilerplate) are split using progressively longer anchors, up to the full window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.llm.arrays import (
    TextBuffer,
    Words,
    mix,
    lengths_to_offsets,
    owners,
    concat_ranges,
    to_struct_lists,
    run_bounds,
    text_chunk_slices,
    window_hashes,
)
from deedwatch.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    group_by_shard,
    select_keyed_texts,
    compute_partition_count,
    staging,
    text_or_empty,
    with_arrow_columns,
)
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.sources.workspace import materialise, ship_library

_LOCATION_SCHEMA = "row_id long, text_hash long, start long, anchor long"
_PASSAGE_SCHEMA = f"{_LOCATION_SCHEMA}, text binary"
_SPANS_TYPE = "array<struct<start long, end long>>"
_PASSAGE_KEY = ["anchor", "passage_hash"]

# Hashing allocates several integers per input byte. This batch size keeps them in the CPU cache.
_HASH_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class RepeatSearch:
    """Configuration for finding every sequence of `window` symbols from `alphabet` that occurs more than once.

    `in_shard` takes a shard's distinct passages, their occurrence counts and the window size. It returns the start
    and end offsets of spans that together cover exactly the repeated windows.
    """

    alphabet: type[TextBuffer] | type[Words]
    in_shard: Callable[
        [TextBuffer | Words, np.ndarray, int], tuple[np.ndarray, np.ndarray]
    ]
    window: int
    shard_bytes: int
    max_passages_per_anchor: int

    def __post_init__(self):
        if min(self.window, self.shard_bytes, self.max_passages_per_anchor) < 1:
            raise ValueError("The window and the limits of a shard must be positive")


def remove_repeats(
    docs: DataFrame, search: RepeatSearch, size_col: str, output_col: str
) -> DataFrame:
    """Add `size_col` (symbol count), `removed` (maximal spans), `n_removed` and `output_col` (remaining bytes)."""
    ship_library(docs.sparkSession)
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    with staging(docs.sparkSession) as persist:
        passages = _split_hot_anchors(_find_shared_passages(texts, search), search)
        occurrences = passages.select(*ROW_KEY, "start", *_PASSAGE_KEY)
        matches = skewed_lookup_join(
            occurrences,
            materialise(_find_repeated_spans(passages, search)),
            _PASSAGE_KEY,
            "inner",
        )
        span = F.struct(
            *(
                (F.col("start") + F.col("span")[field]).alias(field)
                for field in ("start", "end")
            )
        )
        spans = (
            matches.withColumn("span", F.explode("spans"))
            .groupBy(*ROW_KEY)
            .agg(F.collect_set(span).alias("removed"))
        )
        docs_with_spans = join_on_row_key(docs, persist(spans))
    schema = (
        f"{size_col} long, removed {_SPANS_TYPE}, n_removed long, {output_col} binary"
    )
    inputs = text_or_empty().cast("binary"), F.coalesce("removed", F.array())
    return with_arrow_columns(
        docs_with_spans, partial(_remove_spans, search), schema, *inputs
    )


def _initial_slack(search: RepeatSearch) -> int:
    """Return the window length minus the initial anchor length. Longer anchors recur less but are more numerous."""
    return 2 * search.window // 3


def _find_shared_passages(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the passages whose anchor occurs more than once. Anchors are counted before any text is extracted."""
    locations = materialise(
        texts.mapInArrow(
            partial(_locate_passages, search),
            f"{_LOCATION_SCHEMA}, length long, recurs boolean",
        )
    )
    shared_anchors = (
        locations.groupBy("anchor")
        .agg(F.sum(1 + F.col("recurs").cast("int")).alias("n"))
        .filter("n > 1")
    )
    candidates = skewed_lookup_join(
        locations, materialise(shared_anchors.select("anchor")), ["anchor"], "left_semi"
    )
    locations_by_text = candidates.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "length", "anchor")).alias("places")
    )
    return _stored(
        texts.join(materialise(locations_by_text), ROW_KEY).mapInArrow(
            partial(_extract_passages, search), _PASSAGE_SCHEMA
        )
    )


def _stored(passages: DataFrame) -> DataFrame:
    return materialise(
        passages.withColumns(
            {"passage_hash": F.xxhash64("text"), "size": F.length("text")}
        )
    )


def _split_hot_anchors(passages: DataFrame, search: RepeatSearch) -> DataFrame:
    """Re-key the windows of hot anchors with longer anchors, until none is hot or anchors span the full window."""
    balanced = passages.limit(0)
    slack = _initial_slack(search)
    while slack:
        passage_counts = (
            passages.select(_PASSAGE_KEY).distinct().groupBy("anchor").count()
        )
        hot_anchors = materialise(
            passage_counts.filter(
                F.col("count") > search.max_passages_per_anchor
            ).select("anchor")
        )
        if hot_anchors.isEmpty():
            break
        slack //= 4
        balanced = balanced.unionByName(
            skewed_lookup_join(passages, hot_anchors, ["anchor"], "left_anti")
        )
        skewed = skewed_lookup_join(passages, hot_anchors, ["anchor"], "left_semi")
        passages = _stored(
            skewed.mapInArrow(
                partial(_reanchor_passages, search, slack), _PASSAGE_SCHEMA
            )
        )
    return balanced.unionByName(passages)


def _find_repeated_spans(passages: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return the repeated `spans` of each distinct passage, omitting passages that have none."""

    def search_shard(shard: pa.Table) -> pa.Table:
        symbols = search.alphabet(shard["text"].combine_chunks())
        matches = search.in_shard(symbols, shard["count"].to_numpy(), search.window)
        spans = _group_spans_by_text(
            symbols.bounds, *_merge_spans(symbols.bounds, *matches)
        )
        return shard.select(_PASSAGE_KEY).append_column("spans", spans)

    total_bytes = (
        passages.select(*_PASSAGE_KEY, "size")
        .distinct()
        .agg(F.zeroifnull(F.sum("size")))
        .first()[0]
    )
    shard_id = F.pmod(
        F.hash("anchor"),
        compute_partition_count(passages.sparkSession, total_bytes, search.shard_bytes),
    )
    shards = group_by_shard(
        passages.groupBy(*_PASSAGE_KEY, "text").count().withColumn("shard", shard_id)
    )
    passage_spans = shards.applyInArrow(
        search_shard, f"anchor long, passage_hash long, spans {_SPANS_TYPE}"
    )
    return passage_spans.filter(F.size("spans") > 0)


def _compute_anchors(
    symbols: TextBuffer | Words, window: int, slack: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each passage's text index, along with its `start` in that text, `anchor`, `length` and `recurs`.

    `recurs` is true if the anchor occurs again within the passage, which may then contain an internal repeat.
    """
    hashes = anchors = mix(window_hashes(symbols.codes(), window - slack)).view(
        np.int64
    )
    covered = 1
    while covered <= slack:
        step = min(covered, slack + 1 - covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step

    # Group consecutive windows by anchor. Windows that cross a text boundary form separate runs and are dropped.
    text_ends = np.maximum(symbols.bounds[1:] - window + 1, symbols.bounds[:-1])
    runs = np.union1d(
        run_bounds(anchors), np.minimum(np.r_[symbols.bounds, text_ends], len(anchors))
    )
    text_idx = np.searchsorted(symbols.bounds, runs[:-1], "right") - 1
    n_windows = np.where(runs[:-1] < text_ends[text_idx], np.diff(runs), 0)
    anchor_entries = np.flatnonzero(hashes[slack:] == anchors)
    recurs = np.searchsorted(anchor_entries, runs[1:]) > np.searchsorted(
        anchor_entries, runs[:-1], "right"
    )

    # Periodic text has the same anchor throughout, so split long runs into passages of bounded length.
    n_passages = (n_windows + window - 1) // window
    run_idx = np.repeat(np.arange(len(text_idx)), n_passages)
    offset_in_run = window * concat_ranges(0, n_passages)
    return text_idx[run_idx], {
        "start": runs[run_idx] + offset_in_run - symbols.bounds[text_idx[run_idx]],
        "anchor": anchors[runs[run_idx]],
        "length": np.minimum(n_windows[run_idx] - offset_in_run, window) + window - 1,
        "recurs": recurs[run_idx],
    }


def _iter_symbol_chunks(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in batches:
        for rows in text_chunk_slices(batch["text"], _HASH_BATCH_BYTES):
            yield batch[rows], search.alphabet(batch["text"][rows])


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({name: batch[name].take(rows) for name in ROW_KEY} | columns)


def _locate_passages(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts, symbols in _iter_symbol_chunks(search, batches):
        rows, locations = _compute_anchors(
            symbols, search.window, _initial_slack(search)
        )
        yield _build_keyed_batch(texts, rows, **locations)


def _extract_passages(
    search: RepeatSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts, symbols in _iter_symbol_chunks(search, batches):
        rows = owners(texts["places"].offsets.to_numpy())
        start, length, anchor = (
            field.to_numpy() for field in texts["places"].flatten().flatten()
        )
        yield _build_keyed_batch(
            texts,
            rows,
            start=start,
            anchor=anchor,
            text=symbols.cut(symbols.bounds[rows] + start, length),
        )


def _reanchor_passages(
    search: RepeatSearch, slack: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for passages, symbols in _iter_symbol_chunks(search, batches):
        rows, locations = _compute_anchors(symbols, search.window, slack)
        text = symbols.cut(
            symbols.bounds[rows] + locations["start"], locations["length"]
        )
        start = passages["start"].to_numpy()[rows] + locations["start"]
        yield _build_keyed_batch(
            passages, rows, start=start, anchor=locations["anchor"], text=text
        )


def _merge_spans(
    bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        np.diff(np.searchsorted(bounds, starts, "right")) > 0
    )
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _group_spans_by_text(
    bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    list_offsets = np.searchsorted(starts, bounds)
    text_starts = bounds[owners(list_offsets)]
    return to_struct_lists(
        list_offsets, start=starts - text_starts, end=ends - text_starts
    )


def _remove_spans(search: RepeatSearch, texts: pa.Array, spans: pa.Array) -> list:
    symbols = search.alphabet(texts)
    text_starts = symbols.bounds[owners(spans.offsets.to_numpy())]
    starts, ends = _merge_spans(
        symbols.bounds,
        *(text_starts + field.to_numpy() for field in spans.flatten().flatten()),
    )
    n_removed = np.diff(
        lengths_to_offsets(ends - starts)[np.searchsorted(starts, symbols.bounds)]
    )
    removed_spans = _group_spans_by_text(symbols.bounds, starts, ends)
    return [
        np.diff(symbols.bounds),
        removed_spans,
        n_removed,
        symbols.without(starts, ends),
    ]
