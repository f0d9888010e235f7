"""Partition an ordered corpus into contiguous shards, minimising the size of the largest shard.

Identical texts form a group that is never split across shards. A distributed running sum assigns each group a byte
offset. A binary search then finds the smallest shard capacity at which greedy packing fits all groups. The search
only needs the group boundaries near the split points, so it reads a few pages of the sorted table, not all of it.
"""

from bisect import bisect_left, bisect_right
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.llm.corpus import staging, text_or_empty
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.running import (
    count_before,
    sum_before,
    with_running_aggregates,
)
from deedwatch.sources.workspace import materialise

# Corpus bytes covered by one page, which also bounds the number of groups per page.
PAGE_BYTES = 2**19
_PAGES_PER_READ = 32
_MAX_CACHED_GROUPS = 1_000_000


class _GroupBoundary(NamedTuple):
    """The start of a group, given as the number of bytes and rows that precede it."""

    offset: int
    rank: int


def stored_size() -> Column:
    """Return a document's size in a shard: its UTF-8 byte length plus one terminator byte."""
    return (F.octet_length(text_or_empty()) + 1).cast("long")


def with_shards(
    docs: DataFrame, n_shards: int, *, page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Add `shard`, in [0, `n_shards`), and `slot`, the document's gapless zero-based position within its shard.

    Groups are ordered by their lowest `doc_id` and then by text hash, and documents within a group by `doc_id`,
    nulls first. Null and empty texts form one group. Duplicate rows each get their own slot. If one group exceeds
    the average shard size, it determines the capacity and trailing shards may be empty. See the package docstring
    for other edge cases.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    with staging(docs.sparkSession) as persist:
        numbered_docs = persist(
            docs.drop("shard", "slot").select(
                F.struct("*").alias("document"),
                F.monotonically_increasing_id().alias("row_no"),
                F.col("doc_id").cast("long"),
                F.unhex(F.sha2(text_or_empty(), 256)).alias("group"),
                stored_size().alias("size"),
            )
        )
        row_offsets = materialise(_compute_offsets(numbered_docs.drop("document")))
        groups = row_offsets.filter("opens_group")
        total, max_group_size = groups.agg(
            F.zeroifnull(F.sum("group_size")), F.zeroifnull(F.max("group_size"))
        ).first()
        capacity, boundaries = _find_minimax_boundaries(
            _GroupBoundaryIndex(groups, total, page_bytes), max_group_size, n_shards
        )
        slots = persist(_assign_slots(row_offsets, boundaries, capacity, total))
    # Force a sort-merge join: the slots table grows with the corpus, so never broadcast it, even if it compresses well.
    return numbered_docs.join(slots.hint("merge"), "row_no").select(
        "document.*", "shard", "slot"
    )


def write_shards(docs: DataFrame, output_dir: str, n_shards: int) -> None:
    """Write the documents to a new `output_dir` as `shard=N` partitions whose file names sort in slot order."""
    sorted_docs = (
        with_shards(docs, n_shards)
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)


def _compute_offsets(df: DataFrame) -> DataFrame:
    groups = df.groupBy("group").agg(
        F.min(F.struct("doc_id", "row_no")).alias("first"),
        F.sum("size").alias("group_size"),
    )
    members = skewed_lookup_join(
        df, materialise(groups), ["group"], "inner"
    ).withColumns(
        {
            "first": F.col("first.doc_id"),
            "opens_group": F.col("first.row_no") == F.col("row_no"),
        }
    )
    sort_keys = ["first", "group", "doc_id", "row_no"]
    running_totals = with_running_aggregates(
        members,
        order_by=sort_keys,
        offset=sum_before(F.col("size")),
        rank=count_before(),
    )
    return running_totals.select(
        "row_no", "offset", "rank", "opens_group", "group_size"
    ).sortWithinPartitions("offset")


class _GroupBoundaryIndex:
    """A paged, cached lookup from a corpus byte offset to the start of the group that contains it."""

    def __init__(self, groups: DataFrame, total: int, page_bytes: int):
        self.total = total
        self._groups = groups
        self._page_bytes = page_bytes
        self._pages: set[int] = set()
        self._known: list[_GroupBoundary] = []

    def of_byte(self, offset: int, stride: int) -> _GroupBoundary:
        """Return the start of the group containing `offset`, prefetching pages for lookups `stride` bytes apart."""
        if offset // self._page_bytes not in self._pages:
            if len(self._known) > _MAX_CACHED_GROUPS:
                self._pages, self._known = set(), []
            self._read(
                {
                    prefetch_offset // self._page_bytes
                    for prefetch_offset in range(offset, self.total, stride)[
                        :_PAGES_PER_READ
                    ]
                }
            )
        return self._known[
            bisect_right(self._known, offset, key=lambda boundary: boundary.offset) - 1
        ]

    def _read(self, pages: set[int]) -> None:
        start = F.col("offset")
        end = F.col("offset") + F.col("group_size")
        page_filters = (
            (start < (page + 1) * self._page_bytes) & (end > page * self._page_bytes)
            for page in pages
        )
        rows = (
            self._groups.filter(reduce(or_, page_filters))
            .select(*_GroupBoundary._fields)
            .collect()
        )
        self._known = sorted({*self._known, *map(_GroupBoundary._make, rows)})
        self._pages |= pages


def _find_minimax_boundaries(
    index: _GroupBoundaryIndex, max_group_size: int, n_shards: int
) -> tuple[int, list[_GroupBoundary]]:
    """Return the minimum feasible shard capacity and the start of each shard at that capacity."""

    def pack_greedily(capacity: int) -> list[_GroupBoundary] | None:
        boundaries = [_GroupBoundary(0, 0)]
        while boundaries[-1].offset + capacity < index.total:
            if len(boundaries) == n_shards:
                return None
            boundaries.append(
                index.of_byte(boundaries[-1].offset + capacity, stride=capacity)
            )
        return boundaries

    # The average size plus the largest group is always feasible: every shard but the last holds at least the average.
    avg_shard_size = max((index.total + n_shards - 1) // n_shards, 1)
    capacities = range(
        max(avg_shard_size, max_group_size), avg_shard_size + max_group_size + 1
    )
    min_capacity = capacities[
        bisect_left(
            capacities, True, key=lambda capacity: pack_greedily(capacity) is not None
        )
    ]
    return min_capacity, pack_greedily(min_capacity)


def _assign_slots(
    row_offsets: DataFrame, boundaries: list[_GroupBoundary], capacity: int, total: int
) -> DataFrame:
    """Range-join rows to shards, using bins of `capacity` bytes as the join key. A shard overlaps at most two bins."""
    ends = [*(boundary.offset for boundary in boundaries[1:]), total]
    shards = row_offsets.sparkSession.createDataFrame(
        [
            (bin_id, shard, boundary.offset, end, boundary.rank)
            for shard, (boundary, end) in enumerate(zip(boundaries, ends))
            for bin_id in {boundary.offset // capacity, (end - 1) // capacity}
        ],
        "stretch long, shard int, start long, end long, first_rank long",
    )
    return (
        row_offsets.withColumn("stretch", F.expr(f"offset div {capacity}"))
        .join(F.broadcast(shards), "stretch")
        .filter((F.col("start") <= F.col("offset")) & (F.col("offset") < F.col("end")))
        .select("row_no", "shard", (F.col("rank") - F.col("first_rank")).alias("slot"))
    )
