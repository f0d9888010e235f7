"""Shuffle hashes from all text blocks to their shards, and return each block the shards' results for its hashes.

A block sends one run per hash range. With millions of shards, a run would hold a single hash and its overhead would far
exceed its payload. Fan-out is therefore capped at a few hundred runs per sender: beyond that many shards, relays merge
the runs of a wide range and repartition them into narrower ones. One hop handles a few gigabytes of text, two handle
over a terabyte, and three handle hundreds of terabytes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.llm.arrays import find_in_sorted, run_bounds
from deedwatch.llm.corpus import group_by_shard, compute_partition_count
from deedwatch.llm.hash_counts import Counts, shard_ranges
from deedwatch.sources.workspace import materialise, ship_library

RUNS_SCHEMA = "shard int, sender long, run binary"
_REPLIES_SCHEMA = "sender long, run binary"

MAX_FAN_OUT = 512

# Target text size and maximum row count per block.
BLOCK_BYTES, MAX_BLOCK_ROWS = 5 * 2**20, 2**12


@dataclass(frozen=True)
class Exchange:
    """A multi-hop shuffle. `splits` holds the number of hash ranges at each hop; the last is the shard count."""

    splits: tuple[int, ...]

    @classmethod
    def to(cls, n_shards: int) -> "Exchange":
        n_hops = max(math.ceil(math.log(n_shards, MAX_FAN_OUT)), 1)
        return cls(
            tuple(round(n_shards ** (hop / n_hops)) for hop in range(1, n_hops + 1))
        )

    def runs(self, counts: Counts, sender: int = 0) -> pa.RecordBatch:
        """Serialise a task's counts into one `RUNS_SCHEMA` row per non-empty hash range of the first hop."""
        shard_slices = dict(shard_ranges(counts.keys, self.splits[0]))
        runs = pa.array(
            [counts.part(rows).packed() for rows in shard_slices.values()], pa.binary()
        )
        shards = np.array([*shard_slices], np.int32)
        senders = np.full(len(runs), sender)
        return pa.record_batch({"shard": shards, "sender": senders, "run": runs})

    def delivered(self, runs: DataFrame) -> DataFrame:
        """Repartition the counts through the remaining hops so that each run belongs to a single shard."""
        return (
            runs
            if len(self.splits) == 1
            else self._onward.delivered(self._forwarded(self._with_relay(runs)))
        )

    def answered(
        self, runs: DataFrame, respond: Callable[[int, Counts], Counts]
    ) -> DataFrame:
        """Call `respond` on each shard's summed counts, and reply to each run's `sender` with its matching keys."""

        def reply_from_shard(
            shard_key: tuple[pa.Scalar, ...], requests: pa.Table
        ) -> pa.Table:
            return _build_replies(
                requests, respond(shard_key[0].as_py(), Counts.merged(requests["run"]))
            )

        def relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
            return _build_replies(requests, Counts.united(replies["run"]))

        if len(self.splits) == 1:
            return materialise(
                group_by_shard(runs).applyInArrow(reply_from_shard, _REPLIES_SCHEMA)
            )
        requests_df = materialise(self._with_relay(runs))
        replies_df = self._onward.answered(self._forwarded(requests_df), respond)
        return materialise(
            requests_df.groupBy("relay")
            .cogroup(replies_df.groupBy("sender"))
            .applyInArrow(relay_replies, _REPLIES_SCHEMA)
        )

    @property
    def _onward(self) -> "Exchange":
        return Exchange(self.splits[1:])

    def _with_relay(self, runs: DataFrame) -> DataFrame:
        """Assign each run to a relay. A range has one relay per shard, so each receives about one shard's data."""
        relays_per_range = math.ceil(self.splits[-1] / self.splits[0])
        return runs.withColumn(
            "relay",
            F.col("shard") * relays_per_range
            + F.pmod(F.xxhash64("sender", "run"), relays_per_range),
        )

    def _forwarded(self, runs: DataFrame) -> DataFrame:
        def forward_runs(
            relay_key: tuple[pa.Scalar, ...], received: pa.Table
        ) -> pa.Table:
            return pa.table(
                self._onward.runs(Counts.merged(received["run"]), relay_key[0].as_py())
            )

        return runs.groupBy("relay").applyInArrow(forward_runs, RUNS_SCHEMA)


def _build_replies(requests: pa.Table, counts: Counts) -> pa.Table:
    requested_keys = (Counts.unpacked(run).keys for run in requests["run"])
    runs = [
        counts.part(find_in_sorted(counts.keys, keys)[1]).packed()
        for keys in requested_keys
    ]
    return pa.table({"sender": requests["sender"], "run": runs})


class TextBlocks:
    """Materialised rows with a `text` and a unique `node` ID, grouped into about `count` blocks of consecutive IDs."""

    def __init__(self, texts: DataFrame):
        ship_library(texts.sparkSession)
        # Sorting by hash mixes long and short texts, so blocks with equal row counts are similar in size.
        extra_columns = {
            "node": F.monotonically_increasing_id(),
            "bytes": F.octet_length("text") + 1,
        }
        indexed_df = materialise(
            texts.sortWithinPartitions(F.xxhash64("text")).withColumns(extra_columns)
        )
        n_rows, n_bytes = indexed_df.agg(
            F.count("*"), F.zeroifnull(F.sum("bytes"))
        ).first()
        self.count = compute_partition_count(texts.sparkSession, n_bytes, BLOCK_BYTES)
        rows_per_block = min(max(n_rows // self.count, 1), MAX_BLOCK_ROWS)
        self.rows = indexed_df.withColumn("block", F.expr(f"node div {rows_per_block}"))

    def ask(
        self,
        exchange: Exchange,
        build_request: Callable[[pa.RecordBatch], Counts],
        respond: Callable[[int, Counts], Counts],
    ) -> DataFrame:
        """Send each block's request to the shards and return the replies.

        The text is not shuffled, so a block that spans several batches sends several partial requests.
        """

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, end in pairwise(
                    run_bounds(block_ids := batch["block"].to_numpy())
                ):
                    yield exchange.runs(
                        build_request(batch[start:end]), block_ids[start]
                    )

        return exchange.answered(
            self.rows.mapInArrow(send_requests, RUNS_SCHEMA), respond
        )

    def apply(
        self,
        replies: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's rows with its replies and apply `func` to them."""
        cogrouped = self.rows.groupBy("block").cogroup(replies.groupBy("sender"))
        return cogrouped.applyInArrow(
            lambda rows, block_replies: func(
                pa.concat_batches(rows.to_batches()), block_replies
            ),
            schema,
        )
