"""Stream modes and a runner that commits micro-batches to the store exactly once."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deedwatch.domain import GENERATION, POLL_INTERVAL_SECONDS
from deedwatch.session import settings
from deedwatch.sources.store import CommitConflict, Store, Transaction
from deedwatch.sources.workspace import passing_stages
from deedwatch.streaming.inbox import Inbox


@dataclass(frozen=True)
class Replay:
    """Backfill mode: process all unconsumed rows in at least `batches` batches, then finalise the results."""

    batches: int = 3
    interval = None


@dataclass(frozen=True)
class Follow:
    """Poll for new rows every `interval` until stopped. If it is None, run once without finalising the results."""

    interval: timedelta | None = timedelta(seconds=POLL_INTERVAL_SECONDS)
    batches = 1


StreamMode = Replay | Follow


class Stream:
    """A streaming query that reads a store's tables and checkpoints its progress in the same store."""

    def __init__(self, store: Store, name: str, arrivals: StreamMode):
        self.store, self._arrivals = store, arrivals
        self._name = f"{name}-{store.marks.get(GENERATION, 0)}"
        self._position = f"{self._name}.batch"
        self._inboxes: list[Inbox] = []

    def begin_with(
        self,
        setup: Callable[[Transaction], None] = lambda transaction: None,
        **schemas: str,
    ) -> None:
        """On the first run only, call `setup` and initialise an empty table for each entry in `schemas`."""
        if self._position not in self.store.marks:
            with passing_stages(
                self.store.spark
            ), self.store.transaction() as transaction:
                setup(transaction)
                for name, schema in schemas.items():
                    transaction.clear(name, schema)
                transaction.mark(self._position, -1)

    def read(
        self, table: str, order_by: str, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Read an append-only table as a stream. Rows found in the same poll are batched in `order_by` order."""
        self._inboxes.append(Inbox(self.store, self._name, table, order_by, columns))
        return self._inboxes[-1].rows()

    def run(
        self,
        stream_df: DataFrame,
        apply_batch: Callable[[Transaction, DataFrame], None],
    ) -> None:
        """Call `apply_batch` on each micro-batch of `stream_df`, in one transaction per batch.

        The batch ID is committed atomically with the batch's changes. Spark replays a batch if it stopped before
        checkpointing it; by then the batch is either fully committed, and is skipped, or not committed at all. If
        another job commits to the same tables first, the batch is retried.
        """
        store = self.store
        interval = self._arrivals.interval

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            store.refresh()
            while batch_id > store.marks.get(self._position, -1):
                with passing_stages(store.spark), suppress(
                    CommitConflict
                ), store.transaction() as transaction:
                    apply_batch(transaction, batch_df)
                    transaction.mark(self._position, batch_id)

        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{store.root}/streams/{self._name}/checkpoint"
        )
        with settings(
            store.spark,
            {"spark.sql.streaming.pollingDelay": "2s" if interval else "50ms"},
        ):
            query = writer.foreachBatch(commit_batch).start()
        try:
            self._drain(query)
            while True:
                store.refresh()
                for inbox in self._inboxes:
                    inbox.cut_news(self._arrivals.batches)
                self._drain(query)
                if not interval or query.awaitTermination(interval.total_seconds()):
                    return
        finally:
            query.stop()

    def _drain(self, query: StreamingQuery) -> None:
        query.processAllAvailable()
        while sum(inbox.hand_over_next() for inbox in self._inboxes):
            query.processAllAvailable()
