"""Incrementally ingest the feed into the ledger and the documents.

A sequence number can be redelivered arbitrarily late, so deduplication state cannot be bounded by a watermark.
Events are deduplicated against the ledger instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.operators.events import (
    deduplicate_deliveries,
    deduplicate_page_events,
    filter_new_events,
    extract_page_events,
)
from deedwatch.operators.joins import filter_to_batch_range
from deedwatch.plans.documents.layout import with_bucketed_documents
from deedwatch.plans.feed.ingest import (
    decode_and_quarantine_pages,
    quarantine_deliveries,
    record_events,
)
from deedwatch.sources.store import Store, Transaction
from deedwatch.streaming.runner import StreamMode, Replay, Stream


def _ingest_deliveries(transaction: Transaction, deliveries: DataFrame) -> None:
    quarantine_deliveries(transaction, deliveries)
    min_seq, max_seq, last_delivery_id = deliveries.agg(
        F.min("seq"), F.max("seq"), F.max("delivery_id")
    ).first()
    ledger = transaction.store.read("event_ledger").filter(
        F.col("seq").between(min_seq, max_seq)
    )
    record_events(
        transaction,
        filter_new_events(deduplicate_deliveries(deliveries), ledger),
        F.col("received_at"),
    )
    if last_delivery_id is not None:
        transaction.mark("feed_position", last_delivery_id)


def feed_sync_stream(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    arrivals: StreamMode = Replay()
) -> DataFrame:
    """Stream deliveries into the ledger and the documents, and return the final documents.

    Late events are appended to the ledger but never revert a document, and duplicates are ignored. Each document
    is timestamped with its event's arrival time. The last ingested delivery ID is stored in the `feed_position`
    mark, which is committed atomically with the tables.
    """
    store = with_bucketed_documents(Store(spark, data_dir, store_dir))
    stream = Stream(store, "feed_sync", arrivals)
    stream.run(stream.read("feed_events", "delivery_id"), _ingest_deliveries)
    return store.read("unit_documents")


def _append_pages(transaction: Transaction, pages: DataFrame) -> None:
    events = extract_page_events(decode_and_quarantine_pages(transaction, pages))
    ledger = filter_to_batch_range(
        transaction.store.read("event_ledger"), events, "seq"
    )
    appended = transaction.append(
        "event_ledger", filter_new_events(deduplicate_page_events(events), ledger)
    ).result()
    transaction.append("ledger_origins", appended.select("seq", "page_id"))


def stream_ledger_append(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    arrivals: StreamMode = Replay()
) -> DataFrame:
    """Decode incoming raw pages and append the first occurrence of each sequence number to the ledger.

    `ledger_origins` records each event's source page. Returns the appended events with their page IDs.
    """
    store = Store(spark, data_dir, store_dir)
    stream = Stream(store, "ledger_append", arrivals)
    stream.begin_with(ledger_origins="seq bigint, page_id bigint")
    stream.run(stream.read("feed_pages", "page_id"), _append_pages)
    return store.read("event_ledger").join(store.read("ledger_origins"), "seq")
