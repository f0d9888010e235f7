"""Ingest feed pages and deliveries into the event ledger and unit documents."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import DEFAULT_NOW
from deedwatch.functions.times import timestamp_ntz_literal
from deedwatch.operators.documents import apply_events, get_latest_events
from deedwatch.operators.events import (
    decode_pages,
    deduplicate_deliveries,
    deduplicate_page_events,
    filter_new_events,
    extract_page_events,
    route,
)
from deedwatch.operators.joins import filter_to_batch_range
from deedwatch.plans.documents.layout import with_bucketed_documents
from deedwatch.sources.key_values import read_cursor, write_cursor
from deedwatch.sources.store import Store, Transaction
from deedwatch.sources.tables import EVENT_COLUMNS, get_column_names
from deedwatch.sources.workspace import materialise, passing_stages


class MissingSequenceNumberError(ValueError):
    """Raised by a strict append when a delivery has no sequence number."""


def record_events(
    transaction: Transaction, new_events: DataFrame, updated_at: Column
) -> None:
    """Append `new_events`, which must not be in the ledger yet, and upsert their units' documents."""
    appended_events = transaction.append("event_ledger", new_events).result()
    documents = transaction.store.read("unit_documents")
    changed_documents = apply_events(
        documents, get_latest_events(appended_events), updated_at
    )
    transaction.merge("unit_documents", changed_documents, ["unit_id"])


def quarantine_deliveries(transaction: Transaction, deliveries: DataFrame) -> None:
    """Quarantine deliveries with a null `seq` for inspection, since the ledger requires a sequence number."""
    transaction.insert_missing(
        "quarantined_deliveries", deliveries.filter("seq IS NULL"), ["delivery_id"]
    )


def decode_and_quarantine_pages(
    transaction: Transaction, pages: DataFrame
) -> DataFrame:
    """Decode raw pages once, quarantine unreadable pages and events with no `seq`, and return the decoded pages."""
    decoded_pages = materialise(decode_pages(pages), transaction.store.spark)
    unreadable_pages = decoded_pages.filter(~F.col("readable")).select(
        get_column_names("feed_pages")
    )
    events_without_seq = extract_page_events(decoded_pages).filter("seq IS NULL")
    transaction.insert_missing("quarantined_pages", unreadable_pages, ["page_id"])
    transaction.insert_missing(
        "quarantined_events", events_without_seq, ["page_id", "event_pos"]
    )
    return decoded_pages


def ingest_pages(
    transaction: Transaction, now: datetime, fill_gaps: bool = False
) -> int:
    """Ingest landed page events after the cursor, or all of them with `fill_gaps`, and return the new cursor.

    Pages processed by an earlier run are tracked in `pages_taken` and have no events after that run's cursor.
    They are skipped unless `fill_gaps` is set or the cursor has since been rewound. Pages may land in any order.
    """
    store = transaction.store
    cursor = read_cursor(store)
    pages = store.read("feed_pages")
    if (
        store.has("pages_taken")
        and cursor >= store.marks["pages_taken_up_to"]
        and not fill_gaps
    ):
        new_ids = transaction.insert_missing(
            "pages_taken", pages.select("page_id"), ["page_id"]
        ).result()
        pages = filter_to_batch_range(pages, new_ids, "page_id").join(
            new_ids, "page_id", "left_semi"
        )
    else:
        transaction.replace("pages_taken", pages.select("page_id"))
    decoded_pages = decode_and_quarantine_pages(transaction, pages)
    new_cursor = decoded_pages.agg(
        F.greatest(F.max("event.seq"), F.lit(cursor))
    ).first()[0]
    transaction.mark("pages_taken_up_to", new_cursor)
    if fill_gaps or new_cursor > cursor:
        seq_filter = F.lit(True) if fill_gaps else F.col("seq") > cursor
        _record_events_and_advance_cursor(
            transaction,
            deduplicate_page_events(extract_page_events(decoded_pages)),
            seq_filter,
            new_cursor,
            now,
        )
    return new_cursor


def ingest_deliveries(transaction: Transaction, now: datetime) -> None:
    """Ingest landed deliveries with a sequence number greater than the cursor."""
    cursor = read_cursor(transaction.store)
    deliveries = transaction.store.read("feed_events")
    quarantine_deliveries(transaction, deliveries)
    new_cursor = deliveries.agg(F.greatest(F.max("seq"), F.lit(cursor))).first()[0]
    if new_cursor > cursor:
        _record_events_and_advance_cursor(
            transaction,
            deduplicate_deliveries(deliveries.drop("received_at")),
            F.col("seq") > cursor,
            new_cursor,
            now,
        )


def _record_events_and_advance_cursor(
    transaction: Transaction,
    events: DataFrame,
    seq_filter: Column,
    new_cursor: int,
    now: datetime,
) -> None:
    write_cursor(transaction, new_cursor)
    # The ledger's max `seq` is normally below the filtered range, so file statistics let Spark skip the scan.
    ledger = transaction.store.read("event_ledger").filter(seq_filter)
    record_events(
        transaction,
        filter_new_events(events.filter(seq_filter).select(EVENT_COLUMNS), ledger),
        timestamp_ntz_literal(now),
    )


def feed_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    fill_gaps: bool = False,
) -> DataFrame:
    """Incrementally ingest landed feed pages, starting from the stored cursor.

    Appends new events to the ledger, applies each unit's latest event to its document, and advances the cursor to
    the highest sequence number seen. All three are committed atomically, so an interrupted or repeated run neither
    loses nor duplicates events. With `fill_gaps`, also backfills events up to the cursor that the ledger is missing.
    Returns all documents with the resulting `feed_cursor`.
    """
    store = with_bucketed_documents(Store(spark, data_dir, store_dir))
    with passing_stages(spark), store.transaction() as transaction:
        cursor = ingest_pages(transaction, now, fill_gaps)
    return store.read("unit_documents").withColumn(
        "feed_cursor", F.lit(cursor).cast("bigint")
    )


def feed_page_parse(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decode the raw feed pages into one typed row per event, including duplicates.

    Error responses and pages with malformed JSON are written to `quarantined_pages` with their body.
    """
    store = Store(spark, data_dir, store_dir)
    with store.transaction() as transaction:
        decoded_pages = decode_and_quarantine_pages(
            transaction, store.read("feed_pages")
        )
    return extract_page_events(decoded_pages)


def ledger_append(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Append landed deliveries to the ledger, deduplicating by sequence number (first write wins).

    Deliveries with a null `seq` go to `quarantined_deliveries`; with `strict` they fail the job before any write.
    Returns the full ledger, with `appended` flagging the rows added by this run.
    """
    store = Store(spark, data_dir, store_dir)
    deliveries = store.read("feed_events")
    ledger = store.read("event_ledger")
    if strict and (invalid_delivery := deliveries.filter("seq IS NULL").first()):
        raise MissingSequenceNumberError(
            f"Delivery {invalid_delivery.delivery_id} has no sequence number"
        )
    with store.transaction() as transaction:
        quarantine_deliveries(transaction, deliveries)
        new_events = filter_new_events(
            deduplicate_deliveries(deliveries.drop("received_at")).select(
                EVENT_COLUMNS
            ),
            ledger,
        )
        appended_events = transaction.append("event_ledger", new_events).result()
    return ledger.withColumn("appended", F.lit(False)).unionByName(
        appended_events.withColumn("appended", F.lit(True))
    )


def event_routing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split deliveries into those that can update a document and those that are ignored, recording the reason.

    Writes `applied_deliveries` and `ignored_deliveries`, and returns the routing decision for every delivery.
    """
    store = Store(spark, data_dir, store_dir)
    routed = route(store.read("feed_events"))
    with store.transaction() as transaction:
        transaction.replace(
            "applied_deliveries", routed.filter("routing = 'apply'").drop("routing")
        )
        transaction.replace(
            "ignored_deliveries",
            routed.filter("routing != 'apply'").drop("target_status"),
        )
    return routed.select("delivery_id", "seq", "unit_id", "routing", "target_status")
