"""Incrementally update documents and drift from fetch results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import DUE, NEW, SYNCED
from deedwatch.functions.strict_json import is_json_object
from deedwatch.operators.enrichment import attempt_outcome, apply_attempt_outcomes
from deedwatch.operators.joins import prefilter_if_large
from deedwatch.operators.keyed import last_per_key
from deedwatch.plans.documents.enrichment import (
    filter_active_attempts,
    get_current_payloads,
)
from deedwatch.plans.documents.layout import with_bucketed_documents
from deedwatch.plans.drift.refresh import index_snapshots, refresh_drift, update_drift
from deedwatch.sources.store import Store, Transaction
from deedwatch.sources.tables import DOCUMENT_COLUMNS
from deedwatch.sources.workspace import materialise
from deedwatch.streaming.runner import StreamMode, Replay, Stream


def _upsert_deciding_attempts(transaction: Transaction, attempts: DataFrame) -> None:
    store = transaction.store
    terminal = materialise(
        filter_active_attempts(store, attempts.filter(attempt_outcome().isNotNull())),
        store.spark,
    )
    due_docs = store.read("unit_documents").filter(F.col("status") == DUE)
    candidate_docs = materialise(
        prefilter_if_large(due_docs, terminal.select("event_id").distinct(), "event_id")
    )
    resolved_docs = apply_attempt_outcomes(
        candidate_docs, terminal, get_current_payloads(store), F.col("started_at")
    )
    upserted_docs = transaction.merge(
        "unit_documents", resolved_docs, ["unit_id"]
    ).result()
    transaction.merge(
        "deciding_attempts", upserted_docs.select("unit_id", "attempt_id"), ["unit_id"]
    )


def stream_payload_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    arrivals: StreamMode = Replay()
) -> DataFrame:
    """Resolve each due document as soon as its terminal fetch attempt arrives.

    A resolved document is no longer due, so later attempts are ignored and the stream is stateless. A payload
    must land before the attempt that fetched it. Returns the resolved documents with their deciding attempt IDs.
    """
    store = with_bucketed_documents(Store(spark, data_dir, store_dir))
    stream = Stream(store, "payload_sync", arrivals)
    stream.begin_with(deciding_attempts="unit_id bigint, attempt_id bigint")
    stream.run(stream.read("fetch_attempts", "attempt_id"), _upsert_deciding_attempts)
    resolved_docs = store.read("deciding_attempts").join(
        store.read("unit_documents"), "unit_id"
    )
    return resolved_docs.select(
        "unit_id", "attempt_id", "payload", "status", "remark", "updated_at"
    )


def _apply_payloads(transaction: Transaction, payloads: DataFrame) -> None:
    store = transaction.store
    version = F.struct("seq", "event_id")
    latest = last_per_key(
        payloads.filter(is_json_object(F.col("payload"))), ["unit_id"], version
    )
    incoming = materialise(
        latest.select("unit_id", version.alias("version"), "fetched_at", "payload"),
        store.spark,
    )

    applied = prefilter_if_large(
        store.read("applied_payloads"), incoming, "unit_id"
    ).withColumnRenamed("version", "applied")
    unapplied = incoming.join(applied, "unit_id", "left").filter(
        "applied IS NULL OR version > applied"
    )
    documents = prefilter_if_large(
        store.read("unit_documents").drop("payload"), incoming, "unit_id"
    )
    applicable = unapplied.join(documents, "unit_id", "left").filter(
        "seq IS NULL OR version.seq >= seq"
    )

    is_new = F.col("seq").isNull()
    column_updates = {
        "seq": F.coalesce("seq", "version.seq"),
        "event_id": F.when(is_new, F.col("version.event_id")).otherwise(
            F.col("event_id")
        ),
        "event_type": F.coalesce("event_type", F.lit(NEW)),
        "status": F.lit(SYNCED),
        "remark": F.lit(None).cast("string"),
        "updated_at": F.col("fetched_at"),
    }
    updated_docs = applicable.withColumns(column_updates).select(
        *DOCUMENT_COLUMNS, "version"
    )
    updated_docs = transaction.merge(
        "unit_documents", updated_docs, ["unit_id"]
    ).result()
    transaction.merge_like("applied_payloads", "unit_documents")
    index_snapshots(transaction)
    update_drift(transaction, updated_docs)


def stream_drift_maintenance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    arrivals: StreamMode = Replay()
) -> DataFrame:
    """Upsert incoming payloads into their documents and recompute drift for the affected units only.

    A payload is applied only if it is well-formed, no older than the document's event, and newer than the last
    applied payload, so the result is independent of arrival order. Returns the final drift table.
    """
    store = with_bucketed_documents(Store(spark, data_dir, store_dir))
    stream = Stream(store, "drift_maintenance", arrivals)
    stream.begin_with(
        refresh_drift,
        applied_payloads="unit_id bigint, version struct<seq bigint, event_id string>",
    )
    stream.run(stream.read("unit_payloads", "fetched_at"), _apply_payloads)
    return store.read("drift")
