"""Enrich due documents with their fetched payloads."""

from datetime import datetime
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import BACKOFF_SECONDS, DEFAULT_NOW, DUE, FAILED
from deedwatch.functions.times import timestamp_ntz_literal
from deedwatch.operators.enrichment import (
    EXHAUSTED,
    PENDING,
    TERMINAL,
    apply_fetch_results,
    error_text,
    get_fetch_outcomes,
)
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.keyed import top_n
from deedwatch.plans.documents.layout import with_bucketed_documents
from deedwatch.sources.store import Store, Transaction
from deedwatch.sources.workspace import materialise, passing_stages


def filter_active_attempts(store: Store, attempts: DataFrame) -> DataFrame:
    """Filter out the `attempts` invalidated by a requeue (see `invalidate_attempts`)."""
    if not store.has("requeued_fetches"):
        return attempts
    with_cutoff = skewed_lookup_join(
        attempts.distinct(), store.read("requeued_fetches"), ["event_id"], stage=True
    )
    return with_cutoff.filter(
        "exhausted_id IS NULL OR attempt_id > exhausted_id"
    ).select(attempts.columns)


def invalidate_attempts(transaction: Transaction, events: DataFrame) -> None:
    """Invalidate existing fetch attempts for each `event_id` in `events`, so only new ones determine the outcome."""
    if transaction.store.has("fetch_attempts"):
        attempts_by_event = transaction.store.read("fetch_attempts").groupBy("event_id")
        last_attempt_ids = attempts_by_event.agg(
            F.max("attempt_id").alias("exhausted_id")
        ).join(events, "event_id", "left_semi")
        transaction.merge("requeued_fetches", last_attempt_ids, ["event_id"])


def get_current_payloads(store: Store) -> DataFrame:
    """Return the `payload` for each `event_id`, preferring a refetched payload over the original."""
    payloads = store.read("unit_payloads").select("event_id", "payload")
    if not store.has("refetched_payloads"):
        return payloads
    refetched = store.read("refetched_payloads")
    return payloads.join(refetched, "event_id", "left_anti").unionByName(refetched)


def enrich_documents(
    transaction: Transaction, now: datetime, units: DataFrame | None = None
) -> DataFrame:
    """Apply landed fetch results to due documents, optionally limited to `units`, and return the updated rows."""
    store = transaction.store
    due_documents = store.read("unit_documents").filter(F.col("status") == DUE)
    if units is not None:
        due_documents = materialise(due_documents.join(units, "unit_id", "left_semi"))
    attempts = filter_active_attempts(store, store.read("fetch_attempts"))
    updates = apply_fetch_results(
        due_documents, attempts, get_current_payloads(store), timestamp_ntz_literal(now)
    )
    return transaction.merge("unit_documents", updates, ["unit_id"]).result()


def payload_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Enrich all due documents in one commit, marking each as synced with its new payload or failed with a remark.

    Documents with a pending fetch stay due for the next run. Returns all documents after the update.
    """
    store = with_bucketed_documents(Store(spark, data_dir, store_dir))
    with passing_stages(spark), store.transaction() as transaction:
        enrich_documents(transaction, now)
    return store.read("unit_documents")


def payload_sync_round(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    size: int = 10,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Enrich one batch of the `size` documents that have been due longest.

    Returns their resulting state and queue position. `poll_again` is true when the batch was full, meaning
    the next batch should start immediately.
    """
    store = Store(spark, data_dir, store_dir)
    due_documents = (
        store.read("unit_documents")
        .filter(F.col("status") == DUE)
        .select("unit_id", "updated_at")
    )
    batch = materialise(
        top_n(due_documents, size, ["updated_at", "unit_id"], "queue_pos").drop(
            "updated_at"
        )
    )
    with passing_stages(spark), store.transaction() as transaction:
        enrich_documents(transaction, now, batch)
    return (
        batch.join(store.read("unit_documents"), "unit_id")
        .select("unit_id", "queue_pos", "payload", "status", "remark", "updated_at")
        .withColumn("poll_again", F.lit(batch.count() == size))
    )


def payload_lookup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Look up the fetched payload for each document's latest event and compare it with the stored payload."""
    store = Store(spark, data_dir, store_dir)
    documents = store.read("unit_documents").select(
        "unit_id", "event_id", F.col("payload").alias("stored")
    )
    fetched_payloads = (
        store.read("unit_payloads")
        .filter("payload IS NOT NULL")
        .select("event_id", "fetched_at", "payload")
    )
    outcome = (
        F.when(F.col("event_id").isNull(), "no_event_id")
        .when(F.col("payload").isNull(), "not_found")
        .when(F.col("payload") == F.col("stored"), "same")
        .otherwise("new")
    )
    joined = skewed_lookup_join(documents, fetched_payloads, ["event_id"])
    return joined.select(
        "unit_id", "event_id", outcome.alias("outcome"), "fetched_at", "payload"
    )


def retry_outcomes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify each event's fetch outcome as success, terminal failure, retries exhausted or pending.

    The attempt count, total backoff and error text are derived from the attempt that ended the fetch.
    """
    outcomes = get_fetch_outcomes(
        Store(spark, data_dir, store_dir).read("fetch_attempts").drop("started_at")
    )
    cumulative_backoffs = [
        F.when(F.col("attempt") == attempt, seconds)
        for attempt, seconds in enumerate(accumulate(BACKOFF_SECONDS), start=2)
    ]
    return outcomes.select(
        "event_id",
        "outcome",
        "attempt_id",
        "http_status",
        F.col("attempt").alias("attempts_used"),
        F.when(
            F.col("outcome") != PENDING, F.coalesce(*cumulative_backoffs, F.lit(0))
        ).alias("backoff_seconds"),
        F.when(F.col("outcome").isin(TERMINAL, EXHAUSTED), error_text()).alias(
            "error_text"
        ),
    )


def failed_document_requeue(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """After an outage, requeue the documents that failed only because their retries were exhausted.

    The exhausted attempts are recorded in `requeued_fetches`, so only later attempts determine the outcome.
    Terminal failures stay failed. Returns every previously failed document with its cause and resulting state.
    """
    store = Store(spark, data_dir, store_dir)
    failed_documents = store.read("unit_documents").filter(F.col("status") == FAILED)
    attempts = filter_active_attempts(
        store, store.read("fetch_attempts").drop("started_at", "message")
    )
    outcomes = get_fetch_outcomes(attempts).selectExpr(
        "event_id", "outcome", "attempt_id AS exhausted_id"
    )
    cause = F.when(F.col("event_id").isNull(), "no_event_id").otherwise(
        F.coalesce("outcome", F.lit("no_attempts"))
    )
    should_requeue = F.col("cause") == EXHAUSTED
    column_updates = {
        "status": F.when(should_requeue, DUE).otherwise(F.col("status")),
        "updated_at": F.when(should_requeue, timestamp_ntz_literal(now)).otherwise(
            F.col("updated_at")
        ),
    }
    with_cause = skewed_lookup_join(
        failed_documents, outcomes, ["event_id"]
    ).withColumn("cause", cause)
    results = materialise(with_cause.withColumns(column_updates))
    with store.transaction() as transaction:
        transaction.merge(
            "unit_documents",
            results.filter(should_requeue).select(failed_documents.columns),
            ["unit_id"],
        )
        exhausted_attempts = (
            results.filter(should_requeue).select("event_id", "exhausted_id").distinct()
        )
        transaction.merge("requeued_fetches", exhausted_attempts, ["event_id"])
    return results.select("unit_id", "cause", "status", "remark", "updated_at")
