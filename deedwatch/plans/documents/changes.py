"""Bulk changes to the documents and the key-value table."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import DEFAULT_NOW, DUE, FAILED
from deedwatch.functions.times import timestamp_ntz_literal
from deedwatch.operators.documents import (
    apply_events,
    apply_patches,
    validate_patches,
    get_latest_events,
    compact_patches,
)
from deedwatch.operators.events import deduplicate_deliveries, status_after_event
from deedwatch.operators.joins import lookup_join
from deedwatch.operators.keyed import last_per_key
from deedwatch.plans.documents.enrichment import invalidate_attempts
from deedwatch.sources.store import Store
from deedwatch.sources.tables import DOCUMENT_COLUMNS, EVENT_COLUMNS
from deedwatch.sources.workspace import materialise


def document_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Upsert the entire delivery backlog into the documents in a single commit.

    Returns one row per unit in the backlog, with the outcome (inserted, updated, or skipped as already up to
    date) and the document's resulting state.
    """
    store = Store(spark, data_dir, store_dir)
    documents = store.read("unit_documents")
    events = deduplicate_deliveries(store.read("feed_events").drop("received_at"))
    latest_events = materialise(get_latest_events(events.select(EVENT_COLUMNS)))
    with store.transaction() as transaction:
        transaction.merge(
            "unit_documents",
            apply_events(documents, latest_events, timestamp_ntz_literal(now)),
            ["unit_id"],
        )

    has_payload = F.col("payload").isNotNull().alias("has_payload")
    previous_state = documents.select(
        "unit_id", F.struct("seq", "status", "updated_at", has_payload).alias("old")
    )
    is_skipped = F.col("seq") <= F.col("old.seq")

    def get_merged_column(name: str, new_value: Column) -> Column:
        return F.when(is_skipped, F.col("old")[name]).otherwise(new_value).alias(name)

    return lookup_join(latest_events, previous_state, ["unit_id"]).select(
        "unit_id",
        "n_events",
        F.when(F.col("old").isNull(), "inserted")
        .when(is_skipped, "skipped")
        .otherwise("updated")
        .alias("outcome"),
        F.col("old.status").alias("old_status"),
        get_merged_column("seq", F.col("seq")),
        get_merged_column("status", status_after_event()),
        get_merged_column("updated_at", timestamp_ntz_literal(now)),
        F.coalesce("old.has_payload", F.lit(False)).alias("has_payload"),
    )


def document_repair(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Repair missing or stale documents by replaying the ledger, avoiding a full reload.

    The sync cannot do this because it skips events that are already in the ledger. Documents that are ahead of
    the ledger and manually set statuses are left unchanged. Returns the repaired documents.
    """
    store = Store(spark, data_dir, store_dir)
    latest_events = materialise(get_latest_events(store.read("event_ledger")))
    with store.transaction() as transaction:
        updates = apply_events(
            store.read("unit_documents"), latest_events, timestamp_ntz_literal(now)
        )
        repaired = transaction.merge("unit_documents", updates, ["unit_id"])
    return repaired.result().select(DOCUMENT_COLUMNS)


def document_patch_apply(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply operators' status and remark patches in one commit, using the latest valid patch per unit and kind.

    A failed document that is reset to due requires new fetch attempts. Invalid patches are written to
    `quarantined_patches` with their validation error. Returns every document's resulting status and remark, with
    its count of valid patches.
    """
    store = Store(spark, data_dir, store_dir)
    documents = store.read("unit_documents")
    validated_patches = materialise(
        validate_patches(store.read("document_patches"), documents)
    )
    compacted_patches = compact_patches(validated_patches.filter("problem IS NULL"))
    with store.transaction() as transaction:
        transaction.insert_missing(
            "quarantined_patches",
            validated_patches.filter("problem IS NOT NULL"),
            ["patch_id"],
        )
        transaction.merge(
            "unit_documents", apply_patches(documents, compacted_patches), ["unit_id"]
        )
        failed_documents = documents.filter(F.col("status") == FAILED)
        requeue_patches = compacted_patches.filter(F.col("new_status") == DUE)
        invalidate_attempts(
            transaction, failed_documents.join(requeue_patches, "unit_id", "left_semi")
        )
    return (
        store.read("unit_documents")
        .join(compacted_patches, "unit_id", "left")
        .select(
            "unit_id",
            "status",
            "remark",
            "updated_at",
            F.zeroifnull("n_applied").alias("n_applied"),
        )
    )


def keyvalue_apply(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the set/delete changelog into the key-value table, applying the latest valid change per key.

    Invalid changes are written to `quarantined_state_changes`. Returns the updated table, with the applied
    `change_id` for each key affected by the changelog.
    """
    store = Store(spark, data_dir, store_dir)
    changes = store.read("state_changes")
    is_delete = F.col("change_kind").eqNullSafe("delete")
    is_set = F.col("change_kind").eqNullSafe("set") & F.col("state_value").isNotNull()
    is_valid = F.col("state_key").isNotNull() & (is_set | is_delete)
    latest_changes = materialise(
        last_per_key(changes.filter(is_valid), ["state_key"], "change_id")
    )
    with store.transaction() as transaction:
        transaction.insert_missing(
            "quarantined_state_changes",
            changes.filter(~is_valid).distinct(),
            ["change_id"],
        )
        upserts = latest_changes.filter(is_set).select("state_key", "state_value")
        transaction.merge(
            "sync_state",
            upserts,
            ["state_key"],
            deletes=latest_changes.filter(is_delete),
        )
    return store.read("sync_state").join(
        latest_changes.select("state_key", "change_id"), "state_key", "left"
    )


def documents_as_of(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    day: date | None = None,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Rebuild each unit's state from the ledger as of the start of `day` (default: 1 January of this year).

    The ledger is replayed up to that day's start cursor, so a consumer can catch up by reading the feed from
    that cursor. The snapshot is written to `documents_as_of_YYYYMMDD`; the live documents are not modified.
    """
    store = Store(spark, data_dir, store_dir)
    day = day or date(now.year, 1, 1)
    ledger = store.read("event_ledger")
    events_since_day = ledger.filter(
        F.col("registered_at") >= timestamp_ntz_literal(datetime.combine(day, time.min))
    )
    cutoff_seq = events_since_day.agg(F.min("seq")).first()[0]
    latest_events = get_latest_events(
        ledger if cutoff_seq is None else ledger.filter(F.col("seq") < cutoff_seq)
    )
    snapshot = latest_events.select(
        *latest_events.drop("n_events").columns,
        status_after_event().alias("status"),
        "n_events",
    )
    with store.transaction() as transaction:
        snapshot_write = transaction.replace(f"documents_as_of_{day:%Y%m%d}", snapshot)
    return snapshot_write.result()
