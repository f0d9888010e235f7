"""Snapshot the master register and publish the drift table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import DEFAULT_NOW
from deedwatch.operators.compare import presence
from deedwatch.operators.drift import (
    DRIFT_COLUMNS,
    OWNERSHIP_KEY,
    to_drift_rows,
    distinct_identities,
    find_drift,
    known_numbers,
    master_ownerships,
    diff_owners,
    is_past_grace_period,
    with_document_columns,
)
from deedwatch.operators.joins import prefilter_if_large, filter_by_keys
from deedwatch.operators.payloads import get_reported_owners
from deedwatch.operators.sizing import bucket_count, is_broadcastable, with_size_stats
from deedwatch.plans.documents.enrichment import enrich_documents
from deedwatch.plans.ownership.reported import get_current_reported_owners
from deedwatch.sources.store import Store, Transaction
from deedwatch.sources.workspace import materialise, passing_stages


def refresh_drift(
    transaction: Transaction, master_owners: DataFrame | None = None
) -> None:
    """Snapshot the identities and `master_owners` (default: the stored table), then recompute drift from them."""
    store = transaction.store
    owners = store.read("master_owners") if master_owners is None else master_owners
    identities = transaction.replace(
        "identity_snapshot", distinct_identities(store.read("person_identities"))
    )
    master = transaction.replace("master_snapshot", master_ownerships(owners))
    transaction.replace(
        "drift",
        find_drift(
            get_current_reported_owners(store), master.result(), identities.result()
        ),
    )


def _list_snapshot_folders(store: Store) -> list[str]:
    tables = map(store.describe, ["master_snapshot", "identity_snapshot"])
    return [folder for table in tables for folder in (*table.base, *table.layers)]


def index_snapshots(transaction: Transaction) -> None:
    """Maintain copies of large snapshots bucketed by `unit_id` and `nr`, so updates can use bucket pruning."""
    store = transaction.store
    if store.marks.get("indexed_snapshots") != _list_snapshot_folders(
        store
    ) and not is_broadcastable(store.read("master_snapshot")):
        master = store.read("master_snapshot")
        known_nrs = known_numbers(store.read("identity_snapshot"))
        transaction.replace_bucketed(
            "master_by_unit", master, "unit_id", bucket_count(master)
        )
        transaction.replace_bucketed(
            "known_numbers", known_nrs, "nr", bucket_count(known_nrs)
        )
        transaction.mark("indexed_snapshots", _list_snapshot_folders(store))


def update_drift(transaction: Transaction, changed_documents: DataFrame) -> None:
    """Incrementally update drift for the units in `changed_documents`, using the latest snapshots.

    A unit's drift depends on no other document, so this matches a full refresh while parsing only changed payloads.
    """
    store = transaction.store
    if "indexed_snapshots" in transaction.marks:
        master, known_nrs = transaction.read_bucketed(
            "master_by_unit"
        ), transaction.read_bucketed("known_numbers")
    elif store.marks.get("indexed_snapshots") == _list_snapshot_folders(store):
        master, known_nrs = store.read("master_by_unit"), store.read("known_numbers")
    else:
        master, known_nrs = store.read("master_snapshot"), known_numbers(
            store.read("identity_snapshot")
        )
    master, stored_drift = (
        filter_by_keys(table, changed_documents, "unit_id")
        for table in (master, store.read("drift"))
    )
    differences = diff_owners(get_reported_owners(changed_documents), master)
    # Materialise when the lookup table is too large to broadcast: even a small diff is then read more than once.
    differences = (
        with_size_stats(differences)
        if is_broadcastable(known_nrs)
        else materialise(differences)
    )
    new_drift = to_drift_rows(
        differences,
        prefilter_if_large(known_nrs, differences.select("nr").distinct(), "nr"),
        stage=False,
    )
    changes = presence(stored_drift, new_drift, DRIFT_COLUMNS).filter(
        "in_left != in_right"
    )
    transaction.merge(
        "drift",
        changes.select(*DRIFT_COLUMNS, F.col("in_left").alias("closed")),
        DRIFT_COLUMNS,
        "closed",
    )


def get_current_drift(store: Store) -> DataFrame:
    """Return the published drift table, or compute the same rows on the fly if it does not exist."""
    if store.has("drift"):
        return store.read("drift")
    return find_drift(
        get_current_reported_owners(store),
        store.read("master_owners"),
        store.read("person_identities"),
    )


def get_drift_with_documents(store: Store, *columns: str) -> DataFrame:
    """Return the result of `get_current_drift` joined with the given columns of each unit's document."""
    return with_document_columns(
        get_current_drift(store),
        store.read("unit_documents"),
        *columns,
        stored=store.has("drift")
    )


def get_overdue_drift(store: Store, now: datetime, grace: timedelta) -> DataFrame:
    """Return the drift rows past the grace period, with their document's `updated_at`."""
    return get_drift_with_documents(store, "updated_at").filter(
        is_past_grace_period(now, grace)
    )


def master_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite and return `master_snapshot`, the local copy of the master register's distinct ownerships."""
    store = Store(spark, data_dir, store_dir)
    with store.transaction() as transaction:
        transaction.replace(
            "master_snapshot", master_ownerships(store.read("master_owners"))
        )
    return store.read("master_snapshot")


def identity_snapshot(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite and return `identity_snapshot`, the local copy of the master register's ID numbers and classes."""
    store = Store(spark, data_dir, store_dir)
    with store.transaction() as transaction:
        transaction.replace(
            "identity_snapshot", distinct_identities(store.read("person_identities"))
        )
    return store.read("identity_snapshot")


def drift_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute and publish the `drift` table: ownerships that are missing or extra in the master register.

    Serial numbers and missing owners who are ineligible for the master register are expected differences and are
    excluded. The snapshots and the drift table are committed atomically, so readers never see a mix of two runs.
    """
    store = Store(spark, data_dir, store_dir)
    with passing_stages(spark), store.transaction() as transaction:
        refresh_drift(transaction)
    return store.read("drift")


def drift_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Enrich the documents that are due and classify each drift row as `closed`, `opened` or `lasting`.

    Updates `drift` and saves its pre-enrichment state as `drift_before_enrichment`.
    """
    store = Store(spark, data_dir, store_dir)
    with passing_stages(spark), store.transaction() as transaction:
        refresh_drift(transaction)
    with passing_stages(spark), store.transaction() as transaction:
        transaction.keep_as("drift_before_enrichment", "drift")
        update_drift(transaction, enrich_documents(transaction, now))
    keys = [*OWNERSHIP_KEY, "diff_type"]
    change_type = (
        F.when(~F.col("in_right"), "closed")
        .when(~F.col("in_left"), "opened")
        .otherwise("lasting")
    )
    comparison = presence(
        store.read("drift_before_enrichment"), store.read("drift"), keys
    )
    return comparison.select(*keys, change_type.alias("movement"))
