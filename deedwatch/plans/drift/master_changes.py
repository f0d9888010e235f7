"""Incrementally update the master snapshot and drift by diffing successive copies of the master register."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import EXTRA, MISSING
from deedwatch.functions.times import timestamp_ntz_literal
from deedwatch.operators.compare import presence
from deedwatch.operators.drift import (
    DRIFT_COLUMNS,
    OWNERSHIP_KEY,
    to_drift_rows,
    known_numbers,
    filter_ownership_rows,
)
from deedwatch.plans.drift.refresh import refresh_drift
from deedwatch.plans.ownership.reported import get_reported_owners_for_units
from deedwatch.sources.store import Store, Transaction
from deedwatch.sources.workspace import materialise, passing_stages

_CHANGES_SCHEMA = (
    "copied_at timestamp_ntz, unit_id bigint, nr string, level_code int, change_kind string, drift_effect string,"
    " diff_type string"
)


def _initialise_snapshot(
    transaction: Transaction, copy: DataFrame, copied_at: datetime
) -> None:
    refresh_drift(transaction, copy)


def _apply_master_copy(
    transaction: Transaction, copy: DataFrame, copied_at: datetime
) -> None:
    """Diff `copy` against the snapshot, merge only the changed rows into the snapshot and drift, and log them."""
    store = transaction.store
    is_added = F.col("in_right")
    comparison = presence(
        store.read("master_snapshot"), filter_ownership_rows(copy), OWNERSHIP_KEY
    )
    changes = materialise(comparison.filter("in_left != in_right").drop("in_left"))
    transaction.merge(
        "master_snapshot",
        changes.filter(is_added).select(OWNERSHIP_KEY),
        OWNERSHIP_KEY,
        changes.filter(~is_added),
    )

    # A reported ownership is MISSING when absent from the master; an unreported one is EXTRA when present.
    reported = (
        get_reported_owners_for_units(store, changes)
        .select(*OWNERSHIP_KEY, F.lit(MISSING).alias("diff_type"))
        .distinct()
    )
    differences = changes.join(reported, OWNERSHIP_KEY, "left").fillna(
        {"diff_type": EXTRA}
    )
    drift_changes = materialise(
        to_drift_rows(differences, known_numbers(store.read("identity_snapshot")))
    )
    opens_drift = is_added == (F.col("diff_type") == EXTRA)
    transaction.merge(
        "drift",
        drift_changes.filter(opens_drift).select(DRIFT_COLUMNS),
        DRIFT_COLUMNS,
        drift_changes.filter(~opens_drift),
    )

    combined_changes = changes.unionByName(drift_changes, allowMissingColumns=True)
    with_diff_type = combined_changes.groupBy(changes.columns).agg(
        F.max("diff_type").alias("diff_type")
    )
    changelog_columns = {
        "copied_at": timestamp_ntz_literal(copied_at),
        "change_kind": F.when(is_added, "added").otherwise("removed"),
        "drift_effect": F.when(opens_drift, "opened")
        .when(~opens_drift, "closed")
        .otherwise("none"),
    }
    transaction.append("master_changes", with_diff_type.withColumns(changelog_columns))


def master_incremental_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest dated copies of the master register and incrementally update the snapshot and drift.

    The earliest copy triggers a full refresh. Each later copy is committed separately, parsing payloads only for
    changed units. The job resumes from the last checkpointed copy. Returns `master_changes`: every ownership that
    a copy added or removed, and whether that opened or closed drift.
    """
    store = Store(spark, data_dir, store_dir)
    store.create_if_missing(master_changes=_CHANGES_SCHEMA)
    copies = store.read("master_copies")
    checkpoint = store.marks.get("master_copy")
    last_copied_at = checkpoint and datetime.fromisoformat(checkpoint["copied_at"])
    new_copies = (
        copies.filter(F.col("copied_at") > timestamp_ntz_literal(last_copied_at))
        if checkpoint
        else copies
    )
    steps = [
        (_apply_master_copy, copied_at)
        for (copied_at,) in sorted(new_copies.select("copied_at").distinct().collect())
    ]
    if steps and not checkpoint:
        steps[0] = _initialise_snapshot, steps[0][1]
    elif steps and checkpoint["snapshot"] != store.folder("master_snapshot"):
        # Another job replaced the snapshot, so it no longer reflects the last ingested copy. Rebuild it first.
        steps.insert(0, (_initialise_snapshot, last_copied_at))
    for step, copied_at in steps:
        with passing_stages(spark), store.transaction() as transaction:
            step(
                transaction,
                copies.filter(F.col("copied_at") == timestamp_ntz_literal(copied_at)),
                copied_at,
            )
            (snapshot_dir,) = transaction.tables["master_snapshot"].base
            transaction.mark(
                "master_copy",
                {"copied_at": copied_at.isoformat(), "snapshot": snapshot_dir},
            )
    return store.read("master_changes")
