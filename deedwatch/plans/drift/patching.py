"""Export overdue drift for correction, and verify the patch on a copy of the master register."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import DEFAULT_NOW, GRACE_PERIOD
from deedwatch.operators.compare import presence, two_way_diff
from deedwatch.operators.drift import (
    OWNERSHIP_KEY,
    apply_identity_rule,
    known_numbers,
    filter_ownership_rows,
    is_past_grace_period,
    with_document_columns,
)
from deedwatch.plans.drift.refresh import get_overdue_drift
from deedwatch.plans.ownership.reported import get_current_reported_owners
from deedwatch.sources.extracts import read_csv, write_csv
from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise


class IncompletePatchError(RuntimeError):
    """The patched master still has overdue drift and was not published."""


def drift_extract_csv(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Export overdue drift as CSV for patching the master register.

    Fully overwrites the previous `drift_extract` export. Returns the rows read back from the new export.
    """
    store = Store(spark, data_dir, store_dir)
    drift = get_overdue_drift(store, now, grace)
    with store.transaction() as transaction:
        transaction.export("drift_extract", lambda folder: write_csv(drift, folder))
    return read_csv(
        spark, store.folder("drift_extract"), drift.schema.toNullable().toDDL()
    )


def drift_patch_apply(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    grace: timedelta = GRACE_PERIOD,
    dry_run: bool = False,
) -> DataFrame:
    """Patch a copy of the master register's ownerships to resolve overdue drift.

    Returns every ownership labelled as kept, added or removed. Unless `dry_run` is set, the copy is written,
    compared with the reported owners again, and published as `patched_master` only if no overdue drift remains.
    The patch is always recomputed, since a stale patch could revert later changes.
    """
    store = Store(spark, data_dir, store_dir)
    documents = store.read("unit_documents")
    master = filter_ownership_rows(store.read("master_owners"))
    reported = get_current_reported_owners(store).select(OWNERSHIP_KEY)
    if not dry_run:
        reported = materialise(reported)

    def compute_patch(ownerships: DataFrame) -> DataFrame:
        known_identities = known_numbers(store.read("person_identities"))
        drift = apply_identity_rule(
            two_way_diff(reported, ownerships, OWNERSHIP_KEY), known_identities
        )
        return with_document_columns(
            drift.drop("classes"), documents, "updated_at"
        ).filter(is_past_grace_period(now, grace))

    outcome = (
        F.when(~F.col("in_right"), "kept")
        .when(F.col("in_left"), "removed")
        .otherwise("added")
    )
    outcomes = presence(master, compute_patch(master), OWNERSHIP_KEY).select(
        *OWNERSHIP_KEY, outcome.alias("outcome")
    )
    if dry_run:
        return outcomes
    with store.transaction() as transaction:
        outcomes = transaction.replace("patch_outcomes", outcomes).result()
        patched = transaction.replace(
            "patched_master",
            outcomes.filter("outcome != 'removed'").select(OWNERSHIP_KEY),
        )
        if unresolved_row := compute_patch(patched.result()).first():
            raise IncompletePatchError(
                f"Unit {unresolved_row.unit_id} still drifts after the patch"
            )
    return outcomes
