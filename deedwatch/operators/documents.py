"""Apply events and operator patches to the documents table, which has one row per unit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.domain import STATUSES
from deedwatch.operators.events import filter_applicable_events, status_after_event
from deedwatch.operators.joins import prefilter_if_large, skewed_lookup_join
from deedwatch.operators.keyed import last_per_key
from deedwatch.sources.tables import DOCUMENT_COLUMNS

SET_STATUS = "set_status"
SET_REMARK = "set_remark"


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return each unit's latest applicable event by sequence number, with its applicable event count in `n_events`."""
    return last_per_key(
        filter_applicable_events(events),
        ["unit_id"],
        "seq",
        F.count("*").alias("n_events"),
    )


def apply_events(
    documents: DataFrame, latest_events: DataFrame, updated_at: Column
) -> DataFrame:
    """Apply the output of `get_latest_events` and return the new and updated documents.

    Events at or below the stored sequence number are ignored, so late and duplicate events cannot revert a
    synced document. The existing payload and remark are preserved, even on deletion.
    """
    existing = documents.select(
        "unit_id", F.col("seq").alias("stored_seq"), "payload", "remark"
    )
    return (
        latest_events.join(
            prefilter_if_large(existing, latest_events, "unit_id"), "unit_id", "left"
        )
        .filter(F.col("stored_seq").isNull() | (F.col("seq") > F.col("stored_seq")))
        .withColumns({"status": status_after_event(), "updated_at": updated_at})
        .select(DOCUMENT_COLUMNS)
    )


def validate_patches(patches: DataFrame, documents: DataFrame) -> DataFrame:
    """Deduplicate patches and add `problem`, the validation error, which is null for valid patches."""
    kind = F.col("patch_kind")
    value = F.col("new_value")
    validation_error = (
        F.when(kind.isNull() | ~kind.isin(SET_STATUS, SET_REMARK), "unknown_kind")
        .when(value.isNull(), "no_value")
        .when((kind == SET_STATUS) & ~value.isin(*STATUSES), "unknown_status")
        .when(F.col("has_document").isNull(), "no_document")
    )
    units = documents.select("unit_id", F.lit(True).alias("has_document"))
    joined = skewed_lookup_join(patches.distinct(), units, ["unit_id"], stage=True)
    return joined.select(*patches.columns, validation_error.alias("problem"))


def compact_patches(valid_patches: DataFrame) -> DataFrame:
    """Compact valid patches to one row per unit with the latest status, its timestamp and the latest remark."""

    def latest_value(kind: str, column: str) -> Column:
        return F.max_by(column, F.when(F.col("patch_kind") == kind, F.col("patch_id")))

    return valid_patches.groupBy("unit_id").agg(
        latest_value(SET_STATUS, "new_value").alias("new_status"),
        latest_value(SET_STATUS, "patched_at").alias("new_updated_at"),
        latest_value(SET_REMARK, "new_value").alias("new_remark"),
        F.count("*").alias("n_applied"),
    )


def apply_patches(documents: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply the output of `compact_patches` and return the patched documents.

    Remark-only patches leave `updated_at` unchanged.
    """
    updates = {
        name: F.coalesce(f"new_{name}", name)
        for name in ("status", "remark", "updated_at")
    }
    return (
        prefilter_if_large(documents, patches, "unit_id")
        .join(patches, "unit_id")
        .withColumns(updates)
        .select(DOCUMENT_COLUMNS)
    )
