"""Derive each unit's lifecycle from feed events.

A unit is created, changed any number of times and deleted, after which it may be recreated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import CHANGED, NEW, REMOVED
from deedwatch.operators.events import filter_applicable_events
from deedwatch.operators.keyed import first_per_key
from deedwatch.operators.running import last_before, sum_before, with_running_aggregates
from deedwatch.operators.sizing import spread
from deedwatch.plans.feed.copies import every_copy
from deedwatch.sources.store import Store


def _get_applicable_events(store: Store, *columns: str) -> DataFrame:
    """Return applicable events deduplicated by `seq`, preferring the ledger row, then the earliest delivery."""
    events = (
        every_copy(store)
        .filter("seq IS NOT NULL")
        .select("seq", "unit_id", "event_type", "delivery_id", *columns)
    )
    ledger_first_order = F.coalesce("delivery_id", F.lit(-(2**63)))
    return filter_applicable_events(
        first_per_key(spread(events, "seq"), ["seq"], ledger_first_order)
    ).drop("delivery_id")


def event_lifecycle_anomalies(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find events that are invalid state transitions for their unit, such as a change after a deletion."""
    event_type = F.col("event_type")
    previous_type = F.col("previous_type")
    anomaly = (
        F.when(previous_type.isNull() & (event_type != NEW), "never_created")
        .when((previous_type != REMOVED) & (event_type == NEW), "created_again")
        .when(
            (previous_type == REMOVED) & (event_type == CHANGED), "changed_after_delete"
        )
        .when((previous_type == REMOVED) & (event_type == REMOVED), "deleted_again")
    )
    transitions = with_running_aggregates(
        _get_applicable_events(Store(spark, data_dir, store_dir)),
        group_by=["unit_id"],
        order_by=["seq"],
        previous_seq=last_before(F.col("seq")),
        previous_type=last_before(event_type),
    )
    return transitions.withColumn("anomaly", anomaly).filter("anomaly IS NOT NULL")


def unit_lifetimes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the sequence number ranges during which each unit existed, with an event count for each.

    This shows when a deleted unit's owners in the master register became stale, and which ids have been
    reused. A lifetime starts with any non-delete event; `deleted_seq` is null until the unit is deleted.
    """
    is_delete = F.col("event_type") == REMOVED
    events = with_running_aggregates(
        _get_applicable_events(Store(spark, data_dir, store_dir), "registered_at"),
        group_by=["unit_id"],
        order_by=["seq"],
        deletions_before=sum_before(is_delete.cast("int")),
    )
    lifetimes = events.groupBy("unit_id", "deletions_before").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("registered_at", "seq").alias("first_registered_at"),
        F.max(F.when(is_delete, F.col("seq"))).alias("deleted_seq"),
        F.max(F.when(is_delete, F.col("registered_at"))).alias("deleted_at"),
        F.count_if(~is_delete).alias("n_events"),
    )
    return lifetimes.filter("n_events > 0").drop("deletions_before")
