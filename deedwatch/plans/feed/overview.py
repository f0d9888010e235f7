"""Summary reports for the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.functions.times import shortest_iso_text
from deedwatch.operators.events import (
    deduplicate_deliveries,
    top_n_events,
    summarise_feed,
    type_or_unknown,
)
from deedwatch.sources.store import Store


def feed_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return one row with the feed's size and its first, last and next sequence numbers."""
    return summarise_feed(Store(spark, data_dir, store_dir).read("feed_events"))


def event_type_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count feed events by exact type after deduplicating by sequence number."""
    deliveries = (
        Store(spark, data_dir, store_dir)
        .read("feed_events")
        .select("seq", "delivery_id", "event_type")
    )
    return (
        deduplicate_deliveries(deliveries)
        .groupBy(type_or_unknown())
        .agg(F.count("*").alias("n_events"))
    )


def feed_recent_events(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, *, count: int = 20
) -> DataFrame:
    """Return the latest `count` events for monitoring; `recency` 1 is the most recent.

    Events without an id cannot be looked up at the source. They are filtered out after ranking.
    """
    latest_events = top_n_events(
        Store(spark, data_dir, store_dir).read("feed_events"), count, F.desc
    )
    return latest_events.filter("event_id IS NOT NULL").select(
        "seq",
        F.col("position").alias("recency"),
        "event_id",
        type_or_unknown(),
        F.coalesce(shortest_iso_text(F.col("registered_at")), F.lit("")).alias(
            "registered_text"
        ),
        "municipality",
    )
