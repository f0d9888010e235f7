"""Streaming event counts and sessionisation, using registration time as event time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedwatch.functions.times import (
    hour_start,
    time_bucket_index,
    timestamp_ntz_literal,
)
from deedwatch.operators.events import type_or_unknown
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.sources.store import Store, Transaction
from deedwatch.sources.workspace import materialise
from deedwatch.streaming.runner import StreamMode, Replay, Stream
from deedwatch.streaming.totals import add_to_totals, first_seen

MAX_DELAY = timedelta(hours=24)
BURST_GAP = timedelta(minutes=30)

_UNCOUNTED_SCHEMA = (
    "delivery_id bigint, received_at timestamp_ntz, seq bigint, registered_at timestamp_ntz, event_type string,"
    " reason string"
)
_EVENTS_SCHEMA = "seq bigint, registered_at timestamp_ntz, unit_id bigint"
_BURSTS_SCHEMA = "unit_id bigint, burst_start timestamp_ntz, burst_end timestamp_ntz, n_events bigint, last_seq bigint"


def _exclusion_reason() -> Column:
    return (
        F.when(F.col("seq").isNull(), "no_seq")
        .when(F.col("registered_at").isNull(), "no_time")
        .when(
            F.col("received_at") - F.col("registered_at") > F.lit(MAX_DELAY), "too_late"
        )
    )


def _update_hourly_counts(transaction: Transaction, deliveries: DataFrame) -> None:
    transaction.append("uncounted_deliveries", deliveries.filter("reason IS NOT NULL"))
    hour = hour_start(F.col("registered_at")).alias("hour_start")
    events = deliveries.filter("reason IS NULL").select("seq", type_or_unknown(), hour)
    by_hour = first_seen(transaction, "counted_events", events, "hour_start").groupBy(
        "hour_start", "event_type"
    )
    counts = by_hour.agg(F.count("*").alias("n_events"))
    add_to_totals(
        transaction, "hourly_event_counts", counts, ["hour_start", "event_type"]
    )


def stream_hourly_event_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    arrivals: StreamMode = Replay(),
) -> DataFrame:
    """Maintain `hourly_event_counts`: the number of distinct events per registration hour and event type.

    Deliveries that lack a sequence number or registration time, or are over a day late, go to `uncounted_deliveries`.
    """
    stream = Stream(Store(spark, data_dir, store_dir), "hourly_event_counts", arrivals)
    stream.begin_with(
        hourly_event_counts="hour_start timestamp_ntz, event_type string, n_events bigint",
        counted_events="seq bigint, event_type string, hour_start timestamp_ntz",
        uncounted_deliveries=_UNCOUNTED_SCHEMA,
    )
    columns = ["delivery_id", "received_at", "seq", "registered_at", "event_type"]
    deliveries = stream.read("feed_events", "received_at", columns)
    stream.run(
        deliveries.withColumn("reason", _exclusion_reason()), _update_hourly_counts
    )
    return stream.store.read("hourly_event_counts")


def _merge_burst_fragments(fragments: DataFrame, group_key: Column | str) -> DataFrame:
    return (
        fragments.groupBy("unit_id", group_key)
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("n_events").alias("n_events"),
            F.max("last_seq").alias("last_seq"),
        )
        .select("unit_id", "burst_start", "burst_end", "n_events", "last_seq")
    )


def _extend_bursts(transaction: Transaction, deliveries: DataFrame) -> None:
    """Merge new events into the stored bursts within `BURST_GAP` of them.

    Events in the same time bucket of width `BURST_GAP` always share a burst, so they are pre-aggregated before the
    shuffle. Even for a hot unit, the window partition below holds at most a few rows per bucket.
    """
    events = first_seen(transaction, "burst_events", deliveries, "registered_at")
    if (earliest := events.agg(F.min("registered_at")).first()[0]) is None:
        return
    single_event_bursts = events.selectExpr(
        "unit_id",
        "registered_at AS burst_start",
        "registered_at AS burst_end",
        "1 AS n_events",
        "seq AS last_seq",
    )
    new_fragments = _merge_burst_fragments(
        single_event_bursts, time_bucket_index(F.col("burst_start"), BURST_GAP)
    )
    lower_bounds = events.groupBy("unit_id").agg(
        (F.min("registered_at") - F.lit(BURST_GAP)).alias("reach")
    )
    # `burst_end` is part of the merge key, so this filter can be pushed down to the file scan.
    recent = transaction.store.read("unit_bursts").filter(
        F.col("burst_end") >= timestamp_ntz_literal(earliest) - F.lit(BURST_GAP)
    )
    stored = skewed_lookup_join(recent, lower_bounds, ["unit_id"], "inner")
    merge_candidates = stored.filter("burst_end >= reach").select(
        *new_fragments.columns, F.lit(True).alias("stored")
    )

    unit_window = Window.partitionBy("unit_id").orderBy("burst_start", "stored")
    previous_end = F.max("burst_end").over(
        unit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = previous_end.isNull() | (
        F.col("burst_start") - previous_end > F.lit(BURST_GAP)
    )
    fragments = materialise(
        new_fragments.unionByName(merge_candidates, allowMissingColumns=True)
        .withColumn("opened_at", F.when(is_burst_start, F.col("burst_start")))
        .withColumn("opened_at", F.max("opened_at").over(unit_window))
    )
    bursts = _merge_burst_fragments(fragments, "opened_at")
    keys = ["unit_id", "burst_end"]
    transaction.merge(
        "unit_bursts",
        bursts,
        keys,
        deletes=fragments.filter("stored").join(bursts, keys, "left_anti"),
    )


def stream_unit_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    arrivals: StreamMode = Replay(),
) -> DataFrame:
    """Maintain `unit_bursts`: each unit's events grouped into sessions with gaps of at most 30 minutes.

    A single fetch at the end of a burst covers all its events. Spark's session windows would only emit a burst a
    day after it ends, once late events can no longer extend it; this table also includes open bursts.
    """
    stream = Stream(Store(spark, data_dir, store_dir), "unit_bursts", arrivals)
    stream.begin_with(unit_bursts=_BURSTS_SCHEMA, burst_events=_EVENTS_SCHEMA)
    deliveries = stream.read(
        "feed_events", "received_at", ["received_at", "seq", "registered_at", "unit_id"]
    )
    valid_deliveries = deliveries.filter(
        _exclusion_reason().isNull() & F.col("unit_id").isNotNull()
    )
    stream.run(valid_deliveries.drop("received_at"), _extend_bursts)
    return stream.store.read("unit_bursts")
