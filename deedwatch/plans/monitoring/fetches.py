"""Payload fetch monitoring: errors, sync freshness and enrichment backlog."""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedwatch.domain import DEFAULT_NOW, GRACE_PERIOD, HTTP_OK, REMOVED
from deedwatch.functions.times import seconds_between, timestamp_ntz_literal
from deedwatch.operators.enrichment import with_error_code
from deedwatch.operators.events import filter_applicable_events, deduplicate_deliveries
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.keyed import last_per_key
from deedwatch.sources.store import Store

_HOUR = timedelta(hours=1)


def fetch_error_breakdown(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count failed fetch attempts by day, status and source error code, with their share of that day's attempts."""
    attempts = with_error_code(Store(spark, data_dir, store_dir).read("fetch_attempts"))
    attempt_date = F.col("started_at").cast("date").alias("attempt_date")
    response_counts = (
        attempts.select(
            "attempt_id", "unit_id", attempt_date, "http_status", "error_code"
        )
        .distinct()
        .groupBy("attempt_date", "http_status", "error_code")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_distinct("unit_id").alias("n_units"),
        )
    )
    # The window runs over aggregated rows (one per response type and day), not individual attempts.
    day_share = F.col("n_attempts") / F.sum("n_attempts").over(
        Window.partitionBy("attempt_date")
    )
    return response_counts.withColumn("day_share", day_share).filter(
        ~F.col("http_status").eqNullSafe(HTTP_OK)
    )


def sync_freshness(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Summarise fetch lag by registration date for events that require a payload.

    The drift reports assume that the local copy is synced well within the grace period. `n_overdue` counts events
    whose fetch lag exceeded it, and `n_delivered_late` counts those whose feed delivery lag alone exceeded it.
    """
    store = Store(spark, data_dir, store_dir)
    events = filter_applicable_events(
        deduplicate_deliveries(
            store.read("feed_events").drop("tax_unit_id", "municipality")
        )
    )
    events_to_enrich = (
        events.filter(F.col("event_type") != REMOVED)
        .select("event_id", "registered_at", "received_at")
        .dropna()
    )
    fetches = store.read("unit_payloads").select("event_id", "fetched_at")
    registered_at = F.col("registered_at")
    fetch_lag = F.col("fetched_at") - registered_at
    return (
        skewed_lookup_join(events_to_enrich, fetches, ["event_id"], stage=True)
        .groupBy(registered_at.cast("date").alias("event_date"))
        .agg(
            F.count("*").alias("n_events"),
            F.count("fetched_at").alias("n_fetched"),
            F.count_if(fetch_lag <= F.lit(_HOUR)).alias("n_within_hour"),
            F.count_if(fetch_lag > F.lit(grace)).alias("n_overdue"),
            F.count_if(F.col("received_at") - registered_at > F.lit(grace)).alias(
                "n_delivered_late"
            ),
        )
    )


def enrichment_backlog_timeline(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    days: int = 14,
) -> DataFrame:
    """Count the units awaiting a payload at each hour boundary of today and the previous `days` days.

    A unit is pending from the arrival of its latest event until that event's payload is fetched or a newer event
    arrives. Each interval emits +1 at its start hour and -1 at its end hour, and a running sum gives the
    backlog size, which avoids exploding each unit into one row per hour.
    """
    store = Store(spark, data_dir, store_dir)
    start = datetime.combine(now.date() - timedelta(days=days), time.min)
    last_hour = (now - start) // _HOUR

    def ceil_to_hour_index(timestamp_col: str) -> Column:
        hours = F.ceil(
            F.ceil(seconds_between(timestamp_ntz_literal(start), F.col(timestamp_col)))
            / _HOUR.total_seconds()
        )
        return F.greatest(hours, F.lit(0))

    deliveries = store.read("feed_events").drop(
        "tax_unit_id", "registered_at", "municipality"
    )
    events = filter_applicable_events(deduplicate_deliveries(deliveries)).select(
        "unit_id",
        ceil_to_hour_index("received_at").alias("hour"),
        "seq",
        "event_id",
        (F.col("event_type") != REMOVED).alias("needs_payload"),
    )
    fetches = store.read("unit_payloads").select(
        "event_id", ceil_to_hour_index("fetched_at").alias("fetched_hour")
    )
    intervals = skewed_lookup_join(
        _get_latest_event_intervals(events.filter(F.col("hour") <= last_hour)),
        fetches,
        ["event_id"],
        stage=True,
    )

    end_hour = F.least("next_hour", "fetched_hour", F.lit(last_hour + 1))
    pending_flag = (F.col("needs_payload") & (end_hour > F.col("hour"))).cast("int")
    deltas = F.array(
        F.struct(
            "hour",
            F.col("is_first").cast("int").alias("known"),
            pending_flag.alias("waiting"),
        ),
        F.struct(
            end_hour.alias("hour"),
            F.lit(0).alias("known"),
            (-pending_flag).alias("waiting"),
        ),
    )
    hour_spine = spark.range(last_hour + 1).selectExpr(
        "id AS hour", "0 AS known", "0 AS waiting"
    )
    hourly_deltas = (
        intervals.select(F.inline(deltas))
        .unionByName(hour_spine)
        .filter(F.col("hour") <= last_hour)
        .groupBy("hour")
        .agg(F.sum("known").alias("known"), F.sum("waiting").alias("waiting"))
    )
    # An unpartitioned window is safe here: there is only one row per reported hour.
    cumulative_window = Window.orderBy("hour")
    return hourly_deltas.select(
        (timestamp_ntz_literal(start) + F.lit(_HOUR) * F.col("hour")).alias(
            "measured_at"
        ),
        F.sum("known").over(cumulative_window).alias("known_units"),
        F.sum("waiting").over(cumulative_window).alias("waiting_units"),
    )


def _get_latest_event_intervals(events: DataFrame) -> DataFrame:
    """Return events that are their unit's latest at some hour boundary, with the `next_hour` they are superseded.

    Events are first deduplicated by unit and hour, so a window partition has at most one row per reported hour.
    """
    unit_window = Window.partitionBy("unit_id").orderBy("hour")
    return (
        last_per_key(events, ["unit_id", "hour"], "seq")
        .withColumn("newest_seq", F.max("seq").over(unit_window))
        .filter("seq = newest_seq")
        .select(
            "hour",
            "seq",
            "event_id",
            "needs_payload",
            (F.row_number().over(unit_window) == 1).alias("is_first"),
            F.lead("hour").over(unit_window).alias("next_hour"),
        )
    )
