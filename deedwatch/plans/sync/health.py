"""Health and lag metrics for the sync."""

from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import (
    CURSOR_KEY,
    DEFAULT_NOW,
    DUE,
    FAILED,
    GRACE_PERIOD,
    HTTP_OK,
    START_ROUTE,
)
from deedwatch.functions.text import parse_integer
from deedwatch.functions.times import timestamp_ntz_literal
from deedwatch.operators.events import decode_pages, extract_page_events
from deedwatch.operators.requests import deduplicate_requests
from deedwatch.operators.running import max_before, with_running_aggregates
from deedwatch.plans.drift.refresh import get_overdue_drift
from deedwatch.plans.feed.copies import every_copy
from deedwatch.plans.feed.cursors import with_cursor_positions
from deedwatch.sources.key_values import read_cursor
from deedwatch.sources.store import Store, Transaction
from deedwatch.sources.workspace import materialise

# Reported when a gauge's value cannot be read.
INVALID_VALUE_SENTINEL = -99


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    combined = _union_by_name(*single_row_dfs)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def record_day_start(transaction: Transaction, day: date, seq: int | None) -> None:
    """Record the source's starting sequence number for `day`; `seq` is None if the source did not respond."""
    transaction.mark(
        "day_start", {day.isoformat(): INVALID_VALUE_SENTINEL if seq is None else seq}
    )


def _get_today_start_seq(store: Store, today: date) -> DataFrame:
    """Return today's first sequence number as reported by the source, falling back to the landed deliveries.

    The ledger cannot be used: a stalled sync would be compared with itself and appear healthy.
    """
    reported_seq = store.marks.get("day_start", {}).get(today.isoformat())
    if reported_seq is None and store.has("feed_events"):
        today_events = store.read("feed_events").filter(
            F.col("registered_at")
            >= timestamp_ntz_literal(datetime.combine(today, time.min))
        )
        return today_events.agg(F.zeroifnull(F.min("seq")).alias("start_today"))
    return store.spark.sql(
        "SELECT bigint(:seq) AS start_today",
        {"seq": INVALID_VALUE_SENTINEL if reported_seq is None else reported_seq},
    )


def compute_gauges(store: Store, overdue_drift: DataFrame, now: datetime) -> DataFrame:
    """Compute the gauges for one store version and its `overdue_drift` as a single row."""
    cursor = store.read("sync_state").filter(F.col("state_key") == CURSOR_KEY)
    return _combine_single_rows(
        _get_today_start_seq(store, now.date()),
        cursor.agg(
            F.coalesce(
                F.max(parse_integer(F.col("state_value"))),
                F.lit(INVALID_VALUE_SENTINEL),
            ).alias("feed_cursor")
        ),
        store.read("unit_documents").agg(
            F.count_if(F.col("status") == DUE).alias("due_documents"),
            F.count_if(F.col("status") == FAILED).alias("failed_documents"),
        ),
        overdue_drift.agg(F.count("*").alias("drift_count")),
    ).select(
        "start_today",
        "feed_cursor",
        F.try_subtract("start_today", "feed_cursor").alias("feed_lag"),
        "due_documents",
        "failed_documents",
        "drift_count",
    )


def publish_gauges(
    transaction: Transaction, overdue_drift: DataFrame, now: datetime
) -> None:
    """Upsert the current gauges into the `gauges` table, keyed by `measured_at`."""
    gauges = compute_gauges(transaction.store, overdue_drift, now).withColumn(
        "measured_at", timestamp_ntz_literal(now)
    )
    transaction.merge("gauges", gauges, ["measured_at"])


def sync_gauges(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Return the health metrics as a single row: feed lag, due and failed documents, and overdue drift.

    `feed_lag` is today's first sequence number minus the cursor, so it is negative once the sync has caught up
    to today. A missing or non-integer cursor is reported as -99 rather than failing the other metrics, as is a
    starting sequence number that the source did not return.
    """
    store = Store(spark, data_dir, store_dir)
    return compute_gauges(store, get_overdue_drift(store, now, GRACE_PERIOD), now)


def feed_lag_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconstruct the feed lag at each logged same-day start-cursor request, to help detect stalls.

    `source_start` is the source's expected response: the lowest sequence number first registered that day as of
    the request, 0 if there is none, or -99 if the request failed. `feed_cursor` is the position a poller would
    have reached by accepting every page received up to that time.
    """
    store = Store(spark, data_dir, store_dir)
    day = F.col("at").cast("date")
    requests = store.read("request_log").withColumn("at", F.col("started_at"))
    same_day_requests = requests.filter(
        (F.col("route") == START_ROUTE) & (F.col("param_date") == day.cast("string"))
    )
    probes = materialise(deduplicate_requests(same_day_requests, "at", "http_status"))

    event_struct = F.struct("event.seq", "event.registered_at").alias("event")
    pages = materialise(
        decode_pages(store.read("feed_pages")).select(
            "page_id", "received_at", "event_pos", event_struct
        )
    )
    all_events = every_copy(store).unionByName(
        extract_page_events(pages), allowMissingColumns=True
    )
    first_registrations = (
        all_events.groupBy("seq").agg(F.min("registered_at").alias("at")).dropna()
    )
    page_max_seqs = pages.groupBy("page_id", F.col("received_at").alias("at")).agg(
        F.max("event.seq").alias("highest_seq")
    )
    initial_cursor = read_cursor(store)
    cursors = with_cursor_positions(page_max_seqs, initial_cursor).select(
        "at", F.struct("page_id", "cursor_after").alias("page")
    )

    # As-of lookup on a single timeline: each probe gets the latest day's lowest sequence number and the last page.
    timeline = materialise(_union_by_name(probes, first_registrations, cursors))
    inverted_seq = F.bitwise_not("seq").alias("lowness")
    day_start_key = F.when(
        F.col("seq").isNotNull(), F.struct(day.alias("day"), inverted_seq, "seq")
    )
    as_of_state = with_running_aggregates(
        timeline,
        order_by=["at", F.asc_nulls_first("request_id"), "seq"],
        start=max_before(day_start_key),
        last_page=max_before(F.col("page")),
    )
    expected_start = F.when(F.col("start.day") == day, F.col("start.seq")).otherwise(0)
    return as_of_state.filter("request_id IS NOT NULL").select(
        "request_id",
        F.col("at").alias("started_at"),
        F.when(F.col("http_status") == HTTP_OK, expected_start)
        .otherwise(INVALID_VALUE_SENTINEL)
        .alias("source_start"),
        F.coalesce("last_page.cursor_after", F.lit(initial_cursor)).alias(
            "feed_cursor"
        ),
        F.try_subtract("source_start", "feed_cursor").alias("feed_lag"),
    )
