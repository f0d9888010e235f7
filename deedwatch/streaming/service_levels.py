"""Monitor the service levels of the source and the fetcher by streaming their logs."""

from datetime import datetime, timedelta
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import CHANGED, NEW
from deedwatch.functions.times import timestamp_ntz_literal
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.requests import is_source_failure
from deedwatch.sources.store import Store, Transaction
from deedwatch.streaming.runner import StreamMode, Replay, Stream
from deedwatch.streaming.totals import add_to_totals, first_seen

SERVICE_DEADLINE = timedelta(hours=1)

# Minimum and maximum sentinel timestamps, with headroom so that date arithmetic does not overflow.
_DAWN = datetime(2, 1, 1)
_DUSK = datetime(9999, 1, 1)
_TimeRange = tuple[datetime, datetime]

_JOIN_TABLES = {
    "awaited_deliveries": "delivery_id bigint, received_at timestamp_ntz, event_id string, unit_id bigint",
    "offered_payloads": "event_id string, fetched_at timestamp_ntz",
    "delivery_service": (
        "delivery_id bigint, event_id string, unit_id bigint, served boolean, fetched_at timestamp_ntz,"
        " received_at timestamp_ntz"
    ),
}
_WINDOWS_SCHEMA = "service string, window_start timestamp_ntz, n_requests bigint, n_failed bigint, within_1s bigint"


def _get_watermarks(store: Store) -> list[datetime]:
    """Return the latest timestamps seen in the delivery and payload streams, in that order."""
    return [
        datetime.fromisoformat(watermark) for watermark in store.marks["service_clocks"]
    ]


def _set_watermarks(transaction: Transaction, *watermarks: datetime) -> None:
    transaction.mark(
        "service_clocks", [watermark.isoformat() for watermark in watermarks]
    )


def _write_deadline_outcomes(
    transaction: Transaction,
    deliveries: DataFrame,
    payloads: DataFrame,
    ranges: list[_TimeRange],
    cutoff: datetime,
) -> None:
    """Upsert new or changed outcomes for deliveries received within any of the time `ranges`.

    Table scans are limited to those ranges. An unserved delivery gets an outcome only if received before `cutoff`.
    """

    def in_ranges(time_col: Column, padding: timedelta = timedelta()) -> Column:
        return reduce(
            or_,
            (
                time_col.between(
                    timestamp_ntz_literal(start), timestamp_ntz_literal(end + padding)
                )
                for start, end in ranges
            ),
        )

    received_at = F.col("received_at")
    fetched_at = F.col("fetched_at")
    is_in_scope = in_ranges(received_at)
    candidate_payloads = payloads.filter(in_ranges(fetched_at, SERVICE_DEADLINE))
    is_served = fetched_at.between(
        received_at, received_at + F.lit(SERVICE_DEADLINE)
    ).eqNullSafe(True)
    outcomes = (
        skewed_lookup_join(
            deliveries.filter(is_in_scope), candidate_payloads, ["event_id"]
        )
        .filter(is_served | (received_at < timestamp_ntz_literal(cutoff)))
        .withColumns({"served": is_served, "fetched_at": F.when(is_served, fetched_at)})
        .join(
            transaction.store.read("delivery_service").filter(is_in_scope),
            ["delivery_id", "served"],
            "left_anti",
        )
    )
    transaction.merge("delivery_service", outcomes, ["received_at", "delivery_id"])


def _match_deliveries_to_payloads(
    transaction: Transaction, rows: DataFrame, patience: timedelta
) -> None:
    def append_and_union(table: str, new_df: DataFrame) -> DataFrame:
        stored = transaction.store.read(table)
        transaction.append(table, new_df.select(stored.columns))
        return stored.unionByName(new_df.select(stored.columns))

    bounds = rows.agg(
        *(F.struct(F.min(name), F.max(name)) for name in ("received_at", "fetched_at"))
    ).first()
    if not (
        ranges := [
            (earliest - SERVICE_DEADLINE, latest)
            for earliest, latest in bounds
            if earliest
        ]
    ):
        return
    old_watermarks = _get_watermarks(transaction.store)
    watermarks = [
        max(watermark, latest or watermark)
        for watermark, (_, latest) in zip(old_watermarks, bounds)
    ]
    _set_watermarks(transaction, *watermarks)
    newly_overdue = min(old_watermarks) - patience, min(watermarks) - patience
    deliveries = append_and_union(
        "awaited_deliveries", rows.filter("delivery_id IS NOT NULL")
    )
    payloads = append_and_union("offered_payloads", rows.filter("delivery_id IS NULL"))
    _write_deadline_outcomes(
        transaction,
        deliveries,
        payloads,
        [*ranges, newly_overdue],
        min(watermarks) - patience,
    )


def stream_event_payload_join(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    arrivals: StreamMode = Replay(),
    disorder: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Maintain `delivery_service`: for each delivery that needs a payload, whether it was fetched within an hour.

    A delivery is written when its payload arrives. It is marked unserved once both watermarks pass its deadline by
    `disorder` (the allowed lateness), or when a replay ends. Rows that arrive even later are not dropped: both sides
    of the join are persisted in tables, so late rows are still matched and any incorrect outcome is updated.
    """
    store = Store(spark, data_dir, store_dir)
    timeout = SERVICE_DEADLINE + disorder
    stream = Stream(store, "delivery_service", arrivals)
    stream.begin_with(
        lambda transaction: _set_watermarks(transaction, _DAWN, _DAWN), **_JOIN_TABLES
    )
    columns = ["delivery_id", "received_at", "event_id", "unit_id", "event_type"]
    deliveries = stream.read("feed_events", "received_at", columns)
    pending = deliveries.filter(
        F.col("event_id").isNotNull() & F.col("event_type").isin(NEW, CHANGED)
    )
    payloads = stream.read("unit_payloads", "fetched_at", ["event_id", "fetched_at"])
    stream.run(
        pending.unionByName(payloads, allowMissingColumns=True),
        partial(_match_deliveries_to_payloads, patience=timeout),
    )
    if isinstance(arrivals, Replay):
        with store.transaction() as transaction:
            open_ranges = [(min(_get_watermarks(store)) - timeout, _DUSK)]
            _write_deadline_outcomes(
                transaction,
                store.read("awaited_deliveries"),
                store.read("offered_payloads"),
                open_ranges,
                _DUSK,
            )
    return store.read("delivery_service").drop("received_at")


def _update_latency_windows(transaction: Transaction, log: DataFrame) -> None:
    new_requests = first_seen(transaction, "counted_requests", log, "request_id")
    # Pre-aggregate into 5-minute buckets so that partial counts, not requests, fan out to 12 sliding windows each.
    bucket_counts = new_requests.groupBy(
        "service", F.window("started_at", "5 minutes").alias("step")
    ).agg(
        F.count("*").alias("n_requests"),
        F.count_if(is_source_failure()).alias("n_failed"),
        F.count_if(F.col("duration_ms").between(0, 1000)).alias("within_1s"),
    )
    windowed = bucket_counts.withColumn(
        "window_start", F.window("step.start", "60 minutes", "5 minutes")["start"]
    )
    increments = windowed.groupBy("service", "window_start").agg(
        *(F.sum(name).alias(name) for name in ("n_requests", "n_failed", "within_1s"))
    )
    add_to_totals(
        transaction, "latency_windows", increments, ["service", "window_start"]
    )


def stream_latency_slo(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    arrivals: StreamMode = Replay(),
) -> DataFrame:
    """Maintain `latency_windows`: total, failed and within-one-second request counts per service and sliding hour.

    Log rows can be duplicated and arrive arbitrarily late, so counted request IDs are persisted in a table rather
    than in streaming state, which a watermark would have to expire.
    """
    stream = Stream(Store(spark, data_dir, store_dir), "latency_windows", arrivals)
    stream.begin_with(
        counted_requests="request_id bigint", latency_windows=_WINDOWS_SCHEMA
    )
    columns = ["request_id", "service", "started_at", "http_status", "duration_ms"]
    stream.run(
        stream.read("request_log", "request_id", columns), _update_latency_windows
    )
    return stream.store.read("latency_windows")
