"""Source latency and reliability metrics, computed from the request log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import PARALLEL_CALLS
from deedwatch.functions.times import to_utc_instant, hour_start
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.requests import (
    deduplicate_requests,
    is_source_failure,
    filter_valid_durations,
)
from deedwatch.operators.running import sum_before, with_running_aggregates
from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise

# Latency SLO thresholds and the published percentiles.
OBJECTIVES_MS = (100, 500, 1000, 2000, 5000)
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99}

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000


def latency_slo_histogram(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the requests within each latency SLO threshold, per service, method, status and I/O error."""
    request_log = filter_valid_durations(
        Store(spark, data_dir, store_dir).read("request_log")
    )
    status = F.col("http_status")
    requests = deduplicate_requests(
        request_log,
        "service",
        "http_method",
        F.coalesce(status.cast("string"), F.lit("IO_ERROR")).alias("status_tag"),
        F.coalesce(F.when(status.isNull(), F.col("error_class")), F.lit("")).alias(
            "error_tag"
        ),
        "duration_ms",
    )
    return requests.groupBy("service", "http_method", "status_tag", "error_tag").agg(
        F.count("*").alias("n_requests"),
        F.sum("duration_ms").alias("total_ms"),
        F.max("duration_ms").alias("max_ms"),
        *(
            F.count_if(F.col("duration_ms") <= limit).alias(f"le_{limit}")
            for limit in OBJECTIVES_MS
        ),
    )


def latency_percentiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute exact latency percentiles per route, interpolating linearly between adjacent durations.

    Spark's built-in exact percentile collects all of a route's values in one task. This instead builds a histogram
    of durations, ranks it across tasks and keeps only the values at the required ranks.
    """
    requests = deduplicate_requests(
        filter_valid_durations(Store(spark, data_dir, store_dir).read("request_log")),
        "route",
        "duration_ms",
    )
    histogram = materialise(requests.groupBy("route", "duration_ms").count())
    totals = materialise(
        histogram.groupBy("route").agg(F.sum("count").alias("n_requests"))
    )
    ranked = with_running_aggregates(
        histogram,
        group_by=["route"],
        order_by=["duration_ms"],
        faster=sum_before(F.col("count")),
    )

    def get_duration_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("faster") <= rank, F.col("duration_ms")))

    def interpolate_percentile(quantile: float) -> Column:
        position = quantile * (F.col("n_requests") - 1)
        lower = get_duration_at_rank(F.floor(position))
        upper = get_duration_at_rank(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        skewed_lookup_join(ranked, totals, ["route"], "inner")
        .groupBy("route", "n_requests")
        .agg(
            *(
                interpolate_percentile(quantile).alias(name)
                for name, quantile in PERCENTILES.items()
            )
        )
    )


def latency_percentiles_approx(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate latency percentiles per route and day using mergeable, bounded-size quantile sketches."""
    request_log = filter_valid_durations(
        Store(spark, data_dir, store_dir).read("request_log")
    )
    requests = deduplicate_requests(
        request_log,
        "route",
        F.col("started_at").cast("date").alias("request_date"),
        "duration_ms",
    )
    daily = requests.groupBy("route", "request_date").agg(
        F.count("*").alias("n_requests"),
        F.percentile_approx(
            "duration_ms", list(PERCENTILES.values()), RANK_ACCURACY
        ).alias("estimates"),
    )
    return daily.withColumns(
        {name: F.col("estimates")[i] for i, name in enumerate(PERCENTILES)}
    ).drop("estimates")


def request_concurrency(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    limit: int = PARALLEL_CALLS,
) -> DataFrame:
    """Report peak concurrency at request start and the number of requests exceeding `limit`, per service and hour.

    Each request emits +1 at its start and -1 at its end, so a running sum replaces a self-join on overlapping
    intervals. Intervals are half-open: a request that ends as another starts does not overlap it.
    """
    requests = deduplicate_requests(
        filter_valid_durations(Store(spark, data_dir, store_dir).read("request_log")),
        "service",
        "started_at",
        "duration_ms",
    )
    start_micros = F.unix_micros(to_utc_instant(F.col("started_at")))
    duration_micros = F.greatest(F.col("duration_ms") * 1000, F.lit(1)).try_cast(
        "bigint"
    )
    deltas = F.array(
        F.struct(start_micros.alias("at"), F.lit(1).alias("step")),
        F.struct(
            F.try_add(start_micros, duration_micros).alias("at"),
            F.lit(-1).alias("step"),
        ),
    )
    request_starts = with_running_aggregates(
        requests.select(
            "service",
            "request_id",
            hour_start(F.col("started_at")).alias("hour_start"),
            F.inline(deltas),
        ),
        group_by=["service"],
        order_by=[F.asc_nulls_last("at"), "step", "request_id"],
        in_flight=sum_before(F.col("step")),
    ).filter("step = 1")
    return request_starts.groupBy("service", "hour_start").agg(
        F.count("*").alias("n_requests"),
        (F.max("in_flight") + 1).alias("peak_in_flight"),
        F.count_if(F.col("in_flight") >= limit).alias("n_over_limit"),
    )


def service_outage_periods(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_failures: int = 3,
) -> DataFrame:
    """Find periods in which a service had at least `min_failures` consecutive failures, with their recovery times.

    This is a gaps-and-islands grouping: a period's failures and the success that ends it all have the same number
    of preceding successes, so that count serves as the grouping key.
    """
    request_log = Store(spark, data_dir, store_dir).read("request_log")
    failed = F.col("failed")
    requests = with_running_aggregates(
        deduplicate_requests(
            request_log, "service", "started_at", is_source_failure().alias("failed")
        ),
        group_by=["service"],
        order_by=["started_at", "request_id"],
        period=sum_before((~failed).cast("int")),
        n_failed_before=sum_before(failed.cast("int")),
    )
    periods = requests.groupBy("service", "period").agg(
        F.min_by("request_id", "n_failed_before").alias("first_request_id"),
        F.min("started_at").alias("started_at"),
        F.max(F.when(failed, F.col("started_at"))).alias("last_failure_at"),
        F.max(F.when(~failed, F.col("started_at"))).alias("recovered_at"),
        F.count_if(failed).alias("n_failures"),
    )
    return periods.filter(F.col("n_failures") >= min_failures).select(
        "first_request_id",
        "service",
        "started_at",
        "last_failure_at",
        "recovered_at",
        "n_failures",
    )
