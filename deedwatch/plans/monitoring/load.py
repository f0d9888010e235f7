"""Feed load metrics, estimated with bounded-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.operators.keyed import approx_most_frequent
from deedwatch.plans.feed.copies import every_copy
from deedwatch.sources.store import Store

# A HyperLogLog sketch of 2**15 registers takes 16 to 32 kilobytes and has a standard error of 0.6 percent.
HLL_LG_CONFIG_K = 15


def changed_units_rolling_approx(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct units changed per day and over a trailing 30-day window.

    The distinct unit count, not the event count, is the lower bound on payload fetches. One sketch per day is
    written to `daily_unit_sketches`; `hll_union_agg` over any date range gives the estimate for that range.
    """
    store = Store(spark, data_dir, store_dir)
    events = every_copy(store).dropna(subset=["unit_id", "registered_at"])
    daily_sketches = events.groupBy(
        F.col("registered_at").cast("date").alias("event_date")
    ).agg(F.hll_sketch_agg("unit_id", HLL_LG_CONFIG_K).alias("units"))
    with store.transaction() as transaction:
        transaction.replace("daily_unit_sketches", daily_sketches)
    return (
        store.read("daily_unit_sketches")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(29))))
        .groupBy(F.date_add("event_date", F.col("age")).alias("event_date"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("units"))).alias(
                "units_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("units")).alias("units_30d"),
        )
        .filter("units_1d IS NOT NULL")
    )


def hot_units_approx(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters (units with at least 1 / `one_in` of all deliveries) in one pass, without grouping by unit.

    With `10 * one_in` counters, the sketch has no false negatives and returns no unit below 65% of the threshold.
    """
    deliveries = (
        Store(spark, data_dir, store_dir)
        .read("feed_events")
        .filter("unit_id IS NOT NULL")
    )
    summary = deliveries.agg(
        approx_most_frequent(
            F.col("unit_id"), math.ceil(one_in / 0.65), counters=10 * one_in
        ).alias("frequent"),
        F.count("*").alias("total_deliveries"),
    )
    estimates = summary.select(
        F.inline("frequent").alias("unit_id", "est_deliveries"), "total_deliveries"
    )
    return estimates.filter(
        F.col("est_deliveries") * one_in >= F.col("total_deliveries")
    )
