"""Audit the feed for sequence gaps, conflicting duplicates and late-arriving events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import PAGE_SIZE
from deedwatch.functions.times import seconds_between
from deedwatch.operators.events import deduplicate_deliveries
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.running import max_before, with_running_aggregates
from deedwatch.operators.seq_index import build_seq_index, unpacked
from deedwatch.operators.sizing import with_size_stats
from deedwatch.plans.feed.copies import every_copy
from deedwatch.sources.store import Store
from deedwatch.sources.tables import EVENT_COLUMNS

LATE_AFTER_SECONDS = 3600


def feed_gaps(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the sequence number ranges missing from both the ledger and the deliveries, for refetching."""
    index = build_seq_index(every_copy(Store(spark, data_dir, store_dir)))
    is_contiguous = (F.col("bits") == -1) & (F.col("previous") + 1).eqNullSafe(
        F.col("base")
    )
    return (
        unpacked(index.filter(~is_contiguous))
        .filter("seq > previous + 1")
        .selectExpr(
            "previous + 1 AS gap_start",
            "seq - 1 AS gap_end",
            "try_subtract(seq - 1, previous) AS n_absent",
        )
    )


def gap_refetch_plan(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Group feed gaps into ranges to refetch, so that one call covers all the gaps on a page.

    Gaps that start in the same block of `page_size` sequence numbers share a range, which runs from the cursor
    `from_seq` through `to_seq` and takes at most `max_calls` calls.
    """
    refetch_ranges = (
        feed_gaps(spark, data_dir, store_dir)
        .groupBy((F.col("gap_start") - F.pmod("gap_start", page_size)).alias("block"))
        .agg(
            (F.min("gap_start") - 1).alias("from_seq"),
            F.max("gap_end").alias("to_seq"),
            F.count("*").alias("n_gaps"),
            F.try_sum("n_absent").alias("n_absent"),
        )
    )
    max_calls = F.expr(f"try_subtract(to_seq - 1, from_seq) div {page_size:d} + 1")
    return refetch_ranges.drop("block").withColumn("max_calls", max_calls)


def feed_redelivery_conflicts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find sequence numbers with conflicting duplicates and list the columns that differ.

    The ledger silently keeps the first copy, so a correction by the source would otherwise go unnoticed.
    Duplicates are rare, so they are identified from the `seq` column alone and only their rows are compared.
    """
    events = every_copy(Store(spark, data_dir, store_dir)).filter("seq IS NOT NULL")
    duplicate_seqs = with_size_stats(
        events.groupBy("seq").count().filter("count > 1").select("seq")
    )
    variants = (
        skewed_lookup_join(events, duplicate_seqs, ["seq"], "left_semi")
        .groupBy(EVENT_COLUMNS)
        .count()
    )

    def has_conflict(name: str) -> Column:
        is_partially_null = F.count(name).between(1, F.count("*") - 1)
        return is_partially_null | (F.min(name) != F.max(name))

    value_columns = sorted(set(EVENT_COLUMNS) - {"seq"})
    return (
        variants.groupBy("seq")
        .agg(
            F.sum("count").alias("n_copies"),
            F.count("*").alias("n_variants"),
            F.array_compact(
                F.array(*(F.when(has_conflict(name), name) for name in value_columns))
            ).alias("differing"),
        )
        .filter("n_variants > 1")
    )


def feed_lateness(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count duplicates, out-of-order events and events more than an hour late, per arrival date."""
    deliveries = (
        Store(spark, data_dir, store_dir).read("feed_events").filter("seq IS NOT NULL")
    )
    delays = deliveries.select(
        "delivery_id",
        "seq",
        F.col("received_at").cast("date").alias("received_date"),
        seconds_between(F.col("registered_at"), F.col("received_at")).alias("delay"),
    )
    first_deliveries = with_running_aggregates(
        deduplicate_deliveries(delays),
        order_by=["delivery_id"],
        highest=max_before(F.col("seq")),
    )
    first_delivery_stats = first_deliveries.groupBy("received_date").agg(
        F.count("*").alias("n_firsts"),
        F.count_if(F.col("highest") > F.col("seq")).alias("n_out_of_order"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("n_late"),
        F.floor(F.max("delay")).cast("bigint").alias("max_delay_seconds"),
    )
    return (
        delays.groupBy("received_date")
        .agg(F.count("*").alias("n_deliveries"))
        .join(first_delivery_stats, "received_date", "left")
        .fillna(0, ["n_firsts", "n_out_of_order", "n_late"])
        .withColumn("n_repeats", F.col("n_deliveries") - F.col("n_firsts"))
        .select(
            "received_date",
            "n_deliveries",
            "n_repeats",
            "n_out_of_order",
            "n_late",
            "max_delay_seconds",
        )
    )
