"""Ownership history, built from all fetched versions of each unit's payload.

A unit's versions are ordered by event sequence, not by fetch time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import SERIAL_NO
from deedwatch.operators.drift import master_ownerships
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.payloads import get_owner_versions
from deedwatch.operators.running import (
    count_before,
    last_before,
    with_running_aggregates,
)
from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise

_VERSION_ORDER = ["seq", "event_id"]


def _ownership_key(owner: Column) -> Column:
    """Encode level and number as a string key. Spark's array set functions hash strings but compare structs pairwise."""
    return F.concat(owner["level_code"].cast("string"), F.lit(":"), owner["nr"])


def _build_version_owner_sets(
    versions: DataFrame, key_func: Callable[[Column], Column]
) -> DataFrame:
    """Return each version's owners as the sorted set `held`, materialised so that the JSON is parsed only once."""
    owner_set = F.sort_array(F.array_distinct(F.transform("owners", key_func)))
    return materialise(
        versions.select("unit_id", *_VERSION_ORDER, owner_set.alias("held"))
    )


def ownership_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 table `ownership_history`: one row per contiguous version range of an owner's right.

    `to_seq` is the event that closed the interval, or null while it is open. Only changes between consecutive
    versions are exploded into rows, so an unchanged owner adds no rows regardless of the number of versions.
    """
    store = Store(spark, data_dir, store_dir)
    versions = _build_version_owner_sets(
        get_owner_versions(store.read("unit_payloads")), _ownership_key
    )
    numbered_versions = with_running_aggregates(
        versions,
        group_by=["unit_id"],
        order_by=_VERSION_ORDER,
        n_earlier=count_before(),
        held_before=last_before(F.col("held")),
    )
    previous_owners = F.coalesce("held_before", F.array())
    differences = numbered_versions.withColumns(
        {
            "came": F.array_except("held", previous_owners),
            "left": F.array_except(previous_owners, "held"),
        }
    )
    changes = differences.select(
        "unit_id",
        "seq",
        "n_earlier",
        F.array_size("came").alias("n_came"),
        F.posexplode(F.concat("came", "left")).alias("place", "holding"),
    ).select(
        "unit_id",
        "holding",
        "seq",
        "n_earlier",
        (F.col("place") < F.col("n_came")).alias("starts"),
    )
    intervals = with_running_aggregates(
        changes,
        group_by=["unit_id", "holding"],
        order_by=[F.desc("n_earlier")],
        ending=last_before(F.struct("seq", "n_earlier")),
    ).filter("starts")
    version_counts = versions.groupBy("unit_id").agg(F.count("*").alias("n_total"))
    history = skewed_lookup_join(
        intervals, version_counts, ["unit_id"], "inner"
    ).select(
        "unit_id",
        F.split("holding", ":", 2)[1].alias("nr"),
        F.split("holding", ":", 2)[0].cast("int").alias("level_code"),
        (F.col("n_earlier") + 1).alias("from_version"),
        F.col("seq").alias("from_seq"),
        F.col("ending.seq").alias("to_seq"),
        (F.coalesce("ending.n_earlier", "n_total") - F.col("n_earlier")).alias(
            "n_versions"
        ),
    )
    with store.transaction() as transaction:
        transaction.replace("ownership_history", history)
    return store.read("ownership_history")


def ownership_transfers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the events that changed a unit's owners, with the numbers added and removed and the count retained."""
    payloads = Store(spark, data_dir, store_dir).read("unit_payloads")
    transitions = with_running_aggregates(
        _build_version_owner_sets(
            get_owner_versions(payloads), lambda owner: owner["nr"]
        ),
        group_by=["unit_id"],
        order_by=_VERSION_ORDER,
        previous_seq=last_before(F.col("seq")),
        held_before=last_before(F.col("held")),
    )
    return transitions.filter("held != held_before").select(
        "event_id",
        "unit_id",
        "seq",
        "previous_seq",
        F.array_except("held", "held_before").alias("gained"),
        F.array_except("held_before", "held").alias("lost"),
        F.array_size(F.array_intersect("held", "held_before")).alias("n_kept"),
    )


def master_version_match(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find the latest version of each unit whose owners exactly match the master register.

    A match on an older version means the master only lags, by `versions_behind`; no match means a real discrepancy.
    """
    store = Store(spark, data_dir, store_dir)
    comparable_owners = F.filter("owners", lambda owner: owner["id_kind"] != SERIAL_NO)
    versions = _build_version_owner_sets(
        get_owner_versions(store.read("unit_payloads")).withColumn(
            "owners", comparable_owners
        ),
        _ownership_key,
    )
    versions = versions.select(
        "unit_id", F.struct(*_VERSION_ORDER).alias("version"), "held"
    )
    matched = _get_latest_matching_versions(
        versions, master_ownerships(store.read("master_owners"))
    )
    matched_seq = F.max("matched.seq")
    return (
        skewed_lookup_join(versions.drop("held"), matched, ["unit_id"])
        .groupBy("unit_id")
        .agg(
            F.count("*").alias("n_versions"),
            matched_seq.alias("matched_seq"),
            F.when(
                matched_seq.isNotNull(), F.count_if(F.expr("version > matched"))
            ).alias("versions_behind"),
        )
    )


def _get_latest_matching_versions(versions: DataFrame, master: DataFrame) -> DataFrame:
    """Return each unit's latest version whose owner set equals the master's.

    Master rows per unit are unbounded, so they are counted and joined rather than collected into an array: two
    sets are equal if they have the same size and one is a subset of the other.
    """
    owner_sets = versions.groupBy("unit_id", "held").agg(
        F.max("version").alias("version")
    )
    master_counts = master.groupBy("unit_id").agg(F.count("*").alias("n_master"))
    sets_with_counts = skewed_lookup_join(
        owner_sets, master_counts, ["unit_id"], stage=True
    )
    candidate_holdings = sets_with_counts.filter(
        F.array_size("held") == F.zeroifnull("n_master")
    ).select("unit_id", "version", F.explode_outer("held").alias("holding"))
    master_holdings = master.select(
        "unit_id",
        _ownership_key(F.struct("*")).alias("holding"),
        F.lit(True).alias("found"),
    )
    return (
        skewed_lookup_join(
            candidate_holdings, master_holdings, ["unit_id", "holding"], stage=True
        )
        .groupBy("unit_id", "version")
        .agg((F.count("found") == F.count("holding")).alias("agrees"))
        .filter("agrees")
        .groupBy("unit_id")
        .agg(F.max("version").alias("matched"))
    )


def payload_as_of_delivery(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """As-of join each delivery to its unit's most recently fetched payload at the time the delivery arrived.

    `newer_event` indicates whether the delivery made that payload stale. Fetches and deliveries are unioned into
    one timeline per unit, which avoids a range join of each delivery against all of its unit's payloads.
    """
    store = Store(spark, data_dir, store_dir)
    deliveries = store.read("feed_events").select(
        "unit_id", F.col("received_at").alias("at"), "delivery_id", "seq"
    )
    fetches = store.read("unit_payloads").select(
        "unit_id", F.col("fetched_at").alias("at"), *_VERSION_ORDER
    )
    is_fetch = F.col("delivery_id").isNull()
    timeline = with_running_aggregates(
        deliveries.unionByName(fetches, allowMissingColumns=True),
        group_by=["unit_id"],
        order_by=["at", F.asc_nulls_first("delivery_id"), *_VERSION_ORDER],
        fetch=last_before(F.when(is_fetch, F.struct("event_id", "seq", "at"))),
    )
    return timeline.filter(~is_fetch).select(
        "delivery_id",
        "unit_id",
        F.col("fetch.event_id").alias("payload_event_id"),
        F.col("fetch.seq").alias("payload_seq"),
        F.col("fetch.at").alias("fetched_at"),
        (F.col("seq") > F.col("fetch.seq")).alias("newer_event"),
    )
