"""Maintenance jobs: compact the store and populate a test store with synthetic data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import HTTP_OK
from deedwatch.operators.events import summarise_feed
from deedwatch.operators.sizing import bucket_count
from deedwatch.plans.ownership.reported import parse_compacted_owners
from deedwatch.plans.sync.landing import next_id
from deedwatch.sources.store import Store
from deedwatch.sources.synthetic import synthetic_events, synthetic_payload
from deedwatch.sources.tables import get_column_names

# Join keys of the two tables that contain payloads.
BUCKET_KEYS = {"unit_documents": "unit_id", "unit_payloads": "event_id"}


def compact_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tables: Sequence[str] = ()
) -> DataFrame:
    """Compact each of `tables` into a single directory, with a layout optimised for its read pattern.

    Documents and payloads are bucketed by their join key, so a sync shuffles only the rows it needs and a drift
    refresh parses only documents changed since compaction. Other tables are sorted by their first column, so
    filters on it can use file statistics for data skipping. Run this after the initial load, and again whenever
    layers make up a significant share of a table. Returns each table's new layout.

    A compacted table no longer reads from its landing directory. By default, the job therefore compacts only the
    documents and tables that jobs have added layers to, not tables that other tools continue to land.
    """
    store = Store(spark, data_dir, store_dir)
    snapshot = store.at(store.version)
    table_names = tables or _find_tables_to_compact(store)
    with store.transaction() as transaction:
        for name in table_names:
            df = store.read(name)
            if name in BUCKET_KEYS:
                transaction.replace_bucketed(
                    name, df, BUCKET_KEYS[name], bucket_count(df)
                )
            else:
                partitioned = df.repartitionByRange(df.columns[0], F.hash(*df.columns))
                transaction.replace(
                    name, partitioned.sortWithinPartitions(df.columns[0])
                )
    if "unit_documents" in table_names:
        with store.transaction() as transaction:
            parse_compacted_owners(transaction)

    def describe_layout(name: str) -> DataFrame:
        return store.read(name).agg(
            F.lit(name),
            F.count("*"),
            F.lit(len(snapshot.describe(name).layers)),
            F.lit(store.describe(name).n_buckets),
        )

    report = spark.createDataFrame(
        [], "table_name string, n_rows bigint, layers_folded int, n_buckets int"
    ).limit(0)
    return reduce(DataFrame.union, map(describe_layout, table_names), report)


def _find_tables_to_compact(store: Store) -> list[str]:
    table_names = {name for name, table in store.tables.items() if table.layers}
    if store.has("unit_documents") and not store.describe("unit_documents").n_buckets:
        table_names.add("unit_documents")
    return sorted(table_names)


def generate_feed(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    count: int,
    mix: str = "balanced"
) -> DataFrame:
    """Append `count` synthetic events to the store's feed, each with a successful fetch attempt and a payload.

    Intended for seeding test stores with input for `initial_load`. Returns the updated feed summary.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    store = Store(spark, data_dir, store_dir)

    def generate_ids(table: str, column: str) -> Column:
        return F.col("id") + next_id(store, table, column)

    seqs = spark.range(count).select(
        generate_ids("feed_events", "seq").alias("seq"), "id"
    )
    events = synthetic_events(seqs, mix).withColumns(
        {
            "delivery_id": generate_ids("feed_events", "delivery_id"),
            "attempt_id": generate_ids("fetch_attempts", "attempt_id"),
            "attempt": F.lit(1),
            "http_status": F.lit(HTTP_OK),
            "payload": synthetic_payload(),
            **dict.fromkeys(
                ["received_at", "started_at", "fetched_at"], F.col("registered_at")
            ),
            **dict.fromkeys(["body", "message"], F.lit(None).cast("string")),
        }
    )
    with store.transaction() as transaction:
        for name in ("feed_events", "unit_payloads", "fetch_attempts"):
            transaction.append(name, events.select(get_column_names(name)))
    return summarise_feed(store.read("feed_events")).withColumn(
        "n_generated", F.lit(count).cast("bigint")
    )
