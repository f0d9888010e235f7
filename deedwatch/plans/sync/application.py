"""Lifecycle of the local replica: initial load, scheduled runs, maintenance and reset."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import DEFAULT_NOW, FIRST_CURSOR, GENERATION, GRACE_PERIOD
from deedwatch.operators.drift import is_past_grace_period
from deedwatch.plans.documents.enrichment import enrich_documents
from deedwatch.plans.documents.layout import with_bucketed_documents
from deedwatch.plans.drift.refresh import get_drift_with_documents, refresh_drift
from deedwatch.plans.feed.ingest import ingest_deliveries, ingest_pages
from deedwatch.plans.sync.health import publish_gauges
from deedwatch.plans.sync.landing import land_pages, land_payloads, pull_master
from deedwatch.sources.key_values import (
    create_key_value_table,
    read_cursor,
    write_cursor,
)
from deedwatch.sources.master_database import MasterDatabase
from deedwatch.sources.remote import Client, Source
from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise, passing_stages

STATE_TABLES = ("event_ledger", "unit_documents", "sync_state")
RELOADED_TABLES = ("event_ledger", "unit_documents", "unit_payloads")


def _create_tables(store: Store, table_names: list[str]) -> None:
    if not table_names:
        return
    with store.transaction() as transaction:
        for name in table_names:
            if name == "sync_state":
                create_key_value_table(transaction)
            else:
                transaction.clear(name)


def initial_load(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Bootstrap the local replica: create its tables, ingest the full feed, then enrich the documents.

    Any landed ledger, documents or cursor are ignored. Each phase commits separately, so rerunning the job on
    the same store resumes from the last commit. Returns the documents.
    """
    store = Store(spark, data_dir, store_dir)
    _create_tables(store, [name for name in STATE_TABLES if name not in store.tables])
    with store.transaction() as transaction:
        ingest_deliveries(transaction, now)
    with passing_stages(spark), store.transaction() as transaction:
        enrich_documents(transaction, now)
    return store.read("unit_documents")


def register_sync_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    sync_feed: bool = True,
    sync_payloads: bool = True,
    source: Source | None = None,
    database: MasterDatabase | None = None,
) -> DataFrame:
    """Run the scheduled sync: ingest the feed, enrich the documents, refresh the drift and publish the gauges.

    Reads from the landed tables. If a `source` or `database` is given, its new data is landed as part of the run.

    Each stage commits atomically with a progress marker, so an interrupted run restarted with the same `now`
    skips the completed stages. With a different `now` they rerun, but they are idempotent. Returns the drift
    with each unit's document state; `counted` flags the rows past the grace period.
    """
    store = Store(spark, data_dir, store_dir)
    _create_tables(store, [name for name in STATE_TABLES if not store.has(name)])
    with_bucketed_documents(store)

    all_stages = [
        (
            "poll",
            sync_feed and source,
            partial(land_pages, client=Client(source), now=now),
        ),
        ("feed", sync_feed, partial(ingest_pages, now=now)),
        (
            "fetch",
            sync_payloads and source,
            lambda transaction: land_payloads(store, Client(source)),
        ),
        ("payloads", sync_payloads, partial(enrich_documents, now=now)),
        ("pull", database, partial(pull_master, database=database)),
        ("drift", True, refresh_drift),
    ]
    stages = {name: stage for name, enabled, stage in all_stages if enabled}

    run = {"now": now.isoformat(), "stages": list(stages)}
    unfinished_run = store.marks.get("unfinished_run")
    n_completed = (
        unfinished_run["done"] if unfinished_run and unfinished_run["run"] == run else 0
    )
    for stage_number, stage in enumerate(
        list(stages.values())[n_completed:], start=n_completed + 1
    ):
        with passing_stages(spark), store.transaction() as transaction:
            stage(transaction)
            transaction.mark("unfinished_run", {"run": run, "done": stage_number})

    drift = get_drift_with_documents(store, "status", "updated_at")
    drift = materialise(
        drift.withColumn("counted", is_past_grace_period(now, GRACE_PERIOD))
    )
    with store.transaction() as transaction:
        publish_gauges(transaction, drift.filter("counted"), now)
        transaction.mark("unfinished_run", None)
    return drift


def state_reset(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    tables: Sequence[str] = RELOADED_TABLES,
) -> DataFrame:
    """Truncate the ledger, documents and payloads and reset the cursor in one commit, ahead of a full reload.

    No files are deleted, so the previous version remains readable. A truncated table no longer reads from its
    landing directory, so omit the payloads from `tables` if another tool lands them. Streams restart from scratch
    on their next run. Returns the row counts before and after the reset.
    """
    store = Store(spark, data_dir, store_dir)
    snapshot = store.at(store.version)
    with store.transaction() as transaction:
        for name in tables:
            transaction.clear(name)
        write_cursor(transaction, FIRST_CURSOR)
        transaction.mark(GENERATION, store.marks.get(GENERATION, 0) + 1)

    def count_rows(name: str) -> DataFrame:
        combined = (
            snapshot.read(name)
            .selectExpr("true AS old")
            .unionByName(store.read(name).selectExpr("false AS old"))
        )
        return combined.agg(
            F.lit(name).alias("table_name"),
            F.count_if("old").alias("rows_cleared"),
            F.count_if(~F.col("old")).alias("rows_left"),
        )

    report = reduce(DataFrame.unionByName, map(count_rows, tables))
    return report.withColumn("feed_cursor", F.lit(read_cursor(store)).cast("bigint"))
