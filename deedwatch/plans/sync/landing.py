"""Extract data from the two registers' live systems into the landing tables that all other jobs read."""

import math
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import (
    DEFAULT_NOW,
    DUE,
    FREEHOLD,
    HTTP_OK,
    PAGE_SIZE,
    PARALLEL_CALLS,
    PAYLOAD_ROUTE,
)
from deedwatch.operators.enrichment import SUCCESS, TERMINAL, get_fetch_outcomes
from deedwatch.operators.joins import lookup_join
from deedwatch.operators.keyed import first_per_key
from deedwatch.operators.running import count_before, with_running_aggregates
from deedwatch.plans.documents.enrichment import (
    invalidate_attempts,
    filter_active_attempts,
)
from deedwatch.plans.feed.audits import gap_refetch_plan
from deedwatch.plans.sync.health import record_day_start
from deedwatch.sources.key_values import read_cursor
from deedwatch.sources.master_database import MasterDatabase
from deedwatch.sources.recording import Recording
from deedwatch.sources.remote import Client, Source
from deedwatch.sources.store import Store, Transaction
from deedwatch.sources.tables import SCHEMAS, get_column_names
from deedwatch.sources.workspace import materialise, passing_stages

# Maximum number of fetches repeated after an interruption.
FETCHES_PER_COMMIT = 50_000


def pull_master(
    transaction: Transaction, database: MasterDatabase, with_owner_class: bool = True
) -> None:
    """Overwrite `master_owners` and `person_identities` with current data from the master register's database."""
    store = transaction.store
    previous_owners = (
        store.read("master_owners") if store.has("master_owners") else None
    )
    owners = database.owners(store.spark, known_units=previous_owners).filter(
        F.col("level_code") >= FREEHOLD
    )
    owner_class = F.col("owner_class") if with_owner_class else F.lit(None)
    casts = {
        "owner_class": owner_class.cast("string"),
        "level_code": F.col("level_code").cast("decimal(5,0)"),
    }
    current_owners = transaction.replace(
        "master_owners", owners.withColumns(casts)
    ).result()
    transaction.replace(
        "person_identities",
        database.identities(store.spark, known_numbers=current_owners),
    )


def land_pages(
    transaction: Transaction,
    client: Client | Recording,
    now: datetime,
    n_stretches: int = PARALLEL_CALLS,
    page_size: int = PAGE_SIZE,
    gaps: DataFrame | None = None,
) -> None:
    """Poll the feed from the stored cursor, plus the sequence ranges in `gaps`, and append to `feed_pages`.

    Pages after a cursor position that could not be fetched are logged but not landed. Landing them would advance
    the sync's cursor past unseen events; dropping them lets the next poll resume from the failed position.
    """
    spark = transaction.store.spark
    cursor = read_cursor(transaction.store)
    extent = client.extent(spark, cursor, now.date())
    record_day_start(transaction, now.date(), extent.day_start)
    seq_ranges = _split_feed_ranges(
        spark, cursor, max(extent.known_end, cursor + 1), n_stretches, page_size
    )
    if gaps is not None:
        seq_ranges = seq_ranges.unionByName(
            gaps.filter(F.col("from_seq") < cursor).select(seq_ranges.columns)
        )
    # Materialise the responses first so that downstream actions cannot trigger the requests again.
    pages = materialise(client.pages(seq_ranges)).withColumn(
        "received_at", F.col("started_at")
    )
    first_failed_seq = (
        pages.filter(F.col("gave_up") & (F.col("from_seq") >= cursor))
        .agg(F.min("from_seq"))
        .first()[0]
    )
    contiguous_pages = (
        pages
        if first_failed_seq is None
        else pages.filter(F.col("from_seq") <= first_failed_seq)
    )
    _append_with_sequential_ids(
        transaction, "feed_pages", contiguous_pages, ["from_seq", "received_at"]
    )
    _log_requests(transaction, extent.calls, pages)


def land_payloads(
    store: Store, client: Client | Recording, batch_size: int = FETCHES_PER_COMMIT
) -> None:
    """Fetch payloads for due documents into `unit_payloads` and `fetch_attempts`, about `batch_size` per commit."""
    store.create_if_missing(
        **{name: SCHEMAS[name] for name in ("unit_payloads", "fetch_attempts")}
    )
    pending = materialise(_get_pending_events(store))
    n_batches = math.ceil(pending.count() / batch_size)
    for batch_id in range(n_batches):
        with passing_stages(store.spark), store.transaction() as transaction:
            _fetch_and_land_payloads(
                transaction,
                client,
                pending.filter(F.pmod(F.xxhash64("event_id"), n_batches) == batch_id),
            )


def _get_pending_events(store: Store) -> DataFrame:
    """Return the events of due documents, excluding terminal failures and successes with a stored payload."""
    due_documents = store.read("unit_documents").filter(
        (F.col("status") == DUE) & F.col("event_id").isNotNull()
    )
    events = first_per_key(
        due_documents.select("event_id", "unit_id", "seq"), ["event_id"], "unit_id"
    )
    outcomes = get_fetch_outcomes(
        filter_active_attempts(store, store.read("fetch_attempts"))
    ).select("event_id", "outcome")
    payload_flags = store.read("unit_payloads").select(
        "event_id", F.lit(True).alias("has_payload")
    )
    joined = lookup_join(
        lookup_join(events, outcomes, ["event_id"]), payload_flags, ["event_id"]
    ).fillna({"has_payload": False})
    is_resolved = (F.col("outcome") == TERMINAL) | (
        (F.col("outcome") == SUCCESS) & F.col("has_payload")
    )
    return joined.filter(~is_resolved.eqNullSafe(True)).drop("outcome")


def _fetch_and_land_payloads(
    transaction: Transaction, client: Client | Recording, events: DataFrame
) -> None:
    """Fetch and land payloads for `events`. The new attempts supersede any earlier ones."""
    attempts = materialise(client.payloads(events.drop("has_payload")))
    is_success = F.col("http_status") == HTTP_OK
    fetched = attempts.filter(is_success).withColumnsRenamed(
        {"started_at": "fetched_at", "body": "payload"}
    )
    payloads = fetched.join(events.select("event_id", "has_payload"), "event_id")
    refetched = payloads.filter("has_payload").select("event_id", "payload")
    transaction.append(
        "unit_payloads",
        payloads.filter("NOT has_payload").select(get_column_names("unit_payloads")),
    )
    if not refetched.isEmpty():
        transaction.merge("refetched_payloads", refetched, ["event_id"])
    invalidate_attempts(transaction, events)
    attempt_log = attempts.withColumn(
        "body", F.when(is_success, None).otherwise(F.col("body"))
    )
    _append_with_sequential_ids(
        transaction,
        "fetch_attempts",
        attempt_log,
        ["started_at", "event_id", "attempt"],
    )
    _log_requests(transaction, attempts)


def _log_requests(transaction: Transaction, *request_dfs: DataFrame) -> None:
    columns = {
        "service": F.when(F.col("route") == PAYLOAD_ROUTE, "payload").otherwise("feed"),
        "http_method": F.lit("GET"),
        **{
            f"param_{name}": F.col("parameters")[name]
            for name in ("from", "limit", "date", "event_id")
        },
        "error_class": F.when(
            F.col("http_status").isNull(), F.substring_index("message", ":", 1)
        ),
    }
    log_dfs = (
        df.withColumns(columns).select(get_column_names("request_log")[1:])
        for df in request_dfs
    )
    order_by = ["started_at", "route", "param_from", "param_event_id"]
    _append_with_sequential_ids(
        transaction, "request_log", reduce(DataFrame.union, log_dfs), order_by
    )


def master_database_pull(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    database: MasterDatabase,
    with_owner_class: bool = True,
) -> DataFrame:
    """Extract owners and identities from the master register's database over parallel connections.

    The filter for ownership rows is pushed down to the database. Only `identity_reference_check` requires
    `with_owner_class`. Overwrites the store's `master_owners` and `person_identities` and returns their counts.
    """
    store = Store(spark, data_dir, store_dir)
    with store.transaction() as transaction:
        pull_master(transaction, database, with_owner_class)

    def get_table_counts(name: str) -> DataFrame:
        counts = F.count("*").alias("n_rows"), F.count_distinct("nr").alias("n_numbers")
        return store.read(name).agg(F.lit(name).alias("table_name"), *counts)

    return get_table_counts("master_owners").unionByName(
        get_table_counts("person_identities")
    )


def remote_fetch_landing(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    source: Source | Recording,
    now: datetime = DEFAULT_NOW,
    parallelism: int = PARALLEL_CALLS,
    page_size: int = PAGE_SIZE,
    fetches_per_commit: int = FETCHES_PER_COMMIT,
    refetch_gaps: bool = False,
) -> DataFrame:
    """Poll the feed from the stored cursor and fetch the missing payloads of due documents.

    At most `parallelism` requests are in flight. Responses, including failures, are appended to `feed_pages`,
    `fetch_attempts` and `unit_payloads` for the sync to ingest, and every request is logged in `request_log`. An
    interrupted job resumes from its last commit. Returns the request count per route and status.

    With `refetch_gaps`, it also polls the sequence ranges from `gap_refetch_plan`. Those events are behind the
    cursor, so applying them requires a `feed_sync` with `fill_gaps`.
    """
    store = Store(spark, data_dir, store_dir)
    client = (
        source
        if isinstance(source, Recording)
        else Client(source, parallelism, page_size)
    )
    first_request_id = next_id(store, "request_log", "request_id")
    with passing_stages(spark):
        gaps = (
            gap_refetch_plan(spark, data_dir, store_dir, page_size=page_size)
            if refetch_gaps
            else None
        )
        with store.transaction() as transaction:
            land_pages(transaction, client, now, parallelism, page_size, gaps)
        land_payloads(store, client, fetches_per_commit)
    requests = store.read("request_log").filter(F.col("request_id") >= first_request_id)
    return requests.groupBy("route", "http_status").agg(F.count("*").alias("n_calls"))


def next_id(store: Store, table: str, column: str) -> int:
    """Return the maximum value of `column` plus one, or 1 if the table is empty or does not exist."""
    return (
        store.read(table).agg(F.zeroifnull(F.max(column))).first()[0] + 1
        if store.has(table)
        else 1
    )


def _split_feed_ranges(
    spark: SparkSession, cursor: int, known_end: int, n_ranges: int, page_size: int
) -> DataFrame:
    """Split the feed from `cursor` to `known_end` into ranges; the last is open-ended to include newer events."""
    range_size = page_size * ((known_end - cursor) // (page_size * n_ranges) + 1)
    range_starts = spark.range(cursor, known_end, range_size).toDF("from_seq")
    to_seq = F.col("from_seq") + range_size
    return range_starts.withColumn("to_seq", F.when(to_seq < known_end, to_seq))


def _append_with_sequential_ids(
    transaction: Transaction, table: str, df: DataFrame, order_by: list[str]
) -> None:
    """Append `df` with sequential IDs in `order_by` order, continuing from the maximum of the table's first column."""
    id_column, *data_columns = get_column_names(table)
    first_id = next_id(transaction.store, table, id_column)
    numbered = with_running_aggregates(
        df.select(data_columns), order_by=order_by, offset=count_before()
    )
    transaction.append(
        table,
        numbered.select((F.col("offset") + first_id).alias(id_column), *data_columns),
    )
