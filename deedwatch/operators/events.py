"""Parse, deduplicate and route events from feed pages and deliveries."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.domain import DELETED, DUE, EVENT_TYPES, HTTP_OK, REMOVED, UNKNOWN_TYPE
from deedwatch.functions.strict_json import evaluate_once, cast_fields, with_json_fields
from deedwatch.operators.joins import lookup_join, filter_to_batch_range
from deedwatch.operators.keyed import first_per_key, top_n
from deedwatch.operators.seq_index import count_seqs, top_n_seqs
from deedwatch.operators.sizing import spread
from deedwatch.sources.tables import EVENT_SCHEMA

PAGE_SCHEMA = f"events array<struct<{EVENT_SCHEMA}>>"


def _with_parsed_response(pages: DataFrame, schema: str) -> DataFrame:
    return with_json_fields(
        spread(pages),
        "answer",
        F.when(F.col("http_status") == HTTP_OK, F.col("body")),
        schema,
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Explode raw pages into one row per typed `event`, indexed by `event_pos`. Pages without events keep one row.

    A page is `readable` if the response is successful and contains a well-formed JSON object. The body is kept
    only for unreadable pages. Truncated pages yield no events, so that a partial response cannot advance
    the cursor.
    """
    is_readable = F.col("answer").isNotNull()
    return (
        _with_parsed_response(pages, PAGE_SCHEMA)
        .withColumns(
            {"readable": is_readable, "body": F.when(~is_readable, F.col("body"))}
        )
        .select(
            *pages.columns,
            "readable",
            F.posexplode_outer("answer.events").alias("event_pos", "event"),
        )
        .withColumn("event", cast_fields("event", EVENT_SCHEMA))
    )


def extract_page_events(decoded_pages: DataFrame) -> DataFrame:
    """Extract events from decoded pages, with their `page_id` and position in the page (`event_pos`)."""
    return decoded_pages.filter("event_pos IS NOT NULL").select(
        "page_id", "event_pos", "event.*"
    )


def summarise_pages(pages: DataFrame) -> DataFrame:
    """Summarise each raw page for cursor tracking, with `readable`, `n_events` and `highest_seq`."""
    seq_schema = "events array<struct<seq bigint>>"
    return _with_parsed_response(pages, seq_schema).select(
        "page_id",
        "from_seq",
        F.col("answer").isNotNull().alias("readable"),
        F.zeroifnull(F.array_size("answer.events")).alias("n_events"),
        evaluate_once(
            F.array_max(cast_fields("answer", seq_schema)["events"]["seq"])
        ).alias("highest_seq"),
    )


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep the first delivery of each sequence number. Later duplicates are dropped even if their content differs."""
    return first_per_key(
        spread(deliveries.filter(F.col("seq").isNotNull()), "seq"),
        ["seq"],
        "delivery_id",
    )


def deduplicate_page_events(events: DataFrame) -> DataFrame:
    """Keep the first event for each sequence number, ordered by page and position."""
    return first_per_key(
        events.filter(F.col("seq").isNotNull()),
        ["seq"],
        F.struct("page_id", "event_pos"),
    )


def top_n_events(
    deliveries: DataFrame, n: int, order: Callable[[str], Column]
) -> DataFrame:
    """Return the first delivery of each of the top `n` sequence numbers by `order`, with a 1-based `position`.

    The sequence numbers are selected from `seq` alone first, so full rows are read only from the matching files.
    """
    candidates = filter_to_batch_range(
        deliveries, top_n_seqs(deliveries, n, order), "seq"
    )
    return top_n(deduplicate_deliveries(candidates), n, [order("seq")], "position")


def summarise_feed(deliveries: DataFrame) -> DataFrame:
    """Return one row with the delivery and event counts and the first, last and next sequence numbers."""
    counts = count_seqs(deliveries).withColumnsRenamed(
        {"n_rows": "n_deliveries", "n_distinct": "n_events"}
    )
    return counts.withColumn("next_seq", F.try_add(F.zeroifnull("last_seq"), F.lit(1)))


def filter_new_events(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep events that are not yet in the ledger. Expects one event per sequence number."""
    return lookup_join(events, ledger.select("seq"), ["seq"], "left_anti")


def filter_applicable_events(events: DataFrame) -> DataFrame:
    """Keep events that can update a document: those with a unit ID and a known type."""
    return events.filter(
        F.col("unit_id").isNotNull() & F.col("event_type").isin(*EVENT_TYPES)
    )


def status_after_event() -> Column:
    """Return the document status that results from an applicable event."""
    return F.when(F.col("event_type") == REMOVED, DELETED).otherwise(DUE)


def type_or_unknown() -> Column:
    """Return the event type for reporting, replacing nulls with `UNKNOWN_TYPE`."""
    return F.coalesce("event_type", F.lit(UNKNOWN_TYPE)).alias("event_type")


def route(deliveries: DataFrame) -> DataFrame:
    """Add `routing` ("apply" or the reason for skipping the event) and the `target_status` of applied events."""
    routing = (
        F.when(F.col("seq").isNull(), "no_seq")
        .when(F.col("unit_id").isNull(), "no_unit")
        .when(F.col("event_type").isNull(), "no_type")
        .when(~F.col("event_type").isin(*EVENT_TYPES), "unknown_type")
        .otherwise("apply")
    )
    target_status = F.when(F.col("routing") == "apply", status_after_event())
    return deliveries.withColumn("routing", routing).withColumn(
        "target_status", target_status
    )
