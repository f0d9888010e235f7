"""Validate the parameters of all logged requests against the source's rules."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import DEFAULT_NOW
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.requests import (
    validate_page_requests,
    validate_payload_requests,
    validate_start_requests,
)
from deedwatch.operators.validation import Rule
from deedwatch.sources.store import Store


def _write_accepted_and_rejected(
    store: Store, name: str, validated: DataFrame
) -> DataFrame:
    """Write `accepted_<name>` and `rejected_<name>`, and return their union."""
    accepted_table = f"accepted_{name}"
    rejected_table = f"rejected_{name}"
    with store.transaction() as transaction:
        target_table = F.when(F.col("problem").isNull(), accepted_table).otherwise(
            rejected_table
        )
        transaction.split(
            validated,
            target_table,
            **dict.fromkeys([accepted_table, rejected_table], validated.columns),
        )
    return store.read(accepted_table).unionByName(store.read(rejected_table))


def page_request_validation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse the cursor and page size of each page request, or report its first validation failure.

    Writes `accepted_page_requests` and `rejected_page_requests`.
    """
    store = Store(spark, data_dir, store_dir)
    validated = _write_accepted_and_rejected(
        store, "page_requests", validate_page_requests(store.read("request_log"))
    )
    return validated.select(
        "request_id", "from_seq", "page_limit", "bad_field", "problem"
    )


def start_request_validation(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    extra_rules: Sequence[Rule] = (),
) -> DataFrame:
    """Parse the date of each start-cursor request, or report its first validation failure.

    `extra_rules` are applied last, to the parsed date. Writes `accepted_start_requests` and
    `rejected_start_requests`.
    """
    store = Store(spark, data_dir, store_dir)
    validated = validate_start_requests(
        store.read("request_log"), now.date(), extra_rules
    )
    return _write_accepted_and_rejected(store, "start_requests", validated).select(
        "request_id", "start_date", "problem"
    )


def payload_request_validation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check that each payload request specifies an event ID and that a payload exists for that event.

    Requests without a valid event ID are written to `rejected_payload_requests`.
    """
    store = Store(spark, data_dir, store_dir)
    validated = _write_accepted_and_rejected(
        store, "payload_requests", validate_payload_requests(store.read("request_log"))
    )
    payload_lookup = store.read("unit_payloads").select("event_id", "unit_id")
    outcome = (
        F.when(F.col("problem").isNotNull(), "rejected")
        .when(F.col("unit_id").isNull(), "not_found")
        .otherwise("found")
    )
    joined = skewed_lookup_join(
        validated.select("request_id", "event_id", "problem"),
        payload_lookup,
        ["event_id"],
    )
    return joined.select("request_id", outcome.alias("outcome"), "unit_id")
