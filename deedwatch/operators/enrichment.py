"""Evaluate retry rules and apply fetch results to due documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.domain import (
    FAILED,
    NON_RETRYABLE_ERRORS,
    HTTP_OK,
    MAX_ATTEMPTS,
    NO_EVENT_ID_REMARK,
    SYNCED,
    UNKNOWN_ERROR_REMARK,
)
from deedwatch.functions.strict_json import is_json_object, with_json_object
from deedwatch.operators.joins import prefilter_if_large, skewed_lookup_join
from deedwatch.operators.keyed import first_per_key
from deedwatch.operators.sizing import is_broadcastable, with_size_stats
from deedwatch.sources.tables import DOCUMENT_COLUMNS

SUCCESS = "success"
TERMINAL = "terminal"
EXHAUSTED = "exhausted"
PENDING = "pending"


def attempt_outcome() -> Column:
    """Return the fetch outcome for an attempt, or null if it should be retried or exceeds `MAX_ATTEMPTS`."""
    status = F.col("http_status")
    outcome = F.when(status == HTTP_OK, SUCCESS)
    for error_status, error_code in NON_RETRYABLE_ERRORS.items():
        outcome = outcome.when(
            (status == error_status) & F.col("body").contains(error_code), TERMINAL
        )
    return F.when(
        F.col("attempt") <= MAX_ATTEMPTS,
        outcome.when(F.col("attempt") == MAX_ATTEMPTS, EXHAUSTED),
    )


def get_fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """Return each event's first attempt with a final `outcome`. Attempt columns are null for pending fetches."""
    classified = attempts.withColumn("outcome", attempt_outcome()).drop(
        "body", "unit_id"
    )
    outcomes = first_per_key(
        classified,
        ["event_id"],
        F.when(F.col("outcome").isNotNull(), F.col("attempt_id")),
    )
    return outcomes.fillna({"outcome": PENDING})


def error_text() -> Column:
    """Return the operator-facing error message for a failed attempt."""
    return F.coalesce("message", F.lit(UNKNOWN_ERROR_REMARK))


def with_error_code(attempts: DataFrame) -> DataFrame:
    """Add `error_code` from the source's JSON error body, or null for any other body."""
    parsed = with_json_object(attempts, "error", F.col("body"), "code string")
    return parsed.withColumn("error_code", F.col("error.code")).drop("error")


def apply_attempt_outcomes(
    due_documents: DataFrame,
    attempts: DataFrame,
    payloads: DataFrame,
    synced_at: Column,
) -> DataFrame:
    """Return the updated due documents whose fetch has completed, with the `attempt_id` that completed it.

    A fetch only succeeds if its payload is also a well-formed JSON object. Failures preserve the existing payload
    and `updated_at`, so the unit's drift stays visible. `synced_at` may reference the attempt's `started_at`.
    """
    due_documents = due_documents.filter(F.col("event_id").isNotNull())
    # Few fetches belong to due documents. Accurate size statistics avoid shuffling the attempts and payloads.
    due_events = with_size_stats(due_documents.select("event_id").distinct())
    final_attempts = attempts.filter(attempt_outcome().isNotNull())
    if is_broadcastable(due_events):
        due_outcomes = with_size_stats(
            get_fetch_outcomes(final_attempts.join(due_events, "event_id", "left_semi"))
        )
    else:
        due_outcomes = with_size_stats(
            get_fetch_outcomes(final_attempts).join(due_events, "event_id", "left_semi")
        )
    is_valid = (F.col("outcome") == SUCCESS) & is_json_object(F.col("payload"))
    fetched_payloads = prefilter_if_large(
        payloads.select("event_id", "payload"), due_outcomes, "event_id"
    )
    results = due_outcomes.join(fetched_payloads, "event_id", "left").select(
        "event_id",
        "attempt_id",
        "started_at",
        "message",
        F.when(is_valid, F.col("payload")).alias("fetched"),
    )
    is_failed = F.col("fetched").isNull()
    updates = {
        "payload": F.coalesce("fetched", "payload"),
        "status": F.when(is_failed, FAILED).otherwise(SYNCED),
        "remark": F.when(is_failed, error_text()),
        "updated_at": F.when(is_failed, F.col("updated_at")).otherwise(synced_at),
    }
    completed = skewed_lookup_join(due_documents, results, ["event_id"], "inner")
    return completed.withColumns(updates).select(*DOCUMENT_COLUMNS, "attempt_id")


def apply_fetch_results(
    due_documents: DataFrame, attempts: DataFrame, payloads: DataFrame, now: Column
) -> DataFrame:
    """Return due documents updated from completed fetches, plus those marked as failed for having no event ID."""
    unfetchable = due_documents.filter(F.col("event_id").isNull()).withColumns(
        {"status": F.lit(FAILED), "remark": F.lit(NO_EVENT_ID_REMARK)}
    )
    return (
        apply_attempt_outcomes(due_documents, attempts, payloads, now)
        .drop("attempt_id")
        .unionByName(unfetchable)
    )
