"""Deduplicate, validate and classify logged requests to the source."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.domain import PAGE_ROUTE, PAYLOAD_ROUTE, START_ROUTE
from deedwatch.operators.validation import (
    Field,
    Rule,
    custom_rule,
    default,
    in_range,
    integer,
    iso_date,
    non_blank,
    positive,
    required,
    validate,
)


def deduplicate_requests(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `request_id` and `columns` and deduplicate, since log rows may be delivered more than once."""
    return log.select("request_id", *columns).distinct()


def filter_valid_durations(log: DataFrame) -> DataFrame:
    """Keep rows with a valid duration. Spark sorts NaN above infinity, so the upper bound excludes both."""
    return log.filter(
        (F.col("duration_ms") >= 0) & (F.col("duration_ms") < float("inf"))
    )


def is_source_failure() -> Column:
    """Check for a missing response or a server error. Client errors do not count as source failures."""
    return F.col("http_status").isNull() | (F.col("http_status") >= 500)


def _validate_requests(log: DataFrame, route: str, *fields: Field) -> DataFrame:
    return validate(
        deduplicate_requests(
            log.filter(F.col("route") == route), *(field.column for field in fields)
        ),
        fields,
    )


def validate_page_requests(log: DataFrame) -> DataFrame:
    """Validate page requests, returning `from_seq` and `page_limit` or the rejection reason."""
    return _validate_requests(
        log,
        PAGE_ROUTE,
        Field(
            "param_from", [integer("bigint"), positive(), default(0)], into="from_seq"
        ),
        Field(
            "param_limit",
            [integer("int"), in_range(1, 2**31 - 1, "must be > 0"), default(10)],
            into="page_limit",
        ),
    )


def validate_start_requests(
    log: DataFrame, today: date, extra_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Validate start cursor requests, returning `start_date` or the rejection reason."""
    not_in_future = custom_rule(
        lambda day: day <= F.lit(today), "cannot be in the future"
    )
    rules = [required(), iso_date(), not_in_future, *extra_rules]
    return _validate_requests(
        log, START_ROUTE, Field("param_date", rules, into="start_date")
    )


def validate_payload_requests(log: DataFrame) -> DataFrame:
    """Validate payload requests, returning `event_id` or the rejection reason."""
    return _validate_requests(
        log,
        PAYLOAD_ROUTE,
        Field("param_event_id", [required(), non_blank()], into="event_id"),
    )
