"""Arithmetic on timezone-naive (`timestamp_ntz`) columns.

Several of Spark's datetime functions convert these values through the session time zone, which shifts them around
daylight saving transitions. The expressions here are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return `dt` as a `timestamp_ntz` literal."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end`."""
    return (end - start).cast("decimal(18,6)")


def time_bucket_index(time: Column, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing `time`. `bucket_size` must be in whole seconds."""
    return F.floor(
        F.floor(seconds_between(timestamp_ntz_literal(_EPOCH), time))
        / bucket_size.total_seconds()
    )


def hour_start(time: Column) -> Column:
    """Truncate `time` to the hour."""
    return F.make_timestamp_ntz(
        F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0)
    )


def to_utc_instant(time: Column) -> Column:
    """Interpret `time` as UTC, for functions that require timezone-aware timestamps."""
    return F.timestamp_seconds(seconds_between(timestamp_ntz_literal(_EPOCH), time))


def shortest_iso_text(time: Column) -> Column:
    """Format `time` as ISO 8601 at the coarsest lossless precision: minutes, seconds, milliseconds or microseconds."""
    formatted = F.to_csv(
        F.struct(time), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    )
    return F.when(
        time.isNotNull(), F.regexp_replace(formatted, r"((:00)?\.000)?000\z", "")
    )
