"""Strict parsers for string columns.

Spark's casts accept padding, fractions and partial dates. These parsers first validate the whole string against
the expected format and return null if it does not match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = "[+-]?[0-9]+"
ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
ISO_DATE_TIME = ISO_DATE + r"T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
UUID = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"


def full_match(text: Column, pattern: str) -> Column:
    """Return whether all of `text` matches `pattern`. Unlike a `$` anchor, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def has_content(text: Column) -> Column:
    """Return whether `text` contains any character other than Unicode whitespace."""
    return text.rlike(r"\P{IsWhite_Space}")


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign; null if the input is invalid or overflows `data_type`."""
    return F.when(full_match(text, INTEGER), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string; null unless it is a valid calendar date."""
    return F.when(full_match(text, ISO_DATE), text.try_cast("date"))


def name_based_uuid(name: Column) -> Column:
    """Return the version 3 UUID of `name`: its MD5 digest with the RFC 4122 version and variant bits set."""
    digest = F.md5(name)
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_hex = F.overlay(F.overlay(digest, F.lit("3"), 13), variant, 17)
    return F.regexp_replace(
        uuid_hex, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
