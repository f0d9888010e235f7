"""Accessors for the store's key-value state table, primarily used for the feed cursor."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.domain import CURSOR_KEY, FIRST_CURSOR
from deedwatch.functions.text import INTEGER
from deedwatch.sources.store import Store, Transaction


class InvalidCursor(ValueError):
    """The stored cursor is not a 64-bit integer. The job fails because a fallback value could skip events."""


def create_key_value_table(transaction: Transaction) -> None:
    """Create or reset the table so that it contains only the initial feed cursor."""
    transaction.replace(
        "sync_state", _build_entry_df(transaction.store, CURSOR_KEY, str(FIRST_CURSOR))
    )


def get_value(store: Store, key: str, default: str | None = None) -> str:
    """Return the value for `key`. If it is missing, return `default`, or raise KeyError if no default is given."""
    row = (
        store.read("sync_state")
        .filter(F.col("state_key") == key)
        .select("state_value")
        .first()
    )
    if row is None and default is None:
        raise KeyError(key)
    return default if row is None else row.state_value


def set_value(transaction: Transaction, key: str, value: str) -> None:
    """Upsert a single key."""
    transaction.merge(
        "sync_state", _build_entry_df(transaction.store, key, value), ["state_key"]
    )


def delete_value(transaction: Transaction, key: str) -> None:
    """Delete a key if it exists."""
    entry_df = _build_entry_df(transaction.store, key, "")
    transaction.merge("sync_state", entry_df.limit(0), ["state_key"], deletes=entry_df)


def read_cursor(store: Store) -> int:
    """Return the last sequence number consumed from the feed."""
    raw_cursor = get_value(store, CURSOR_KEY, default=str(FIRST_CURSOR))
    if not re.fullmatch(INTEGER, raw_cursor) or not -(2**63) <= int(raw_cursor) < 2**63:
        raise InvalidCursor(f"The stored feed cursor {raw_cursor!r} is no integer")
    return int(raw_cursor)


def write_cursor(transaction: Transaction, cursor: int) -> None:
    """Store the last sequence number consumed from the feed."""
    set_value(transaction, CURSOR_KEY, str(cursor))


def _build_entry_df(store: Store, key: str, value: str) -> DataFrame:
    return store.spark.sql(
        "SELECT :key AS state_key, :value AS state_value", {"key": key, "value": value}
    )
