"""Compute a store's reported owners incrementally, without reparsing every payload on each run.

Parsing dominates the cost of a drift refresh, but few documents change between refreshes. Compaction therefore
materialises the owners of the compacted documents as a table, and only documents changed since then are parsed.
"""

from pyspark.sql import DataFrame

from deedwatch.operators.joins import filter_by_keys
from deedwatch.operators.payloads import get_reported_owners
from deedwatch.sources.store import Store, Transaction


def parse_compacted_owners(transaction: Transaction) -> None:
    """Write `compacted_owners`, bucketed like the compacted documents, and record which base it was built from."""
    documents_metadata = transaction.store.describe("unit_documents")
    owners = get_reported_owners(transaction.store.read("unit_documents"))
    transaction.replace_bucketed(
        "compacted_owners", owners, "unit_id", documents_metadata.n_buckets
    )
    transaction.mark("compacted_owners_of", documents_metadata.base)


def get_current_reported_owners(store: Store) -> DataFrame:
    """Return the reported owners of the store's documents, reusing `compacted_owners` where it is still valid."""
    documents_metadata = store.describe("unit_documents")
    if store.marks.get("compacted_owners_of") != documents_metadata.base:
        return get_reported_owners(store.read("unit_documents"))
    changed = store.read_layers(documents_metadata)
    return (
        store.read("compacted_owners")
        .join(changed, "unit_id", "left_anti")
        .unionByName(get_reported_owners(changed))
    )


def get_reported_owners_for_units(store: Store, units: DataFrame) -> DataFrame:
    """Return the reported owners of the given `units`, parsing only their payloads."""
    return get_reported_owners(
        filter_by_keys(
            store.read("unit_documents"), units.select("unit_id").distinct(), "unit_id"
        )
    )
