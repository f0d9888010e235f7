"""Bucket the documents table so that syncs do not have to shuffle its payloads."""

from deedwatch.operators.sizing import bucket_count, is_broadcastable
from deedwatch.sources.store import Store


def with_bucketed_documents(store: Store) -> Store:
    """Bucket the store's documents by `unit_id`, unless they are broadcastable or already bucketed.

    This one-time shuffle avoids reshuffling in every stage of every run to find the changed documents.
    """
    if not store.describe("unit_documents").n_buckets and not is_broadcastable(
        documents := store.read("unit_documents")
    ):
        with store.transaction() as transaction:
            transaction.replace_bucketed(
                "unit_documents", documents, "unit_id", bucket_count(documents)
            )
    return store
