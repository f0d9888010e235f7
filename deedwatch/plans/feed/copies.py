"""Combined view of the feed: ledger events and landed deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.sources.store import Store


def every_copy(store: Store) -> DataFrame:
    """Union the ledger with any landed deliveries, keeping duplicates. Ledger rows have a null `delivery_id`."""
    ledger = store.read("event_ledger").withColumn(
        "delivery_id", F.lit(None).cast("bigint")
    )
    return (
        ledger.unionByName(store.read("feed_events").drop("received_at"))
        if store.has("feed_events")
        else ledger
    )
