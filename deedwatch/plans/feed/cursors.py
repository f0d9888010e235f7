"""Track cursor positions across landed feed pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import PAGE_SIZE, POLL_INTERVAL_SECONDS
from deedwatch.operators.events import summarise_pages
from deedwatch.operators.graph import resolve_roots
from deedwatch.operators.keyed import first_per_key
from deedwatch.operators.running import last_before, with_running_aggregates
from deedwatch.sources.key_values import read_cursor
from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise


def with_cursor_positions(pages: DataFrame, initial_cursor: int) -> DataFrame:
    """Add `cursor_before` and `cursor_after`, derived from each page's `highest_seq` in `page_id` order."""
    with_previous_seq = with_running_aggregates(
        pages, order_by=["page_id"], earlier_seq=last_before(F.col("highest_seq"))
    )
    cursor_before = F.coalesce("earlier_seq", F.lit(initial_cursor))
    return with_previous_seq.withColumns(
        {
            "cursor_before": cursor_before,
            "cursor_after": F.coalesce("highest_seq", cursor_before),
        }
    )


def feed_cursor_advance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    page_size: int = PAGE_SIZE
) -> DataFrame:
    """Simulate a poller that accepts every page, returning its cursor and wait time after each one.

    The cursor is set to the page's highest sequence number, so a replayed page is flagged as `rewound`. The wait
    is skipped only after a full page, which suggests that more events are available.
    """
    store = Store(spark, data_dir, store_dir)
    return with_cursor_positions(
        materialise(summarise_pages(store.read("feed_pages"))), read_cursor(store)
    ).select(
        "page_id",
        "readable",
        "n_events",
        "cursor_after",
        (F.col("cursor_after") < F.col("cursor_before")).alias("rewound"),
        F.when(F.col("n_events") == page_size, 0)
        .otherwise(POLL_INTERVAL_SECONDS)
        .alias("wait_seconds"),
    )


def feed_cursor_chains(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """For each landed page's request cursor, find the final cursor reachable using only landed pages.

    Each page is an edge from its request cursor to its highest sequence number. At the end of a chain, a
    restart has to fetch from the source again.
    """
    pages = summarise_pages(Store(spark, data_dir, store_dir).read("feed_pages"))
    edges = first_per_key(
        pages.filter("highest_seq > from_seq"), ["from_seq"], "page_id"
    ).select(
        F.col("from_seq").alias("node"),
        "page_id",
        F.col("highest_seq").alias("target"),
        F.lit(1).cast("bigint").alias("n_pages"),
        F.col("n_events").cast("bigint"),
    )
    chains = resolve_roots(edges, totals=["n_pages", "n_events"])
    return chains.withColumnsRenamed({"node": "from_seq", "target": "final_cursor"})
