"""Feed pagination: page reads, start cursors and full exports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedwatch.domain import DEFAULT_NOW, PAGE_SIZE
from deedwatch.operators.events import top_n_events
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.requests import validate_page_requests
from deedwatch.operators.seq_index import build_seq_index, unpacked, with_rank
from deedwatch.plans.feed.copies import every_copy
from deedwatch.sources.key_values import read_cursor
from deedwatch.sources.store import Store
from deedwatch.sources.tables import EVENT_COLUMNS
from deedwatch.sources.workspace import materialise


def feed_page_read(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cursor: int | None = None,
    page_size: int = PAGE_SIZE,
    inclusive: bool = False,
) -> DataFrame:
    """Read the page of events after `cursor`, which defaults to the stored cursor.

    With `inclusive` the page starts at the cursor itself. `event_pos` is the zero-based position in feed order.
    """
    store = Store(spark, data_dir, store_dir)
    cursor = read_cursor(store) if cursor is None else cursor
    unread_events = store.read("feed_events").filter(
        F.col("seq") >= cursor if inclusive else F.col("seq") > cursor
    )
    page = top_n_events(unread_events, page_size, F.asc)
    return page.select((F.col("position") - 1).alias("event_pos"), *EVENT_COLUMNS)


def feed_request_replay(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the event count and sequence bounds of the page for each valid logged request.

    The rank of a request's cursor is the number of events before its page. Both page bounds are then looked up
    by rank, so the cost does not depend on the requested page sizes.
    """
    store = Store(spark, data_dir, store_dir)
    valid_requests = validate_page_requests(store.read("request_log")).filter(
        "problem IS NULL"
    )
    requests = materialise(
        valid_requests.selectExpr("request_id", "from_seq AS seq", "page_limit")
    )
    index = materialise(build_seq_index(every_copy(store), probes=requests))
    ranked_seqs = materialise(unpacked(index).drop("previous"))
    n_events = F.least(F.col("page_limit"), ranked_seqs.count() - F.col("rank"))
    pages = (
        with_rank(requests, index)
        .withColumnRenamed("seq", "from_seq")
        .withColumn("n_events", n_events)
    )
    boundary_ranks = F.when(
        F.col("n_events") > 0,
        F.array(F.col("rank") + 1, F.col("rank") + F.col("n_events")),
    )
    page_bounds = pages.drop("previous").withColumn(
        "rank", F.explode_outer(boundary_ranks)
    )
    return (
        skewed_lookup_join(page_bounds, ranked_seqs, ["rank"], stage=True)
        .groupBy("request_id", "from_seq", "page_limit", "n_events")
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    )


def feed_start_cursors(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """For each date up to today, return the starting sequence number that covers all events on or after it.

    Sequence numbers do not follow event time, so this is the minimum over that date and all later dates.
    """
    events = every_copy(Store(spark, data_dir, store_dir)).dropna(
        subset=["seq", "registered_at"]
    )
    today = F.lit(now.date())
    event_date = F.col("registered_at").cast("date")
    daily_min_seqs = events.groupBy(event_date.alias("start_date")).agg(
        F.min("seq").alias("seq")
    )
    first_day = F.min("start_date")
    calendar = daily_min_seqs.agg(
        F.when(first_day <= today, F.sequence(first_day, today)).alias("days")
    )
    all_days = (
        daily_min_seqs.unionByName(
            calendar.select(F.explode("days").alias("start_date")),
            allowMissingColumns=True,
        )
        .groupBy("start_date")
        .agg(F.min("seq").alias("seq"))
    )
    # An unpartitioned window is safe here because there is only one row per date.
    start_seq = F.min("seq").over(Window.orderBy(F.desc("start_date")))
    return all_days.select("start_date", start_seq.alias("start_seq")).filter(
        F.col("start_date") <= today
    )


def ledger_page_export(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Serialise the ledger as feed pages from which an exact replica can be rebuilt.

    The `ledger_pages` export has one JSON page per line. Returns the pages with their request cursors.
    """
    store = Store(spark, data_dir, store_dir)
    ledger = store.read("event_ledger")
    ranked_events = with_rank(ledger, materialise(build_seq_index(ledger)))
    events = F.sort_array(F.collect_list(F.struct(*EVENT_COLUMNS))).alias("events")
    # Repartition before aggregating, since a map-side `collect_list` would not reduce the shuffle size.
    pages = materialise(
        ranked_events.withColumn("page_no", F.expr(f"(rank - 1) div {page_size:d} + 1"))
        .repartition("page_no")
        .groupBy("page_no")
        .agg(
            F.zeroifnull(F.min_by("previous", "seq")).alias("from_seq"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").cast("int").alias("n_events"),
            F.to_json(
                F.struct(events), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
            ).alias("body"),
        )
    )
    with store.transaction() as transaction:
        transaction.export("ledger_pages", pages.select("body").write.text)
    return pages
