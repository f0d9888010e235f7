import pytest

from deedwatch.domain import DELETED, DUE, NEW, REMOVED, SYNCED
from deedwatch.operators.events import decode_pages, extract_page_events
from deedwatch.plans.feed.cursors import feed_cursor_advance
from deedwatch.plans.feed.ingest import (
    MissingSequenceNumberError,
    event_routing,
    feed_sync,
    ledger_append,
)
from deedwatch.plans.feed.paging import feed_page_read, ledger_page_export
from deedwatch.plans.sync.application import state_reset
from deedwatch.sources.key_values import InvalidCursor, read_cursor
from deedwatch.sources.tables import EVENT_COLUMNS
from tests.awkward_tables import EdgeCaseTables
from tests.builders import (
    LONG_AGO,
    NOW,
    cursor_rows,
    deliveries,
    document,
    event,
    owner,
    page,
    payload,
    collect_sorted_rows,
)


def test_sync_appends_to_ledger_upserts_documents_and_advances_cursor(site):
    events = (
        event(1, 9),
        event(10, 1, NEW),
        event(11, 2, REMOVED),
        event(12, 3, None),
        event(13, None),
    )
    site.land(
        feed_pages=[page(1, *events)],
        unit_documents=[document(2, owner("1"), remark="checked")],
    )
    assert collect_sorted_rows(
        site.run(feed_sync),
        "unit_id",
        "seq",
        "status",
        "payload",
        "remark",
        "updated_at",
    ) == [
        (1, 10, DUE, None, None, NOW),
        (2, 11, DELETED, payload(owner("1")), "checked", NOW),
    ]
    assert site.table("event_ledger", "seq") == [10, 11, 12, 13]
    assert read_cursor(site.store) == 13


def test_stale_event_does_not_overwrite_newer_document(site):
    site.land(
        feed_pages=[page(1, event(5), event(7))],
        sync_state=cursor_rows(5),
        unit_documents=[document(1, seq=8)],
    )
    assert collect_sorted_rows(
        site.run(feed_sync), "seq", "status", "updated_at", "feed_cursor"
    ) == [(8, SYNCED, LONG_AGO, 7)]
    assert site.table("event_ledger", "seq") == [7]


def test_failed_polls_do_not_advance_cursor_and_are_quarantined_once(site):
    # The truncated body is synthetic test data.
    truncated_body = '{"events": [{"seq": 9}, {"se'
    pages = [
        page(1, event(8), http_status=500, body="oops"),
        page(2, body=truncated_body),
        page(3, event(None)),
    ]
    site.land(feed_pages=pages, sync_state=cursor_rows(5))
    site.run(feed_sync)
    site.run(feed_sync)
    assert read_cursor(site.store) == 5
    assert site.table("quarantined_pages", "page_id", "body") == [
        (1, "oops"),
        (2, truncated_body),
    ]
    assert site.table("quarantined_events", "page_id", "event_pos") == [(3, 0)]


@pytest.mark.parametrize("stored", ["", "ten", " 5", "5\n", "1_0", "٥", str(2**63)])
def test_invalid_cursor_fails_sync_before_any_write(site, stored):
    site.land(feed_pages=[page(1, event(2))], sync_state=cursor_rows(stored))
    with pytest.raises(InvalidCursor):
        site.run(feed_sync)
    assert not site.store.files.exists(site.store_dir)


def test_interrupted_sync_commits_nothing_and_reruns_ingest_exactly_once(
    site, stopped_at_commit
):
    site.land(feed_pages=[page(1, event(2))])
    with stopped_at_commit(1):
        site.run(feed_sync)
    assert (
        site.table("event_ledger"),
        site.table("unit_documents"),
        read_cursor(site.store),
    ) == ([], [], 1)
    site.run(feed_sync, now=LONG_AGO)
    site.land(feed_pages=[page(2, event(2, unit_id=5), event(3, unit_id=2))])
    assert collect_sorted_rows(site.run(feed_sync), "unit_id", "updated_at") == [
        (1, LONG_AGO),
        (2, NOW),
    ]
    assert site.table("event_ledger", "seq", "unit_id") == [(2, 1), (3, 2)]


def test_ingested_pages_are_reprocessed_after_cursor_reset(site):
    site.land(feed_pages=[page(7, event(2), event(3))]).run(feed_sync)
    assert (site.table("pages_taken"), site.store.marks) == (
        [7],
        {"pages_taken_up_to": 3},
    )
    site.run(state_reset)
    assert collect_sorted_rows(site.run(feed_sync), "seq", "feed_cursor") == [(3, 3)]
    assert site.table("event_ledger", "seq") == [2, 3]


def test_ledger_append_is_idempotent(site):
    site.land(
        event_ledger=[event(1, 1)],
        feed_events=deliveries(event(1, 9), event(2, None), event(2, 9), event(None)),
    )
    assert collect_sorted_rows(
        site.run(ledger_append), "seq", "unit_id", "appended"
    ) == [(1, 1, False), (2, None, True)]
    assert collect_sorted_rows(site.run(ledger_append), "seq", "appended") == [
        (1, False),
        (2, False),
    ]
    assert site.table("quarantined_deliveries", "delivery_id") == [4]


def test_strict_append_writes_nothing_when_sequence_number_is_missing(site):
    site.land(feed_events=deliveries(event(1), event(None)))
    with pytest.raises(MissingSequenceNumberError):
        site.run(ledger_append, strict=True)
    assert not site.store.files.exists(site.store_dir)


def test_routing_writes_applied_and_ignored_deliveries_to_separate_tables(site):
    site.land(
        feed_events=deliveries(event(1), event(2, None), event(3, event_type="NY"))
    ).run(event_routing)
    assert site.table("applied_deliveries", "seq", "target_status") == [(1, DUE)]
    assert site.table("ignored_deliveries", "seq", "routing") == [
        (2, "no_unit"),
        (3, "unknown_type"),
    ]


def test_page_starts_after_cursor_unless_inclusive(site):
    site.land(feed_events=deliveries(*map(event, [9, 3, 5, 5, 20])))
    assert collect_sorted_rows(
        site.run(feed_page_read, cursor=3, page_size=2), "event_pos", "seq"
    ) == [(0, 5), (1, 9)]
    assert collect_sorted_rows(
        site.run(feed_page_read, cursor=3, page_size=2, inclusive=True), "seq"
    ) == [3, 5]


def test_poll_delay_is_skipped_only_after_full_page(site):
    site.land(feed_pages=[page(1, event(2), event(3)), page(2), page(3, event(2))])
    trace_df = site.run(feed_cursor_advance, page_size=2)
    assert collect_sorted_rows(
        trace_df, "page_id", "cursor_after", "rewound", "wait_seconds"
    ) == [
        (1, 3, False, 0),
        (2, 3, False, 60),
        (3, 2, True, 60),
    ]


def test_ledger_round_trips_through_exported_pages(spark, site, as_if_large):
    site.land(event_ledger=EdgeCaseTables(seed=2).build()["event_ledger"])
    seqs = site.table("event_ledger", "seq")
    pages_df = site.run(ledger_page_export, page_size=30)
    assert collect_sorted_rows(pages_df.drop("body")) == [
        (1, 0, seqs[0], seqs[29], 30),
        (2, seqs[29], seqs[30], seqs[59], 30),
        (3, seqs[59], seqs[60], seqs[69], 10),
    ]
    assert collect_sorted_rows(
        spark.read.text(site.store.folder("ledger_pages"))
    ) == collect_sorted_rows(pages_df, "body")
    decoded_df = extract_page_events(
        decode_pages(
            pages_df.selectExpr("page_no AS page_id", "body", "200 AS http_status")
        )
    )
    assert [row[2:] for row in collect_sorted_rows(decoded_df)] == site.table(
        "event_ledger", *EVENT_COLUMNS
    )
