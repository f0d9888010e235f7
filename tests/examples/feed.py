"""Examples for feed deliveries, pagination and lag. The truncated page is synthetic."""

from datetime import date, datetime

from deedwatch.domain import CHANGED, NEW, REMOVED
from tests.builders import (
    NOW,
    request_log_row,
    cursor_rows,
    deliveries,
    event,
    minutes_from_now,
    page,
)
from tests.examples import Example

DELIVERIES = Example(
    {
        "event_ledger": [
            event(
                1,
                event_type=NEW,
                registered_at=datetime(2026, 2, 26, 8),
                tax_unit_id=70,
            )
        ],
        "feed_events": deliveries(
            event(5, event_type=REMOVED, registered_at=minutes_from_now(-60)),
            event(2, registered_at=minutes_from_now(-60.5)),
            event(
                2,
                unit_id=9,
                event_type=NEW,
                registered_at=minutes_from_now(-60.5),
                tax_unit_id=70,
            ),
            event(None, unit_id=70, tax_unit_id=1),
            event(6, registered_at=datetime(2026, 3, 1, 12, 0, 7, 120_000)),
            event(7, event_type=None, municipality="0301"),
            event(2500, unit_id=3, event_id=None),
        ),
        "request_log": [
            request_log_row(1),
            request_log_row(1),
            request_log_row(2, param_from="2", param_limit="2"),
            request_log_row(3, param_from="2500"),
        ],
    },
    {
        "feed_summary": [(7, 1, 5, 2, 2500, 2501)],
        "event_type_counts": [(CHANGED, 3), (REMOVED, 1), ("ukjent", 1)],
        "feed_recent_events": [
            (7, 2, "event-7", "ukjent", "", "0301"),
            (6, 3, "event-6", CHANGED, "2026-03-01T12:00:07.120", None),
            (5, 4, "event-5", REMOVED, "2026-03-01T11:00", None),
            (2, 5, "event-2", CHANGED, "2026-03-01T10:59:30", None),
        ],
        "feed_gaps": [(3, 4, 2), (8, 2499, 2492)],
        "gap_refetch_plan": [(2, 2499, 2, 2494, 3)],
        "feed_lateness": [(NOW.date(), 6, 1, 1, 1, 3630)],
        "feed_redelivery_conflicts": [
            (2, 2, 2, ["event_type", "tax_unit_id", "unit_id"])
        ],
        "feed_request_replay": [
            (1, 0, 10, 6, 1, 2500),
            (2, 2, 2, 2, 5, 6),
            (3, 2500, 10, 0, None, None),
        ],
        "feed_start_cursors": [
            (date(2026, 2, 26), 1),
            (date(2026, 2, 27), 2),
            (date(2026, 2, 28), 2),
            (NOW.date(), 2),
        ],
        "event_lifecycle_anomalies": [
            (6, 1, CHANGED, 5, REMOVED, "changed_after_delete"),
            (2500, 3, CHANGED, None, None, "never_created"),
        ],
        "unit_lifetimes": [
            (1, 1, datetime(2026, 2, 26, 8), 5, minutes_from_now(-60), 2),
            (1, 6, datetime(2026, 3, 1, 12, 0, 7, 120_000), None, None, 1),
            (3, 2500, None, None, None, 1),
        ],
        "unit_lineage_groups": [(1, 1, 2, 1), (9, 1, 2, 1), (70, 70, 1, 1)],
    },
)

PAGES = Example(
    {
        "feed_pages": [
            page(
                1,
                {
                    "seq": 4,
                    "unit_id": "7",
                    "municipality": 301,
                    "registered_at": "2026-03-01T09:00:00.5",
                },
                None,
            ),
            page(
                2,
                {"seq": 9, "event_type": " NY"},
                from_seq=4,
                received_at=minutes_from_now(10),
            ),
            page(3, from_seq=9, body='{"events": [{"seq": 10}, {"se'),
            page(
                4,
                {"seq": 11},
                from_seq=9,
                http_status=500,
                received_at=minutes_from_now(30),
            ),
        ],
    },
    {
        "feed_page_parse": [
            (
                1,
                0,
                4,
                None,
                None,
                None,
                datetime(2026, 3, 1, 9, 0, 0, 500_000),
                None,
                "301",
            ),
            (1, 1, *[None] * 7),
            (2, 0, 9, None, None, None, None, " NY", None),
        ],
        "feed_cursor_chains": [(1, 1, 9, 2, 3), (4, 2, 9, 1, 1)],
    },
)


def _probe(request_id, offset_minutes, day="2026-03-01", **columns):
    return request_log_row(
        request_id,
        "/events/start",
        started_at=minutes_from_now(offset_minutes),
        param_date=day,
        **columns,
    )


PROBES = Example(
    {
        "sync_state": cursor_rows(3),
        "event_ledger": [event(2, registered_at=minutes_from_now(-721))],
        "feed_events": deliveries(
            event(2, registered_at=minutes_from_now(-30)),
            event(50, registered_at=minutes_from_now(-10)),
        ),
        "feed_pages": [
            page(1, event(8)),
            page(2, event(6), received_at=minutes_from_now(5)),
        ],
        "request_log": [
            _probe(1, -11),
            _probe(2, -10),
            *[_probe(3, 0)] * 2,
            _probe(4, 5, http_status=None),
            _probe(5, 5, day="2026-02-28"),
        ],
    },
    {
        "feed_lag_history": [
            (1, minutes_from_now(-11), 0, 3, -3),
            (2, minutes_from_now(-10), 50, 3, 47),
            (3, NOW, 50, 8, 42),
            (4, minutes_from_now(5), -99, 6, -105),
        ]
    },
)
