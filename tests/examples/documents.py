"""Examples for the document and fetch jobs. The malformed payloads and error bodies are synthetic."""

import json

from deedwatch.domain import CHANGED, DELETED, DUE, FAILED, REMOVED, SYNCED
from tests.builders import (
    LONG_AGO,
    NOW,
    attempt,
    cursor_rows,
    deliveries,
    document,
    event,
    fetched,
    master,
    minutes_from_now,
    payload,
)
from tests.examples import Example


def _patch(patch_id, unit_id, value):
    return {
        "patch_id": patch_id,
        "patched_at": NOW,
        "unit_id": unit_id,
        "patch_kind": "set_status",
        "new_value": value,
    }


DOCUMENTS = Example(
    {
        "unit_documents": [
            document(
                1,
                payload='{"wealth": {"asset_type": "farm"}, "owners": [null, 5]}',
                updated_at=NOW,
            ),
            document(2),
            document(3, status=DUE, payload=None, event_id=None, remark="note"),
            document(4, status="feil"),
        ],
        "unit_payloads": [fetched(1, "cut"), fetched(2, payload()), fetched(4, None)],
        "document_patches": [
            _patch(1, 1, FAILED),
            *[_patch(2, 9, "feil")] * 2,
            _patch(3, None, None),
        ],
        "state_changes": [
            {"change_id": 1, "changed_at": NOW, "change_kind": "set", "state_key": ""}
        ],
        "feed_events": deliveries(
            event(7, registered_at=minutes_from_now(-721)),
            *[event(30, registered_at=minutes_from_now(-720))] * 2,
            event(None, None)
        ),
        "sync_state": cursor_rows("+010"),
        "master_owners": [
            master(1, "recent"),
            master(2, "old"),
            master(9, "no document"),
        ],
    },
    {
        "document_lookup": [
            (1, True, 1, CHANGED, SYNCED, None, NOW, "farm", 2),
            (9, False, *[None] * 7),
        ],
        "document_status_counts": [
            (SYNCED, 2, 2, LONG_AGO),
            (DUE, 1, 0, LONG_AGO),
            ("feil", 1, 1, LONG_AGO),
            (FAILED, 0, 0, None),
            (DELETED, 0, 0, None),
        ],
        "oldest_documents_by_status": [
            (SYNCED, 1, 2, "event-2", None, LONG_AGO),
            (SYNCED, 2, 1, "event-1", None, NOW),
            (DUE, 1, 3, None, "note", LONG_AGO),
            ("feil", 1, 4, "event-4", None, LONG_AGO),
        ],
        "payload_lookup": [
            (1, "event-1", "new", NOW, "cut"),
            (2, "event-2", "same", NOW, payload()),
            (3, None, "no_event_id", None, None),
            (4, "event-4", "not_found", None, None),
        ],
        "sync_gauges": [(30, 10, 20, 1, 0, 2)],
        "table_constraint_report": [
            ("seq_not_null", 4, 1),
            ("unit_id_not_null", 4, 1),
            ("seq_unique", 4, 1),
            ("stored_status", 4, 1),
            ("patched_status", 4, 3),
            ("state_key_not_null", 1, 0),
            ("state_value_not_null", 1, 1),
        ],
    },
)

FETCHES = Example(
    {
        "fetch_attempts": [
            *[attempt(1, 1, 403, body=json.dumps({"code": "FFE-007"}))] * 2,
            attempt(2, 1, number=2),
            attempt(3, 2, 404, body="<p>FFE-007", message="gone"),
            attempt(4, 3, None, number=3),
            attempt(5, 4, number=4),
        ],
        "unit_payloads": [
            fetched(1, None, fetched_at=minutes_from_now(-60)),
            fetched(2, None, unit_id=2),
        ],
        "feed_events": deliveries(
            event(
                1,
                received_at=minutes_from_now(-120),
                registered_at=minutes_from_now(-120),
            ),
            event(
                2, unit_id=2, received_at=minutes_from_now(-61), registered_at=LONG_AGO
            ),
            event(
                3,
                unit_id=3,
                received_at=minutes_from_now(-60),
                registered_at=minutes_from_now(-60),
            ),
            event(4, unit_id=3, event_type=REMOVED, registered_at=NOW),
        ),
    },
    {
        "retry_outcomes": [
            ("event-1", "success", 2, 200, 2, 4, None),
            ("event-2", "terminal", 3, 404, 1, 0, "gone"),
            ("event-3", "exhausted", 4, None, 3, 12, "Ukjent feil"),
            ("event-4", "pending", *[None] * 5),
        ],
        "fetch_error_breakdown": [
            (NOW.date(), 403, "FFE-007", 1, 1, 0.2),
            (NOW.date(), 404, None, 1, 1, 0.2),
            (NOW.date(), None, None, 1, 1, 0.2),
        ],
        "fetch_log_audit": [
            ("event-2", "success_not_logged"),
            ("event-2", "several_units"),
            ("event-4", "payload_lost"),
            ("event-4", "too_many_attempts"),
        ],
        "sync_freshness": [
            (NOW.date(), 2, 1, 1, 0, 0),
            (LONG_AGO.date(), 1, 1, 0, 1, 1),
        ],
        "enrichment_backlog_timeline": [
            *(
                (minutes_from_now(-60 * hours), 0, 0)
                for hours in range(3, 14 * 24 + 13)
            ),
            (minutes_from_now(-120), 1, 1),
            (minutes_from_now(-60), 3, 2),
            (NOW, 3, 0),
        ],
    },
)
