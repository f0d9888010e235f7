from datetime import date, datetime, timedelta

from deedwatch.domain import (
    DELETED,
    DUE,
    FAILED,
    NO_EVENT_ID_REMARK,
    REMOVED,
    SYNCED,
    UNKNOWN_ERROR_REMARK,
)
from deedwatch.plans.documents.changes import (
    document_patch_apply,
    document_repair,
    document_upsert,
    documents_as_of,
    keyvalue_apply,
)
from deedwatch.plans.documents.enrichment import (
    failed_document_requeue,
    payload_sync,
    payload_sync_round,
)
from deedwatch.plans.documents.reports import ledger_document_audit
from tests.builders import (
    LONG_AGO,
    NOW,
    attempt,
    cursor_rows,
    deliveries,
    document,
    event,
    fetched,
    owner,
    payload,
    collect_sorted_rows,
)

OLD, FRESH = payload(), payload(owner("1"))


def test_payload_sync_processes_each_due_document_independently(site):
    due_documents = [
        document(unit_id, status=DUE, remark="earlier error") for unit_id in range(1, 8)
    ]
    site.land(
        unit_documents=[
            *due_documents,
            document(8, status=DUE, event_id=None),
            document(9, status=DELETED),
        ],
        fetch_attempts=[
            attempt(1, seq=1, http_status=503),
            attempt(2, seq=1, number=2),
            attempt(3, seq=2, http_status=404, body="FFE-007", message="no data"),
            attempt(4, seq=2, number=2),
            attempt(5, seq=3, http_status=None, number=3),
            attempt(6, seq=4, http_status=403, body="FFE-007"),
            attempt(7, seq=5, message=""),
            attempt(8, seq=6, number=4),
            attempt(9, seq=9),
        ],
        unit_payloads=[
            *(fetched(seq, FRESH) for seq in (1, 2, 6, 7, 9)),
            fetched(5, "[]"),
        ],
    )
    expected = [
        (1, SYNCED, FRESH, None, NOW),
        (2, FAILED, OLD, "no data", LONG_AGO),
        (3, FAILED, OLD, UNKNOWN_ERROR_REMARK, LONG_AGO),
        (4, DUE, OLD, "earlier error", LONG_AGO),
        (5, FAILED, OLD, "", LONG_AGO),
        (6, DUE, OLD, "earlier error", LONG_AGO),
        (7, DUE, OLD, "earlier error", LONG_AGO),
        (8, FAILED, OLD, NO_EVENT_ID_REMARK, LONG_AGO),
        (9, DELETED, OLD, None, LONG_AGO),
    ]
    for now in (NOW, NOW + timedelta(hours=1)):
        documents_df = site.run(payload_sync, now=now)
        assert (
            collect_sorted_rows(
                documents_df, "unit_id", "status", "payload", "remark", "updated_at"
            )
            == expected
        )


def test_batches_process_oldest_documents_first_until_queue_is_empty(site):
    age_days_by_unit = {1: 1, 2: 5, 3: 1}
    site.land(
        unit_documents=[
            document(unit_id, status=DUE, updated_at=NOW - timedelta(days))
            for unit_id, days in age_days_by_unit.items()
        ],
        fetch_attempts=[attempt(seq, seq) for seq in age_days_by_unit],
        unit_payloads=[fetched(seq, FRESH) for seq in age_days_by_unit],
    )
    for expected in ([(1, 2, True), (2, 1, True)], [(1, 3, False)], []):
        assert (
            collect_sorted_rows(
                site.run(payload_sync_round, size=2),
                "queue_pos",
                "unit_id",
                "poll_again",
            )
            == expected
        )


def test_requeues_only_documents_with_exhausted_retries(site):
    site.land(
        unit_documents=[
            document(1, status=FAILED, remark="timeout"),
            document(2, status=FAILED),
            document(3),
        ],
        fetch_attempts=[
            attempt(1, 1, 503, 3),
            attempt(2, 2, 403, body="FFE-005"),
            attempt(3, 3, 503, 3),
        ],
    ).run(failed_document_requeue)
    assert site.table(
        "unit_documents", "unit_id", "status", "remark", "updated_at"
    ) == [
        (1, DUE, "timeout", NOW),
        (2, FAILED, None, LONG_AGO),
        (3, SYNCED, None, LONG_AGO),
    ]


def test_requeued_document_stays_due_until_new_fetch_attempt(site):
    site.land(
        unit_documents=[document(1, status=FAILED)],
        fetch_attempts=[attempt(1, 1, 503, 3)],
    )
    site.run(failed_document_requeue)
    assert collect_sorted_rows(site.run(payload_sync), "status") == [DUE]
    site.land(fetch_attempts=[attempt(2, 1)], unit_payloads=[fetched(1, FRESH)])
    assert collect_sorted_rows(site.run(payload_sync), "status", "payload") == [
        (SYNCED, FRESH)
    ]


def test_repair_fixes_missing_and_stale_documents(site):
    documents = [document(1, seq=4), document(2, seq=9), document(4, seq=8)]
    site.land(
        unit_documents=documents,
        event_ledger=[event(5, 1), event(6, 2), event(7, 3, REMOVED), event(8, 4)],
    )
    assert collect_sorted_rows(
        site.run(document_repair), "unit_id", "status", "payload"
    ) == [(1, DUE, OLD), (3, DELETED, None)]
    assert collect_sorted_rows(
        site.run(ledger_document_audit), "unit_id", "problem"
    ) == [(2, "ahead")]
    assert site.run(document_repair).isEmpty()


def test_upsert_is_idempotent_and_preserves_payloads_and_unmatched_documents(site):
    site.land(
        unit_documents=[document(1), document(2)],
        feed_events=deliveries(event(9, 1, REMOVED), event(8, 3)),
    )
    assert collect_sorted_rows(site.run(document_upsert), "unit_id", "outcome") == [
        (1, "updated"),
        (3, "inserted"),
    ]
    stored_rows = site.table("unit_documents", "unit_id", "status", "payload")
    assert stored_rows == [(1, DELETED, OLD), (2, SYNCED, OLD), (3, DUE, None)]
    assert collect_sorted_rows(site.run(document_upsert), "outcome") == [
        "skipped",
        "skipped",
    ]


def test_invalid_patches_are_quarantined_with_reason(site):
    changes = [
        (1, "set_remark", ""),
        (2, "set_status", FAILED),
        (2, "set_status", "feil"),
        (3, "set_remark", "x"),
    ]
    patches = [
        {
            "patch_id": patch_id,
            "patched_at": NOW,
            "unit_id": unit_id,
            "patch_kind": kind,
            "new_value": value,
        }
        for patch_id, (unit_id, kind, value) in enumerate(changes)
    ]
    site.land(
        unit_documents=[document(1), document(2)], document_patches=patches * 2
    ).run(document_patch_apply)
    assert site.table(
        "unit_documents", "unit_id", "payload", "status", "remark", "updated_at"
    ) == [
        (1, OLD, SYNCED, "", LONG_AGO),
        (2, OLD, FAILED, None, NOW),
    ]
    assert site.table("quarantined_patches", "patch_id", "problem") == [
        (2, "unknown_status"),
        (3, "no_document"),
    ]


def test_keyvalue_apply_is_idempotent(site):
    changelog = [
        ("set", "a", "1"),
        ("delete", "seq", None),
        ("set", "a", ""),
        ("set", "a", None),
    ]
    changes = [
        {
            "change_id": change_id,
            "changed_at": NOW,
            "change_kind": kind,
            "state_key": key,
            "state_value": value,
        }
        for change_id, (kind, key, value) in enumerate(changelog)
    ]
    site.land(sync_state=cursor_rows(5), state_changes=changes)
    assert (
        collect_sorted_rows(site.run(keyvalue_apply))
        == collect_sorted_rows(site.run(keyvalue_apply))
        == [("a", "", 2)]
    )
    assert site.table("quarantined_state_changes", "change_id") == [3]


def test_as_of_snapshot_stops_before_first_event_of_day_and_ignores_later_backdated_events(
    site,
):
    day_by_seq = {1: 3, 2: 10, 3: 4}
    site.land(
        event_ledger=[
            event(seq, registered_at=datetime(2025, 6, day))
            for seq, day in day_by_seq.items()
        ]
    )
    site.run(documents_as_of, day=date(2025, 6, 10))
    assert site.table("documents_as_of_20250610", "seq", "n_events") == [(1, 1)]
