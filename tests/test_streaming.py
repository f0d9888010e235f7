import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from operator import itemgetter

import pytest

from deedwatch.domain import DUE, SYNCED
from deedwatch.operators import joins
from deedwatch.plans.sync.application import state_reset
from deedwatch.plans.sync.upkeep import compact_store
from deedwatch.specs import spec_sql
from deedwatch.streaming.enrichment import stream_drift_maintenance, stream_payload_sync
from deedwatch.streaming.feed_activity import (
    stream_hourly_event_counts,
    stream_unit_bursts,
)
from deedwatch.streaming.ingest import feed_sync_stream, stream_ledger_append
from deedwatch.streaming.runner import Follow, Replay, Stream
from deedwatch.streaming.service_levels import (
    stream_event_payload_join,
    stream_latency_slo,
)
from tests.awkward_tables import EdgeCaseTables
from tests.builders import (
    NOW,
    attempt,
    to_multiset,
    deliveries,
    document,
    event,
    fetched,
    identity,
    master,
    minutes_from_now,
    owner,
    payload,
    get_physical_plan,
    collect_sorted_rows,
    connect_duckdb,
)

DRAIN = Follow(interval=None)

# Maps each streaming job to its incremental source tables and their key columns.
STREAMS = {
    feed_sync_stream: {"feed_events": "delivery_id"},
    stream_ledger_append: {"feed_pages": "page_id"},
    stream_payload_sync: {"fetch_attempts": "attempt_id"},
    stream_drift_maintenance: {"unit_payloads": "event_id"},
    stream_hourly_event_counts: {"feed_events": "delivery_id"},
    stream_unit_bursts: {"feed_events": "delivery_id"},
    stream_event_payload_join: {
        "feed_events": "delivery_id",
        "unit_payloads": "event_id",
    },
    stream_latency_slo: {"request_log": "request_id"},
}


@pytest.mark.parametrize("job", STREAMS)
def test_incremental_runs_match_full_recompute(site, job):
    # Keys are uncorrelated with event time, so much of the second half arrives weeks late.
    tables = EdgeCaseTables(seed=4).build()
    second_batch = {}
    for name, key in STREAMS[job].items():
        rows = sorted(tables[name], key=itemgetter(key))
        tables[name], second_batch[name] = (
            rows[: len(rows) // 2],
            rows[len(rows) // 2 :],
        )
    site.land(**tables).run(job, arrivals=Replay(batches=1))
    result_df = site.land(**second_batch).run(job, arrivals=Replay(batches=1))
    assert to_multiset(result_df.collect()) == to_multiset(
        connect_duckdb(site.data_dir).execute(spec_sql(job.__name__)).fetchall()
    )


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_failures_before_and_after_commit(
    site, stopped_at_commit, job
):
    site.land(**EdgeCaseTables(seed=3).build())
    with stopped_at_commit(1, published=True, mentioning='.batch": 0'):
        site.run(job, arrivals=Replay(batches=2))
    with stopped_at_commit(1, mentioning='.batch": 1'):
        site.run(job, arrivals=Replay(batches=2))
    expected = connect_duckdb(site.data_dir).execute(spec_sql(job.__name__)).fetchall()
    assert to_multiset(
        site.run(job, arrivals=Replay(batches=2)).collect()
    ) == to_multiset(expected)


def test_follow_mode_ingests_only_new_files(site):
    site.land(feed_events=deliveries(event(5), event(None))).run(
        feed_sync_stream, arrivals=DRAIN
    )
    site.land(feed_events=deliveries(event(5, unit_id=2), event(4), first_id=3))
    assert collect_sorted_rows(
        site.run(feed_sync_stream, arrivals=DRAIN), "unit_id", "seq"
    ) == [(1, 5)]
    assert site.table("event_ledger", "seq", "unit_id") == [(4, 1), (5, 1)]
    assert site.table("quarantined_deliveries", "delivery_id") == [2]
    assert site.store.marks["feed_position"] == 4


def test_batch_is_retried_on_commit_conflict(spark, site):
    store = site.land(feed_events=deliveries(event(5))).store
    seen_versions = []

    def append_with_conflict(transaction, batch_df):
        seen_versions.append(site.store.version)
        if len(seen_versions) == 1:
            with site.store.transaction() as concurrent_transaction:
                concurrent_transaction.append("numbers", spark.range(1).toDF("seq"))
        transaction.append("numbers", batch_df.select("seq"))

    stream = Stream(store, "numbers", DRAIN)
    stream.run(stream.read("feed_events", "delivery_id"), append_with_conflict)
    assert (seen_versions, site.table("numbers")) == ([1, 2], [0, 5])


def test_document_stays_due_until_terminal_attempt_arrives(site):
    site.land(
        unit_documents=[document(1, status=DUE)], unit_payloads=[fetched(1, payload())]
    )
    assert (
        site.land(fetch_attempts=[attempt(1, 1, 503)])
        .run(stream_payload_sync, arrivals=DRAIN)
        .isEmpty()
    )
    site.land(fetch_attempts=[attempt(2, 1, number=2, started_at=minutes_from_now(1))])
    assert collect_sorted_rows(
        site.run(stream_payload_sync, arrivals=DRAIN), "status", "updated_at"
    ) == [(SYNCED, minutes_from_now(1))]


def test_late_event_merges_adjacent_bursts(site):
    site.land(
        feed_events=deliveries(
            event(1, registered_at=minutes_from_now(-60)), event(3, registered_at=NOW)
        )
    )
    assert site.run(stream_unit_bursts, arrivals=DRAIN).count() == 2
    site.land(
        feed_events=deliveries(
            event(2, registered_at=minutes_from_now(-30)),
            event(3, registered_at=NOW),
            first_id=3,
        )
    )
    assert collect_sorted_rows(site.run(stream_unit_bursts, arrivals=DRAIN)) == [
        (1, minutes_from_now(-60), NOW, 3, 3)
    ]


def test_future_dated_event_does_not_make_other_events_late(site):
    next_year = NOW + timedelta(days=365)
    too_late = minutes_from_now(-24 * 60 - 1)
    site.land(feed_events=deliveries(event(1, registered_at=next_year))).run(
        stream_hourly_event_counts, arrivals=DRAIN
    )
    event_times = {1: next_year, 2: NOW, 3: too_late}
    site.land(
        feed_events=deliveries(
            *(event(seq, registered_at=ts) for seq, ts in event_times.items()),
            first_id=2,
        )
    )
    counts_df = site.run(stream_hourly_event_counts, arrivals=DRAIN)
    assert collect_sorted_rows(counts_df, "hour_start", "n_events") == [
        (NOW, 1),
        (next_year, 1),
    ]
    assert site.table("uncounted_deliveries", "seq", "reason") == [(3, "too_late")]


def test_follow_mode_marks_delivery_unserved_only_after_both_streams_pass_deadline(
    site,
):
    site.land(
        feed_events=deliveries(
            event(1), event(2), event(3, received_at=minutes_from_now(200))
        ),
        unit_payloads=[fetched(1, None, fetched_at=minutes_from_now(60))],
    )
    assert collect_sorted_rows(
        site.run(stream_event_payload_join, arrivals=DRAIN), "delivery_id", "served"
    ) == [(1, True)]
    site.land(
        feed_events=deliveries(event(4, received_at=minutes_from_now(201)), first_id=4),
        unit_payloads=[fetched(2, None, fetched_at=minutes_from_now(190))],
    )
    result_df = site.run(stream_event_payload_join, arrivals=DRAIN)
    assert collect_sorted_rows(result_df, "delivery_id", "served") == [
        (1, True),
        (2, False),
    ]


def test_payload_join_emits_results_for_very_late_deliveries(site):
    payloads = [
        fetched(seq, None, fetched_at=minutes_from_now(minutes))
        for seq, minutes in [(1, 300), (2, 5)]
    ]
    site.land(
        feed_events=deliveries(event(1, received_at=minutes_from_now(300))),
        unit_payloads=payloads,
    )
    site.run(stream_event_payload_join, arrivals=DRAIN)
    site.land(feed_events=deliveries(event(2), event(3), first_id=2))
    result_df = site.run(stream_event_payload_join, arrivals=DRAIN)
    assert collect_sorted_rows(result_df, "delivery_id", "served") == [
        (1, True),
        (2, True),
        (3, False),
    ]


def test_stream_reprocesses_all_input_after_state_reset(site):
    site.land(feed_events=deliveries(event(5))).run(feed_sync_stream)
    site.run(state_reset)
    assert collect_sorted_rows(site.run(feed_sync_stream), "unit_id", "seq") == [(1, 5)]


def test_compacted_rows_are_not_reprocessed(site):
    site.land(feed_events=deliveries(event(None))).run(stream_hourly_event_counts)
    site.run(compact_store, tables=["feed_events"])
    site.run(stream_hourly_event_counts)
    assert site.table("uncounted_deliveries", "delivery_id") == [1]


def test_running_stream_ingests_new_rows_until_stopped(spark, site):
    def wait_for_position(position):
        deadline = time.monotonic() + 120
        while site.store.marks.get("feed_position") != position:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    site.land(feed_events=deliveries(event(5)))
    with ThreadPoolExecutor() as pool:
        stream_future = pool.submit(
            site.run, feed_sync_stream, arrivals=Follow(timedelta(seconds=1))
        )
        try:
            wait_for_position(1)
            with site.store.transaction() as transaction:
                transaction.append(
                    "feed_events", site.store.read("feed_events").replace({1: 2, 5: 6})
                )
            wait_for_position(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(stream_future.result(), "unit_id", "seq") == [
        (1, 5),
        (2, 6),
    ]


@pytest.mark.parametrize(
    "job, pruned",
    [
        (feed_sync_stream, {"unit_documents": "SelectedBucketsCount: 1 "}),
        (stream_payload_sync, {"unit_documents": "EqualTo(event_id,"}),
        (stream_unit_bursts, {"unit_bursts": "GreaterThanOrEqual(burst_end,"}),
        (
            stream_drift_maintenance,
            dict.fromkeys(
                ["unit_documents", "master_by_unit", "known_numbers"],
                "SelectedBucketsCount: 1 ",
            )
            | {"drift": "EqualTo(unit_id,"},
        ),
    ],
)
def test_batch_scans_use_bucket_pruning_or_pushdown(
    site, as_if_large, written_plans, monkeypatch, job, pruned
):
    monkeypatch.setattr(joins, "ROW_GROUP_BYTES", 1)
    site.land(unit_documents=[document(unit_id, status=DUE) for unit_id in range(9)])
    site.land(master_owners=[master(8, "8")], person_identities=[identity("1")])
    for seq in 1, 2:
        written_plans.clear()
        site.land(
            feed_events=deliveries(
                event(seq, unit_id=seq, registered_at=NOW), first_id=seq
            ),
            fetch_attempts=[attempt(seq, seq)],
            unit_payloads=[fetched(seq, payload(owner("1")), unit_id=seq)],
        ).run(job, arrivals=DRAIN)
    for table, pruning_marker in pruned.items():
        (table_dir,) = site.store.describe(table).base or [f"/tables/{table}/"]
        scans = re.findall(
            rf"FileScan .*{re.escape(table_dir)}.*", "".join(written_plans)
        )
        assert scans and all(pruning_marker in scan for scan in scans)


def test_drift_maintenance_avoids_redundant_materialisation(
    site, as_if_large, written_plans
):
    site.land(unit_documents=[document(1, owner("1"))], master_owners=[master(1, "2")])
    site.land(
        person_identities=[identity("1"), identity("3")],
        unit_payloads=[fetched(2, payload(owner("3")))],
    )
    drift_df = site.run(stream_drift_maintenance, arrivals=DRAIN)
    assert collect_sorted_rows(drift_df, "nr") == ["2", "3"]
    assert all("Join" in plan for plan in written_plans if "/stage-" in plan)
    assert all(
        "Exchange" in plan
        for plan in written_plans
        if "/tables/unit_documents/" in plan
    )
    # Only the initial drift computation aggregates identities; every batch, including the first, reads the index.
    assert sum("/tables/identity_snapshot/" in plan for plan in written_plans) == 1
    assert get_physical_plan(drift_df).count("FileScan") == 2


def test_drift_resolves_and_reopens_with_nulls_and_duplicates(site, as_if_large):
    owners = [master(1, "2"), master(1, "2"), master(1, None), master(None, "2")]
    site.land(
        unit_documents=[document(1)],
        master_owners=owners,
        person_identities=[identity(None)],
    )
    null_key_drift = [(None, "2", None), (1, None, None)]
    for seq, raw_payload, expected in [
        (3, payload(owner("2")), null_key_drift),
        (2, payload(), null_key_drift),
        (5, None, null_key_drift),
        (4, payload(), [*null_key_drift, (1, "2", None)]),
    ]:
        drift_df = site.land(unit_payloads=[fetched(seq, raw_payload)] * 2).run(
            stream_drift_maintenance, arrivals=DRAIN
        )
        assert (
            collect_sorted_rows(drift_df, "unit_id", "nr", "person_class") == expected
        )
