"""Test the landing jobs against in-process fakes. URLs and tokens are dummy values; no external calls are made."""

import io
import json
from dataclasses import replace
from urllib import error, request
from uuid import uuid4

import pytest

from deedwatch.domain import DUE, FAILED, SYNCED
from deedwatch.plans.documents.changes import document_patch_apply
from deedwatch.plans.documents.enrichment import payload_sync
from deedwatch.plans.feed.ingest import feed_sync
from deedwatch.plans.sync.application import register_sync_run
from deedwatch.plans.sync.landing import master_database_pull, remote_fetch_landing
from deedwatch.sources.master_database import MasterDatabase
from deedwatch.sources.remote import Response, Endpoint, HttpSource, call_with_retries
from deedwatch.sources.tables import SCHEMAS
from deedwatch.streaming.ingest import stream_ledger_append
from deedwatch.streaming.runner import Follow
from tests.builders import (
    NOW,
    Site,
    attempt,
    cursor_rows,
    document,
    event,
    fetched,
    master,
    owner,
    page,
    payload,
    get_physical_plan,
    collect_sorted_rows,
)


def scripted_source(
    feed_seqs, payload_responses, down_at=None, members=(), longest_page=1000
):
    """Build a fake source. Its class is defined locally so that it is pickled by value for the executors."""

    class FakeSource:
        pauses = []

        def get(self, route, parameters):
            if route == down_at:
                return Response(None, message="TimeoutError: slow")
            if route == "/events/start":
                return Response(
                    200, json.dumps({"seq": feed_seqs[len(feed_seqs) // 2]})
                )
            if route == "/events" and parameters["from"] == down_at:
                return Response(503, message="busy")
            if route == "/events":
                seqs = [seq for seq in feed_seqs if seq > parameters["from"]][
                    : min(parameters["limit"], longest_page)
                ]
                return Response(
                    200,
                    json.dumps({"events": [dict(members, seq=seq) for seq in seqs]}),
                )
            return payload_responses[parameters["event_id"]].pop(0)

        def pause(self, seconds):
            self.pauses.append(seconds)

    return FakeSource()


@pytest.mark.parametrize(
    "answers, pauses",
    [
        ([Response(200)], []),
        ([Response(None), Response(200)], [4]),
        ([Response(403, "FFE-005")], []),
        ([Response(403, "FFE-007"), Response(404), Response(500)], [4, 8]),
    ],
)
def test_request_is_retried_with_backoff_until_terminal_response(answers, pauses):
    source = scripted_source([], {"a": [*answers, Response(200, "one too many")]})
    assert [
        call.answer for call in call_with_retries(source, "/payload", {"event_id": "a"})
    ] == answers
    assert source.pauses == pauses


def test_sync_runs_from_landed_responses_alone(site):
    feed_seqs = [seq for seq in range(1, 90) if seq % 7]
    responses = {
        "event-1": [Response(503, message="busy"), Response(200, payload())],
        "event-2": [Response(404, "FFE-007", "no data")],
        "event-3": [Response(None, message="timeout")] * 3,
    }
    due_documents = [document(unit_id, status=DUE) for unit_id in (1, 2, 3)]
    site.land(sync_state=cursor_rows(10), unit_documents=[*due_documents, document(4)])
    calls_df = site.run(
        remote_fetch_landing,
        source=scripted_source(feed_seqs, responses),
        parallelism=3,
        page_size=5,
    )
    assert collect_sorted_rows(calls_df.filter("route = '/payload'").drop("route")) == [
        (None, 3),
        (200, 1),
        (404, 1),
        (503, 1),
    ]
    assert site.table("fetch_attempts", "attempt_id") == [1, 2, 3, 4, 5, 6]
    assert collect_sorted_rows(
        site.run(payload_sync), "unit_id", "status", "remark"
    ) == [
        (1, SYNCED, None),
        (2, FAILED, "no data"),
        (3, FAILED, "timeout"),
        (4, SYNCED, None),
    ]
    site.run(feed_sync)
    assert site.table("event_ledger", "seq") == [seq for seq in feed_seqs if seq > 10]


def test_mid_feed_outage_loses_no_events(site):
    feed_seqs = list(range(2, 80))
    for down_at, expected_seqs in [(21, feed_seqs[:20]), (None, feed_seqs)]:
        site.run(
            remote_fetch_landing,
            source=scripted_source(feed_seqs, {}, down_at),
            parallelism=3,
            page_size=5,
        )
        site.run(feed_sync)
        assert site.table("event_ledger", "seq") == expected_seqs


def test_pages_smaller_than_requested_lose_no_events(site):
    feed_seqs = list(range(2, 80))
    site.run(
        remote_fetch_landing,
        source=scripted_source(feed_seqs, {}, longest_page=4),
        parallelism=3,
        page_size=5,
    )
    site.run(feed_sync)
    assert site.table("event_ledger", "seq") == feed_seqs


def test_out_of_order_page_is_ingested(site):
    site.land(feed_pages=[page(2, event(5))]).run(feed_sync)
    site.land(feed_pages=[page(1, event(6))]).run(feed_sync)
    assert site.table("event_ledger", "seq") == [5, 6]


def test_stream_in_follow_mode_ingests_pages_landed_in_store(site):
    site.run(remote_fetch_landing, source=scripted_source([2, 3], {}))
    assert collect_sorted_rows(
        site.run(stream_ledger_append, arrivals=Follow(interval=None)), "seq"
    ) == [2, 3]


@pytest.mark.parametrize(
    "down_at, gauges",
    [("/events", (5000, 100, 4900)), ("/events/start", (-99, 5000, -5099))],
)
def test_sync_measures_lag_against_source_and_logs_every_request(
    spark, tmp_path, down_at, gauges
):
    site = Site(spark, tmp_path, without=["feed_events"]).land(
        sync_state=cursor_rows(100)
    )
    site.run(register_sync_run, source=scripted_source([5000], {}, down_at))
    assert site.table("gauges", "start_today", "feed_cursor", "feed_lag") == [gauges]
    log_df = site.store.read("request_log")
    assert (
        collect_sorted_rows(
            log_df.filter("http_status IS NULL"), "route", "error_class"
        )[:3]
        == [(down_at, "TimeoutError")] * 3
    )
    assert collect_sorted_rows(
        log_df.filter("param_date IS NOT NULL"), "route", "param_date"
    )[0] == ("/events/start", "2026-03-01")
    assert collect_sorted_rows(log_df.filter("duration_ms >= 0"), "request_id") == list(
        range(1, log_df.count() + 1)
    )


def test_refetch_syncs_documents_despite_stale_payloads_and_attempts(site):
    requeue_patch = {
        "patch_id": 1,
        "patched_at": NOW,
        "unit_id": 3,
        "patch_kind": "set_status",
        "new_value": DUE,
    }
    site.land(
        unit_documents=[
            document(unit_id, status=FAILED if unit_id == 3 else DUE)
            for unit_id in (1, 2, 3)
        ],
        unit_payloads=[fetched(1, payload()), fetched(3, "cut off")],
        fetch_attempts=[attempt(1, 2, 503, number=3), attempt(2, 3)],
        document_patches=[requeue_patch],
    ).run(document_patch_apply)
    responses = {
        f"event-{seq}": [Response(200, payload(owner("new")))] for seq in (1, 2, 3)
    }
    site.run(remote_fetch_landing, source=scripted_source([1], responses))
    assert (
        collect_sorted_rows(site.run(payload_sync), "status", "payload")
        == [(SYNCED, payload(owner("new")))] * 3
    )
    assert site.table("unit_payloads", "seq") == [1, 2, 3]


def test_interrupted_landing_does_not_repeat_committed_fetches(site, stopped_at_commit):
    site.land(unit_documents=[document(unit_id, status=DUE) for unit_id in range(8)])
    source = scripted_source(
        [1], {f"event-{seq}": [Response(200, payload())] for seq in range(8)}
    )
    with stopped_at_commit(1, published=True, mentioning="fetch_attempts"):
        site.run(remote_fetch_landing, source=source, fetches_per_commit=4)
    assert 0 < len(site.table("fetch_attempts")) < 8
    site.run(remote_fetch_landing, source=source)
    assert site.table("fetch_attempts", "unit_id") == list(range(8))


def test_endpoint_builds_url_from_template_parameter_names_and_constants():
    payload_endpoint = Endpoint(
        "https://a.invalid/{package}/{event_id}", constants={"package": "basic"}
    )
    assert (
        payload_endpoint.address({"event_id": "a/b"}) == "https://a.invalid/basic/a%2Fb"
    )
    feed_endpoint = Endpoint(
        "https://b.invalid/feed", names={"from": "after"}, constants={"v": "2"}
    )
    assert (
        feed_endpoint.address({"from": 5, "limit": 9})
        == "https://b.invalid/feed?v=2&after=5&limit=9"
    )


def test_gaps_behind_cursor_can_be_refetched_and_backfilled(spark, tmp_path):
    feed_seqs = list(range(1, 31))
    missing_seqs = {3, 4, 17}
    site = Site(spark, tmp_path, without=["feed_events"])
    site.land(
        event_ledger=[event(seq) for seq in feed_seqs if seq not in missing_seqs],
        sync_state=cursor_rows(30),
    )
    source = scripted_source(feed_seqs, {}, members=event(0, unit_id=9))
    site.run(remote_fetch_landing, source=source, page_size=5, refetch_gaps=True)
    assert site.table("feed_pages", "from_seq") == [2, 16, 30]
    assert site.run(feed_sync).isEmpty()
    assert collect_sorted_rows(
        site.run(feed_sync, fill_gaps=True), "unit_id", "seq", "feed_cursor"
    ) == [(9, 17, 30)]
    assert site.table("event_ledger", "seq") == feed_seqs


def test_http_failures_are_returned_as_responses(monkeypatch):
    sent_requests = []
    failures = [
        error.HTTPError("", 404, "Not Found", {}, io.BytesIO(b"FFE-007")),
        TimeoutError("slow"),
    ]

    def fake_urlopen(http_request, timeout):
        sent_requests.append(
            (http_request.full_url, http_request.get_header("Authorization"), timeout)
        )
        raise failures.pop(0)

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    source = HttpSource("https://source.invalid", token=lambda: "made-up")
    assert source.get("/payload", {"event_id": "a&b"}) == Response(
        404, "FFE-007", "HTTP Error 404: Not Found"
    )
    assert source.get("/events", {}) == Response(None, None, "TimeoutError: slow")
    assert sent_requests[0] == (
        "https://source.invalid/payload?event_id=a%26b",
        "Bearer made-up",
        30,
    )


@pytest.fixture
def database(spark, tmp_path):
    """Create an in-memory Derby database embedded in the test JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    statement = spark._jvm.java.sql.DriverManager.getConnection(
        f"{url};create=true"
    ).createStatement()
    for sql in (
        "CREATE TABLE master_owners"
        " (unit_id NUMERIC(19), owner_class VARCHAR(9), level_code NUMERIC(5), nr VARCHAR(9))",
        "INSERT INTO master_owners"
        " VALUES (1, 'a', 18, '007'), (2, 'a', 17, '1'), (90, 'a', 23, '9 '), (NULL, 'a', 18, '')",
        "CREATE TABLE person_identities (nr VARCHAR(9), person_class VARCHAR(9))",
        "INSERT INTO person_identities VALUES ('007', 'a'), ('', 'b'), (NULL, 'c'), ('x', NULL), ('9', 'd')",
    ):
        statement.execute(sql)
    return MasterDatabase(url, connections=3)


@pytest.mark.parametrize(
    "connections, earlier_units", [(3, []), (3, [1, 1, 90, 2**62]), (1, [5])]
)
def test_database_pull_copies_each_ownership_and_identity_once(
    site, database, connections, earlier_units
):
    site.land(master_owners=[master(unit_id, "1") for unit_id in earlier_units])
    site.run(master_database_pull, database=replace(database, connections=connections))
    assert site.table("master_owners") == [
        (None, "a", 18, ""),
        (1, "a", 18, "007"),
        (90, "a", 23, "9 "),
    ]
    assert site.table("person_identities") == [
        (None, "c"),
        ("", "b"),
        ("007", "a"),
        ("9", "d"),
        ("x", None),
    ]


def test_jdbc_read_is_partitioned_with_predicate_pushdown_and_column_pruning(
    spark, database
):
    owners_df = database.owners(spark).filter("level_code >= 18").select("nr")
    plan = get_physical_plan(owners_df)
    assert (
        "numPartitions=3" in plan
        and "*GreaterThanOrEqual(LEVEL_CODE,18)" in plan
        and "OWNER_CLASS" not in plan
    )


def test_sync_computes_drift_end_to_end_without_landed_tables(
    spark, tmp_path, database
):
    source = scripted_source(
        [2],
        {"event-2": [Response(200, payload(owner("007"), owner("9")))]},
        members=event(2),
    )
    drift_df = Site(spark, tmp_path, without=SCHEMAS).run(
        register_sync_run, source=source, database=database
    )
    assert collect_sorted_rows(drift_df, "unit_id", "nr", "diff_type", "status") == [
        (None, "", "extra", None),
        (1, "9", "missing", SYNCED),
        (90, "9 ", "extra", None),
    ]
