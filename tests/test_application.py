import random
import re
from collections import Counter
from itertools import batched
from pathlib import Path

import pytest

from deedwatch.cli import build_parser, jobs, main
from deedwatch.domain import CHANGED, DELETED, DUE, NEW, PAGE_SIZE, REMOVED, SYNCED
from deedwatch.plans.documents.enrichment import payload_sync
from deedwatch.plans.feed.ingest import feed_sync
from deedwatch.plans.ownership.current import owners_normalised
from deedwatch.plans.ownership.reported import get_current_reported_owners
from deedwatch.plans.quality.payloads import payload_consistency_check
from deedwatch.plans.quality.tables import event_contract_check
from deedwatch.plans.sync.application import (
    STATE_TABLES,
    initial_load,
    register_sync_run,
    state_reset,
)
from deedwatch.plans.sync.upkeep import compact_store, generate_feed
from deedwatch.session import settings
from deedwatch.sources.key_values import read_cursor
from deedwatch.sources.tables import DOCUMENT_COLUMNS
from deedwatch.specs import spec_sql
from deedwatch.streaming.runner import Follow
from tests.awkward_tables import EdgeCaseTables
from tests.builders import (
    NOW,
    Site,
    attempt,
    to_multiset,
    cursor_rows,
    deliveries,
    document,
    event,
    fetched,
    identity,
    owner,
    page,
    payload,
    get_physical_plan,
    collect_sorted_rows,
    connect_duckdb,
)


def land_one_change(site):
    return site.land(
        feed_pages=[page(1, event(2))],
        feed_events=deliveries(event(12, registered_at=NOW)),
        fetch_attempts=[attempt(1, seq=2)],
        unit_payloads=[fetched(2, payload(owner("1")))],
        person_identities=[identity("1")],
    )


def test_sync_tracks_a_thousand_units_through_updates_and_deletes(site):
    rng = random.Random(4)
    all_unit_ids = list(range(1000))
    feed = []

    def publish_changes(*changes):
        first_seq = len(feed) + 2
        unit_changes = [
            (unit_id, kind) for kind, unit_ids in changes for unit_id in unit_ids
        ]
        events = [
            event(seq, *change) for seq, change in enumerate(unit_changes, first_seq)
        ]
        feed.extend(events)
        site.land(
            feed_pages=[
                page(batch[0]["seq"], *batch) for batch in batched(events, PAGE_SIZE)
            ],
            fetch_attempts=[attempt(row["seq"], row["seq"]) for row in events],
            unit_payloads=[fetched(row["seq"], payload()) for row in events],
        )

    def run_and_count_statuses(job):
        return Counter(collect_sorted_rows(site.run(job), "status"))

    publish_changes(
        (NEW, all_unit_ids),
        *((CHANGED, rng.sample(all_unit_ids, 500)) for _ in range(3)),
        (REMOVED, all_unit_ids[:100])
    )
    assert run_and_count_statuses(feed_sync) == {DUE: 900, DELETED: 100}
    assert read_cursor(site.store) == 2601
    assert run_and_count_statuses(payload_sync) == {SYNCED: 900, DELETED: 100}

    publish_changes(
        (REMOVED, all_unit_ids[100:200]), (CHANGED, rng.sample(all_unit_ids[200:], 200))
    )
    assert run_and_count_statuses(feed_sync) == {SYNCED: 600, DUE: 200, DELETED: 200}
    assert run_and_count_statuses(payload_sync) == {SYNCED: 800, DELETED: 200}


def test_sync_run_creates_missing_tables_and_resumes_after_crash_at_each_stage(
    spark, tmp_path, stopped_at_commit
):
    site = land_one_change(Site(spark, tmp_path, without=STATE_TABLES))
    for version in range(1, 5):
        with stopped_at_commit(1, published=True):
            site.run(register_sync_run)
        assert site.store.version == version
    assert collect_sorted_rows(site.run(register_sync_run)) == [
        (1, "1", 18, "missing", "FysiskPerson", SYNCED, NOW, False)
    ]
    assert site.store.version == 5
    assert site.table("gauges") == [(12, 2, 10, 0, 0, 0, NOW)]


def test_incremental_drift_on_compacted_store_matches_sql_spec(site, as_if_large):
    site.land(**EdgeCaseTables(seed=6).build()).run(compact_store)
    expected = (
        connect_duckdb(site.data_dir).execute(spec_sql("register_sync_run")).fetchall()
    )
    assert to_multiset(site.run(register_sync_run).collect()) == to_multiset(expected)
    store = site.store
    assert store.describe("unit_documents").layers
    assert not any(
        store.folder("unit_documents") in path
        for path in get_current_reported_owners(store).inputFiles()
    )
    site.run(state_reset)
    assert get_current_reported_owners(site.store).isEmpty()


@pytest.mark.parametrize("job", [feed_sync, register_sync_run])
def test_first_run_buckets_large_document_table_and_joins_without_shuffle(
    site, as_if_large, written_plans, job
):
    land_one_change(site).land(
        unit_documents=[document(unit_id, seq=1) for unit_id in range(9)]
    )
    plans = "".join([get_physical_plan(site.run(job)), *written_plans])
    assert "landed/unit_documents" not in plans and "Bucketed: true" in plans
    assert not re.search(r"hashpartitioning\(coalesce\(unit_id", plans)


def test_feed_sync_cleans_up_scratch_tables(spark, site, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path / "scratch")}):
            land_one_change(site).run(feed_sync)
    assert (tmp_path / "scratch").exists() and not list(
        (tmp_path / "scratch").rglob("*.parquet")
    )


@pytest.mark.parametrize(
    "switch, statuses", [("sync_feed", []), ("sync_payloads", [DUE])]
)
def test_feed_or_payload_sync_can_be_disabled(site, switch, statuses):
    land_one_change(site).run(register_sync_run, **{switch: False})
    assert site.table("unit_documents", "status") == statuses


def test_initial_load_of_generated_feed_recovers_from_crash(site, stopped_at_commit):
    site.land(unit_documents=[document(1)], sync_state=cursor_rows(99)).run(
        generate_feed, count=10, mix="new_heavy"
    )
    summary_df = site.run(generate_feed, count=10, mix="delete_heavy")
    assert collect_sorted_rows(
        summary_df, "n_generated", "n_events", "first_seq", "last_seq"
    ) == [(10, 20, 1, 20)]
    with stopped_at_commit(3):
        site.run(initial_load)
    assert Counter(collect_sorted_rows(site.run(initial_load), "status")) == {
        SYNCED: 12,
        DELETED: 7,
    }
    assert site.table("event_ledger", "seq") == list(range(2, 21))
    assert site.run(owners_normalised).count() == 12
    assert (
        site.run(event_contract_check).isEmpty()
        and site.run(payload_consistency_check).isEmpty()
    )


def test_state_reset_preserves_schemas_unrelated_keys_and_previous_version(site):
    site.land(
        unit_documents=[document(1)],
        sync_state=[*cursor_rows(9), {"state_key": "note", "state_value": "kept"}],
    )
    site.run(state_reset)
    assert site.table("sync_state") == [("note", "kept"), ("seq", "1")]
    assert site.store.read("unit_documents").columns == DOCUMENT_COLUMNS
    assert (
        site.table("unit_documents"),
        site.store.at(0).read("unit_documents").count(),
    ) == ([], 1)


def test_cli_runs_job_with_options(spark, site, tmp_path):
    site.land(
        unit_documents=[document(1, owner("1"))], person_identities=[identity("1")]
    )
    path_args = [
        "--data-dir",
        site.data_dir,
        "--store-dir",
        site.store_dir,
        "--output",
        str(tmp_path / "report"),
    ]
    main(
        [
            "drift_report",
            *path_args,
            "--now",
            "2026-02-27T14:00",
            "--grace",
            "1.5",
            "--strict",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report")), "nr") == [
        "1"
    ]


def test_cli_exposes_every_job():
    parser = build_parser()
    assert all(name in parser.format_help() for name in jobs())
    assert (
        parser.parse_args(
            ["feed_sync_stream", "--data-dir", "d", "--arrivals", "follow"]
        ).arrivals
        == Follow()
    )


def test_docs_list_every_job():
    jobs_markdown = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", jobs_markdown, re.MULTILINE)) == jobs().keys()
