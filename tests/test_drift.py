import csv
from datetime import timedelta
from pathlib import Path

import pytest

from deedwatch.domain import DELETED, DUE, FAILED
from deedwatch.plans.drift import patching
from deedwatch.plans.drift.ageing import drift_ageing
from deedwatch.plans.drift.patching import (
    IncompletePatchError,
    drift_extract_csv,
    drift_patch_apply,
)
from deedwatch.plans.drift.refresh import drift_changes, drift_refresh
from deedwatch.plans.drift.reports import UndecodableDriftError, drift_report
from tests.builders import (
    NOW,
    attempt,
    document,
    fetched,
    identity,
    master,
    owner,
    payload,
    collect_sorted_rows,
)

NATURAL = "FysiskPerson"
LEGAL = "JuridiskPerson"
OTHER = "AnnenPerson"


@pytest.fixture
def registers(site):
    """Seed one unit per drift rule, using each owner number to label the case it covers."""
    natural_person_numbers = [
        "agreed",
        "missing",
        "recent",
        "on the limit",
        "extra",
        "serial",
        "deleted",
        "two classes",
        "failed",
    ]
    return site.land(
        unit_documents=[
            document(1, owner("agreed")),
            document(2, owner("missing")),
            document(3, owner("recent"), updated_at=NOW),
            document(4, owner("on the limit"), updated_at=NOW - timedelta(days=1)),
            document(5, owner("agreed")),
            document(6, owner("serial", kind="serial_no")),
            document(7, owner("deleted"), status=DELETED),
            document(8, owner("other"), owner("unlisted")),
            document(9, owner("two classes", level="feste")),
            document(10, owner("failed"), status=FAILED),
        ],
        master_owners=[
            master(1, "agreed"),
            master(1, "lesser right", 17),
            master(5, "agreed"),
            master(5, "extra"),
            *(master(11, nr) for nr in ("other", "legal", None, None)),
        ],
        person_identities=[
            *map(identity, natural_person_numbers),
            identity("two classes", OTHER),
            identity("other", OTHER),
            identity("legal", LEGAL),
        ],
    )


def test_report_contains_only_persistent_unexpected_drift(registers):
    assert collect_sorted_rows(registers.run(drift_report)) == [
        (2, "missing", 18, "missing", NATURAL, None),
        (5, "extra", 18, "extra", NATURAL, None),
        (9, "two classes", 19, "missing", OTHER, None),
        (9, "two classes", 19, "missing", NATURAL, None),
        (10, "failed", 18, "missing", NATURAL, None),
        (11, None, 18, "extra", None, "no_nr"),
        (11, "legal", 18, "extra", LEGAL, None),
        (11, "other", 18, "extra", OTHER, None),
    ]
    assert registers.table("drift_rejects", "unit_id", "reject_reason") == [
        (11, "no_nr")
    ]


def test_shorter_grace_period_includes_more_recent_drift(registers):
    report_df = registers.run(drift_report, grace=timedelta(hours=1))
    assert collect_sorted_rows(report_df.filter("unit_id IN (3, 4)"), "nr") == [
        "on the limit"
    ]


def test_strict_report_raises_on_undecodable_row(registers):
    with pytest.raises(UndecodableDriftError, match="no_nr"):
        registers.run(drift_report, strict=True)


def test_ageing_log_tracks_opened_closed_and_reopened_drift(site):
    days = [NOW + timedelta(days=day) for day in range(4)]
    site.land(master_owners=[master(1, "a"), master(None, None)])
    for day, is_resolved in zip(days, [False, False, True, False]):
        with site.store.transaction() as transaction:
            landed_df = site.store.at(0).read("master_owners")
            transaction.replace(
                "master_owners",
                landed_df.filter("nr IS NULL") if is_resolved else landed_df,
            )
        log_df = site.run(drift_ageing, now=day)
    expected = [(None, days[0], None), ("a", days[0], days[2]), ("a", days[3], None)]
    assert collect_sorted_rows(log_df, "nr", "opened_at", "closed_at") == expected


def test_readers_see_previous_drift_table_until_refresh_commits(
    registers, stopped_at_commit
):
    previous_rows = collect_sorted_rows(registers.run(drift_refresh))
    registers.land(master_owners=[master(2, "missing")])
    with stopped_at_commit(1):
        registers.run(drift_refresh)
    assert registers.table("drift") == previous_rows
    assert 2 in collect_sorted_rows(registers.run(drift_report), "unit_id")
    assert collect_sorted_rows(registers.run(drift_refresh)) == previous_rows[1:]
    assert (2, "missing", 18) in registers.table("master_snapshot")


def test_extract_overwrites_previous_output_with_standard_csv(registers):
    registers.run(drift_extract_csv)
    registers.land(master_owners=[master(12, ' 0"1,\n')]).run(
        drift_extract_csv, grace=timedelta(days=9)
    )
    rows = []
    for path in Path(registers.store.folder("drift_extract")).glob("part-*"):
        with open(path, newline="", encoding="utf-8") as csv_file:
            rows += [(row["unit_id"], row["nr"]) for row in csv.DictReader(csv_file)]
    assert sorted(rows) == [
        ("11", ""),
        ("11", "legal"),
        ("11", "other"),
        ("12", ' 0"1,\n'),
    ]


def test_dry_run_returns_same_patch_without_writing(registers):
    dry_run_rows = collect_sorted_rows(registers.run(drift_patch_apply, dry_run=True))
    assert not registers.store.files.exists(registers.store_dir)
    assert collect_sorted_rows(registers.run(drift_patch_apply)) == dry_run_rows
    patched_rows = registers.table("patched_master", "unit_id", "nr")
    assert patched_rows == [
        (1, "agreed"),
        (2, "missing"),
        (5, "agreed"),
        (9, "two classes"),
        (10, "failed"),
    ]


def test_incomplete_patch_is_not_committed(registers, monkeypatch):
    original_presence = patching.presence
    monkeypatch.setattr(
        patching,
        "presence",
        lambda df, patch_df, by: original_presence(
            df, patch_df.filter("unit_id > 2"), by
        ),
    )
    with pytest.raises(IncompletePatchError, match="Unit 2"):
        registers.run(drift_patch_apply)
    assert not registers.store.has("patched_master")


def test_drift_is_persisted_before_and_after_enrichment(site):
    site.land(
        unit_documents=[document(1, owner("old"), status=DUE)],
        fetch_attempts=[attempt(1, seq=1)],
        unit_payloads=[fetched(1, payload(owner("new")))],
        person_identities=[identity("old"), identity("new")],
    )
    assert collect_sorted_rows(site.run(drift_changes), "nr", "movement") == [
        ("new", "opened"),
        ("old", "closed"),
    ]
    assert (site.table("drift_before_enrichment", "nr"), site.table("drift", "nr")) == (
        ["old"],
        ["new"],
    )
