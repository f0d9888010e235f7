import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from deedwatch.operators import joins
from deedwatch.operators.documents import apply_events, get_latest_events
from deedwatch.plans.feed.ingest import feed_sync
from deedwatch.plans.sync.upkeep import compact_store
from deedwatch.sources import store as store_module
from deedwatch.sources.key_values import delete_value, get_value, set_value
from deedwatch.sources.store import CommitConflict, Store
from deedwatch.sources.workspace import materialise, passing_stages, shared_root
from tests.builders import (
    cursor_rows,
    document,
    event,
    fetched,
    page,
    get_physical_plan,
    collect_sorted_rows,
)


def pairs(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, value int")


def snapshot_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_append_extends_source_table_without_modifying_its_files(site):
    store = site.land(event_ledger=[event(1)]).store
    source_files = snapshot_files(site.data_dir)
    with store.transaction() as transaction:
        transaction.append("event_ledger", store.read("event_ledger").replace(1, 2))
    assert site.table("event_ledger", "seq") == [1, 2]
    assert collect_sorted_rows(store.at(0).read("event_ledger"), "seq") == [1]
    assert snapshot_files(site.data_dir) == source_files


def test_failed_write_rolls_back_transaction(spark, site):
    with pytest.raises(PySparkException), site.store.transaction() as transaction:
        transaction.replace("good", spark.range(3))
        transaction.replace("bad", spark.range(3).selectExpr("1 / id AS inverse"))
        transaction.mark("position", 1)
    assert (site.store.version, site.store.tables, site.store.marks) == (0, {}, {})


def test_reads_use_snapshot_isolation(spark, site):
    store = site.store
    with store.transaction() as transaction:
        transaction.replace("numbers", spark.range(1))
    snapshot_df = store.read("numbers")
    with store.transaction() as transaction:
        transaction.replace("numbers", spark.range(5, 6))
    assert (collect_sorted_rows(snapshot_df), site.table("numbers")) == ([0], [5])


def test_concurrent_write_to_same_mark_raises_commit_conflict(site):
    first, second = site.store, site.store
    with first.transaction() as transaction:
        transaction.mark("winner", "first")
    with pytest.raises(CommitConflict), second.transaction() as transaction:
        transaction.mark("winner", "second")
    assert site.store.marks == {"winner": "first"}


def test_concurrent_writes_conflict_only_on_overlapping_tables(spark, site):
    first = site.store
    second = site.store
    third = site.store
    with first.transaction() as transaction:
        transaction.replace("ones", spark.range(1, 2))
    with second.transaction() as transaction:
        transaction.replace("twos", spark.range(2, 3))
    with pytest.raises(CommitConflict), third.transaction() as transaction:
        transaction.replace("threes", spark.range(3, 4))
        transaction.append("ones", spark.range(3, 4))
    assert (site.table("ones"), site.table("twos"), site.store.has("threes")) == (
        [1],
        [2],
        False,
    )


def test_store_opens_at_latest_version(site):
    writer = site.store
    for version in range(1, 20):
        with writer.transaction():
            pass
        assert site.store.version == version


def test_merge_results_are_preserved_by_layer_and_full_compaction(
    spark, site, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 2)
    batches = [
        ([("a", 1), ("b", 1), (None, 1)], []),
        ([("a", 2)], ["b", "never there"]),
        ([("c", 3)], [None, "base"]),
        ([("b", 4), (None, 4)], ["c"]),
    ]
    store, expected = site.store, {"base": 0, "untouched": 0}
    with store.transaction() as transaction:
        transaction.replace("pairs", pairs(spark, *expected.items()))
    for upserts, deletes in batches:
        with store.transaction() as transaction:
            transaction.merge(
                "pairs",
                pairs(spark, *upserts),
                ["key"],
                pairs(spark, *((key, 0) for key in deletes)),
            )
        expected = {
            key: value
            for key, value in (expected | dict(upserts)).items()
            if key not in deletes
        }
        assert sorted(site.table("pairs"), key=str) == sorted(expected.items(), key=str)
        assert len(store.describe("pairs").layers) <= 2
    assert collect_sorted_rows(site.run(compact_store).filter("n_buckets = 0")) == [
        ("pairs", len(expected), 2, 0)
    ]
    assert dict(site.table("pairs")) == expected
    assert site.store.describe("pairs").layers == []


def test_append_layers_are_compacted_only_once(spark, site, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 2)
    store, first_layers = site.store, set()
    for number in range(6):
        with store.transaction() as transaction:
            transaction.append("numbers", spark.range(number, number + 1))
        first_layers.add(store.describe("numbers").layers[0])
    assert site.table("numbers") == list(range(6))
    assert (len(first_layers), len(store.describe("numbers").layers)) == (2, 4)


def joins_before_any_shuffle(df, scan_marker):
    """Return the left join types between the scan matching `scan_marker` and its first downstream shuffle."""
    path = []
    for line in get_physical_plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        path = [node for node in path if node[0] < depth] + [(depth, line)]
        if scan_marker in line:
            pre_shuffle_plan = " ".join(text for _, text in path).rpartition(
                "Exchange"
            )[2]
            return re.findall(r"Left\w+", pre_shuffle_plan)
    raise LookupError(scan_marker)


def test_sync_after_compaction_shuffles_only_changed_documents(site, as_if_large):
    site.land(unit_documents=[document(unit_id) for unit_id in range(1, 21)]).run(
        compact_store
    )
    site.land(feed_pages=[page(1, event(50, unit_id=3), event(51, unit_id=30))]).run(
        feed_sync
    )
    site.land(feed_pages=[page(2, event(52, unit_id=3), event(53, unit_id=4))]).run(
        feed_sync
    )
    expected = {unit_id: unit_id for unit_id in range(1, 21)} | {3: 52, 4: 53, 30: 51}
    assert site.table("unit_documents", "unit_id", "seq") == list(expected.items())

    documents_df = site.store.read("unit_documents")
    events_df = site.store.read("event_ledger")
    changed_df = apply_events(
        documents_df, get_latest_events(events_df), F.col("registered_at")
    )
    assert joins_before_any_shuffle(changed_df, "Bucketed: true") == [
        "LeftSemi",
        "LeftAnti",
    ]
    compaction_stats_df = site.run(compact_store).filter("n_rows > 0")
    assert collect_sorted_rows(compaction_stats_df) == [
        ("event_ledger", 4, 2, 0),
        ("pages_taken", 2, 1, 0),
        ("sync_state", 1, 2, 0),
        ("unit_documents", 21, 2, 4),
    ]
    assert site.table("unit_documents", "unit_id", "seq") == list(expected.items())


def test_compaction_skips_externally_written_tables(site):
    site.land(unit_payloads=[fetched(1, None)]).run(compact_store)
    assert site.land(unit_payloads=[fetched(2, None)]).table(
        "unit_payloads", "seq"
    ) == [1, 2]


@pytest.mark.parametrize(
    "n_units, buckets_read", [(1, "1 out of 4"), (3, "4 out of 4")]
)
def test_prefilter_prunes_buckets_for_small_key_sets(
    spark, site, as_if_large, monkeypatch, n_units, buckets_read
):
    monkeypatch.setattr(joins, "ROW_GROUP_BYTES", 1)
    monkeypatch.setattr(joins, "MAX_LISTED_KEYS", 2)
    site.land(unit_documents=[document(unit_id) for unit_id in range(20)]).run(
        compact_store
    )
    matched_df = joins.prefilter_if_large(
        site.store.read("unit_documents"),
        spark.range(n_units).toDF("unit_id"),
        "unit_id",
    )
    assert f"SelectedBucketsCount: {buckets_read}" in get_physical_plan(matched_df)
    assert collect_sorted_rows(matched_df, "unit_id") == list(range(n_units))


def test_split_overwrites_both_tables_when_one_output_is_empty(spark, site):
    for count, expected_odd in [(3, [(1, -1)]), (1, [])]:
        with site.store.transaction() as transaction:
            numbers_df = spark.range(count).selectExpr("id", "-id AS negated")
            transaction.split(
                numbers_df,
                F.expr("if(id % 2 = 0, 'even', 'odd')"),
                even=["id"],
                odd=numbers_df.columns,
            )
        assert (site.table("even"), site.table("odd")) == (
            list(range(0, count, 2)),
            expected_odd,
        )


def test_merge_after_append_requires_compaction(spark, site):
    store = site.store
    with store.transaction() as transaction:
        transaction.append("pairs", pairs(spark, ("a", 1)))
    with pytest.raises(ValueError, match="compact"), store.transaction() as transaction:
        transaction.merge("pairs", pairs(spark, ("a", 2)), ["key"])


def test_values_can_be_set_read_and_deleted(site):
    store = site.land(sync_state=cursor_rows(5)).store
    with store.transaction() as transaction:
        set_value(transaction, "note", "it's set")
    assert (get_value(store, "note"), get_value(store, "seq")) == ("it's set", "5")
    with store.transaction() as transaction:
        delete_value(transaction, "note")
    assert get_value(store, "note", default="gone") == "gone"
    with pytest.raises(KeyError):
        get_value(store, "note")


def test_store_root_defaults_to_unique_path_in_shared_scratch_space(spark, site):
    first = Store(spark, site.data_dir)
    second = Store(spark, site.data_dir)
    assert first.root.startswith(shared_root(spark)) and first.root != second.root


def test_staging_cleanup_removes_only_files_created_in_its_scope(spark, site):
    outer_df = materialise(spark.range(1))
    with passing_stages(spark):
        temp_files = materialise(outer_df).inputFiles()
    assert temp_files and not any(map(site.store.files.exists, temp_files))
    assert collect_sorted_rows(outer_df) == [0]


def test_tables_with_shared_layers_are_compacted_independently(
    spark, site, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 2)
    store = site.store
    store.create_if_missing(keys="key string")
    for row in ("a", 1), ("b", 2), ("a", 3):
        with store.transaction() as transaction:
            transaction.merge("pairs", pairs(spark, row), ["key"])
            transaction.merge_like("keys", "pairs")
    assert (site.table("pairs"), site.table("keys")) == (
        [("a", 3), ("b", 2)],
        ["a", "b"],
    )
