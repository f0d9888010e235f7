from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from deedwatch.operators.drift import OWNERSHIP_KEY, filter_ownership_rows
from deedwatch.plans.drift.renumbering import drift_renumbering
from deedwatch.plans.models.classifier import train_and_score
from deedwatch.plans.models.drift_risk import drift_risk_model
from deedwatch.plans.models.feed_volume import feed_volume_forecast
from deedwatch.plans.models.identity_linkage import owner_identity_linkage
from deedwatch.plans.models.retry_success import retry_success_model
from deedwatch.plans.ownership.reported import get_current_reported_owners
from deedwatch.sources.store import Store
from deedwatch.specs import spec_sql
from tests.awkward_tables import EdgeCaseTables
from tests.builders import (
    to_multiset,
    document,
    event,
    identity,
    master,
    owner,
    collect_sorted_rows,
    connect_duckdb,
)

DRIFT_LABELS_SQL = f"""
    SELECT unit_id, unit_id % 5 = 0, EXISTS (FROM ({spec_sql("drift_refresh")}) r WHERE r.unit_id = d.unit_id)
    FROM unit_documents d WHERE status = 'SYNKRONISERT'"""
RETRY_LABELS_SQL = """
    SELECT attempt_id, started_at >= DATE '2026-02-25', lead(ok) OVER (PARTITION BY event_id ORDER BY attempt_id)
    FROM (SELECT DISTINCT *, http_status IS NOT DISTINCT FROM 200 AS ok FROM fetch_attempts) QUALIFY NOT ok"""


@pytest.mark.parametrize(
    "job, name",
    [(drift_risk_model, "drift_risk"), (retry_success_model, "retry_success")],
)
def test_holdout_roc_auc_meets_threshold_and_matches_reported_metric(
    spark, samples, tmp_path, job, name
):
    data_dir = str(samples / "sf0.1")
    holdout_rows = job(spark, data_dir, str(tmp_path)).filter("held_out").collect()
    positive_scores, negative_scores = (
        [row[3] for row in holdout_rows if row[2] is label] for label in (True, False)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    roc_auc = u_statistic / (len(positive_scores) * len(negative_scores))
    assert roc_auc >= 0.65
    assert Store(spark, data_dir, str(tmp_path)).read(
        f"{name}_quality"
    ).first().roc_area == pytest.approx(roc_auc)


@pytest.mark.parametrize(
    "job, labels",
    [(drift_risk_model, DRIFT_LABELS_SQL), (retry_success_model, RETRY_LABELS_SQL)],
)
def test_edge_case_rows_get_expected_labels_and_valid_probabilities(site, job, labels):
    rows = site.land(**EdgeCaseTables(seed=5).build()).run(job).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        connect_duckdb(site.data_dir).execute(labels).fetchall()
    )
    assert all(0 <= row[3] <= 1 for row in rows)


def chances(site, label_expr, holdout_expr):
    df = site.spark.range(12).selectExpr(
        "id",
        "string(id % 3) AS kind",
        f"{label_expr} label",
        f"{holdout_expr} held_out",
    )
    return [
        probability
        for _, probability in collect_sorted_rows(
            train_and_score(site.store, "trial", df, ["kind"]), "id", "chance"
        )
    ]


def test_holdout_labels_do_not_leak_into_training(site):
    scores_a, scores_b = (
        chances(site, f"id IN (0, 3, 4, {holdout_id})", "id > 8")
        for holdout_id in (9, 11)
    )
    assert scores_a == pytest.approx(scores_b)


def test_scoring_handles_single_class_or_empty_training_set(site):
    assert chances(site, "false", "id > 8") == [0.0] * 12
    assert chances(site, "id < 5", "true") == [0.5] * 12


def test_forecast_absolute_error_is_within_one_sixth_of_actual_volume(spark, samples):
    rows = feed_volume_forecast(spark, str(samples / "sf0.1")).collect()
    assert len(rows) == 28
    assert (
        sum(abs(actual - forecast) for _, actual, forecast in rows)
        <= sum(row.actual_events for row in rows) / 6
    )


@pytest.mark.parametrize("n_days, n_rows", [(0, 0), (55, 0), (56, 28)])
def test_forecast_requires_eight_weeks_and_zero_fills_empty_days(site, n_days, n_rows):
    timestamps = (
        [datetime(2025, 1, 1), datetime(2025, 1, 1) + timedelta(n_days - 1)]
        if n_days
        else [None]
    )
    site.land(
        event_ledger=[
            event(seq, registered_at=timestamp)
            for seq, timestamp in enumerate(timestamps)
        ]
    )
    rows = collect_sorted_rows(site.run(feed_volume_forecast))
    assert [actual for _, actual, _ in rows] == ([0] * 27 + [1])[:n_rows]
    assert all(forecast >= 0 for _, _, forecast in rows)


def test_oldest_training_day_affects_forecast(site):
    days = [datetime(2025, 1, 1) + timedelta(day) for day in range(400)]
    site.land(
        event_ledger=[event(seq, registered_at=day) for seq, day in enumerate(days)]
    )
    assert collect_sorted_rows(
        site.run(feed_volume_forecast), "forecast_events"
    ) == pytest.approx([1] * 28)
    site.land(
        event_ledger=[event(seq, registered_at=days[0]) for seq in range(400, 500)]
    )
    assert collect_sorted_rows(
        site.run(feed_volume_forecast), "forecast_events"
    ) != pytest.approx([1] * 28)


def test_linkage_distinguishes_typos_and_renumbering_from_ownership_transfers(site):
    transfers = [
        (f"{unit * 7919:011d}", f"{unit * 104729:09d}77") for unit in range(1, 40)
    ]
    true_matches = [("00012345678", "12345678"), ("00055512345", "00055512354")] + [
        ("41010100001", "25029955555")
    ] * 3
    unit_pairs = list(enumerate(transfers + true_matches))
    known_nrs = [nr for pair in transfers for nr in pair] + [
        reported_nr for reported_nr, _ in true_matches
    ]
    site.land(
        unit_documents=[
            document(unit_id, owner(reported_nr))
            for unit_id, (reported_nr, _) in unit_pairs
        ],
        master_owners=[
            master(unit_id, master_nr) for unit_id, (_, master_nr) in unit_pairs
        ]
        + [master(None, None)],
        person_identities=[identity(nr) for nr in known_nrs],
    )
    links_df = site.run(owner_identity_linkage)
    assert links_df.count() == len(set(transfers + true_matches))
    assert collect_sorted_rows(
        links_df.filter("same_person"), "reported_nr", "master_nr"
    ) == sorted(set(true_matches))


def test_linkage_returns_no_rows_for_empty_registers(site):
    assert site.run(owner_identity_linkage).isEmpty()


def test_co_owners_renumbered_together_are_linked_as_a_group(site):
    site.land(
        unit_documents=[
            document(unit_id, owner("11111111111"), owner("22222222222"))
            for unit_id in range(10)
        ],
        master_owners=[
            master(unit_id, nr)
            for unit_id in range(10)
            for nr in ("88888888888", "99999999999")
        ],
        person_identities=[identity("11111111111"), identity("22222222222")],
    )
    assert (
        collect_sorted_rows(
            site.run(owner_identity_linkage), "n_units", "block_size", "same_person"
        )
        == [(10, 2, True)] * 2
    )
    assert (
        collect_sorted_rows(
            site.run(drift_renumbering, with_learned_links=True), "renumbered"
        )
        == [True] * 40
    )


def test_renumbered_owners_in_sample_data_are_flagged_in_drift(
    spark, samples, tmp_path
):
    dirs = str(samples / "sf0.1"), str(tmp_path)
    store = Store(spark, *dirs)
    matched_df = filter_ownership_rows(store.read("master_owners")).join(
        get_current_reported_owners(store), OWNERSHIP_KEY, "left_semi"
    )
    multi_unit_owners_df = (
        matched_df.groupBy("nr")
        .agg(F.count_distinct("unit_id").alias("n"))
        .filter("n > 1 AND crc32(nr) % 4 = 0")
    )
    sampled_nrs = collect_sorted_rows(multi_unit_owners_df, "nr")
    synthetic_nr = F.when(
        F.col("nr").isin(sampled_nrs), F.concat(F.lit("old"), F.md5("nr"))
    ).otherwise(F.col("nr"))
    with store.transaction() as transaction:
        transaction.replace(
            "master_owners", store.read("master_owners").withColumn("nr", synthetic_nr)
        )

    links_df = owner_identity_linkage(spark, *dirs).filter(
        "same_person AND tie = 'replaced_throughout'"
    )
    is_correct = [
        nr in sampled_nrs and old_nr.startswith("old")
        for nr, old_nr in collect_sorted_rows(links_df, "reported_nr", "master_nr")
    ]
    # An ownership record that already mismatched before its owner was renumbered is still real drift.
    renumbered_only_df = matched_df.withColumn("nr", synthetic_nr).filter(
        "nr LIKE 'old%'"
    )
    drift_df = drift_renumbering(spark, *dirs, with_learned_links=True)
    is_flagged = collect_sorted_rows(
        drift_df.join(renumbered_only_df, OWNERSHIP_KEY, "left_semi"), "renumbered"
    )
    assert (
        len(sampled_nrs) > 100
        and sum(is_correct) / len(is_correct) > 0.95
        and sum(is_flagged) / len(is_flagged) > 0.9
    )
