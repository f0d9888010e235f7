"""Compare sketch estimates with exact counts on edge-case tables and on tables that exceed sketch capacity."""

import math

import pytest

from deedwatch.plans.drift import analysis
from deedwatch.plans.monitoring.latency import PERCENTILES, latency_percentiles_approx
from deedwatch.plans.monitoring.load import (
    changed_units_rolling_approx,
    hot_units_approx,
)
from deedwatch.sources.tables import SCHEMAS
from deedwatch.specs import spec_sql
from tests.awkward_tables import EdgeCaseTables
from tests.builders import document, master, owner, connect_duckdb


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, site, samples):
    if request.param == "sample":
        return str(samples / "sf0.1")
    tables = (
        EdgeCaseTables(seed=4).build()
        if request.param == "awkward"
        else dict.fromkeys(SCHEMAS, [])
    )
    return site.land(**tables).data_dir


def test_approximate_percentiles_are_within_rank_error_bound(spark, data_dir):
    daily_durations_sql = f"""SELECT route, started_at::DATE, list(duration_ms ORDER BY duration_ms)
                  FROM ({spec_sql("timed_requests")}) GROUP BY ALL"""
    durations = {
        (route, day): values
        for route, day, values in connect_duckdb(data_dir)
        .execute(daily_durations_sql)
        .fetchall()
    }
    estimates = latency_percentiles_approx(spark, data_dir).collect()
    assert len(estimates) == len(durations)
    for row in estimates:
        values = durations[row.route, row.request_date]
        assert row.n_requests == len(values)
        for name, quantile in PERCENTILES.items():
            min_rank = math.floor((quantile - 0.002) * len(values))
            max_rank = math.ceil((quantile + 0.002) * len(values))
            assert values[max(min_rank, 1) - 1] <= row[name] <= values[max_rank - 1]


def test_approximate_distinct_unit_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        WITH seen AS (SELECT DISTINCT unit_id, registered_at::DATE AS day FROM ({spec_sql("every_copy")})
                      WHERE unit_id IS NOT NULL)
        SELECT d.day, count(*) FILTER (s.day = d.day), count(DISTINCT unit_id)
        FROM (SELECT DISTINCT day FROM seen) d JOIN seen s ON s.day BETWEEN d.day - 29 AND d.day GROUP BY ALL"""
    expected = {
        day: pytest.approx(counts, rel=0.05)
        for day, *counts in connect_duckdb(data_dir).execute(exact_sql).fetchall()
    }
    assert {
        day: counts
        for day, *counts in changed_units_rolling_approx(spark, data_dir).collect()
    } == expected


def test_hot_units_include_all_heavy_hitters_and_exclude_infrequent_units(
    spark, data_dir
):
    exact_sql = "SELECT unit_id, count(*) FROM feed_events WHERE unit_id IS NOT NULL GROUP BY ALL"
    counts = dict(connect_duckdb(data_dir).execute(exact_sql).fetchall())
    total = sum(counts.values())
    for one_in in (1000, 200):
        threshold = total / one_in
        hot_units = hot_units_approx(spark, data_dir, one_in=one_in).collect()
        assert {unit_id for unit_id, count in counts.items() if count >= threshold} <= {
            row.unit_id for row in hot_units
        }
        for unit_id, estimate, total_deliveries in hot_units:
            assert (
                counts[unit_id] >= threshold / 2
                and abs(estimate - counts[unit_id]) <= threshold / 2
            )
            assert total_deliveries == total


def test_drift_estimates_are_exact_within_sketch_capacity(spark, data_dir):
    exact_sql = f"""SELECT (SELECT count(*) FROM ({spec_sql("master_snapshot")})),
                       count(*) FILTER (diff_type = 'missing'), count(*) FILTER (diff_type = 'extra')
                FROM ({spec_sql("owner_two_way_diff")})"""
    n_master, n_missing, n_extra = (
        connect_duckdb(data_dir).execute(exact_sql).fetchone()
    )
    estimates = analysis.drift_size_estimate(spark, data_dir).collect()
    assert estimates == [(n_master + n_missing - n_extra, n_master, n_missing, n_extra)]


def test_drift_estimate_error_beyond_sketch_capacity_is_within_two_percent_of_union_size(
    site,
):
    owner_numbers = [str(number) for number in range(100)]
    site.land(
        unit_documents=[
            document(unit_id, *map(owner, owner_numbers)) for unit_id in range(3000)
        ],
        master_owners=[
            master(unit_id, nr) for unit_id in range(300, 4000) for nr in owner_numbers
        ],
    )
    estimates = tuple(site.run(analysis.drift_size_estimate).first())
    assert estimates == pytest.approx(
        (300_000, 370_000, 30_000, 100_000), abs=0.02 * 400_000
    )
    assert len(site.table("master_sketch")[0]) < 9 * 2**analysis.SKETCH_SIZE_LOG2
