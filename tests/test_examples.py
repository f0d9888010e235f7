"""Check jobs against hand-computed rows, since matching a second implementation in SQL does not prove correctness."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from deedwatch.cli import jobs
from deedwatch.plans.drift.master_changes import master_incremental_refresh
from deedwatch.plans.drift.refresh import drift_refresh
from deedwatch.plans.ownership.payloads import payload_schema_profile
from deedwatch.specs import spec_sql
from tests.awkward_tables import DST_GAP_TIMES, EdgeCaseTables
from tests.builders import Site, to_multiset, fetched, connect_duckdb
from tests.examples import Example, documents, drift, feed, ownership, requests

EXAMPLES = {
    name: example
    for module in (documents, drift, feed, ownership, requests)
    for example in vars(module).values()
    if isinstance(example, Example)
    for name in example.expected
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected job. Jobs on small inputs are mostly idle, so they run concurrently."""
    cases = (
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    )
    sites = {
        case.callspec.params["name"]: Site(spark, tmp_path_factory.mktemp("example"))
        for case in cases
    }
    jobs_by_name = jobs()
    pool = ThreadPoolExecutor(max_workers=5)

    def run_job(name):
        return (
            sites[name].land(**EXAMPLES[name].tables).run(jobs_by_name[name]).collect()
        )

    yield {name: pool.submit(run_job, name) for name in sites}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(EXAMPLES))
def test_job_returns_expected_rows(results, name):
    assert to_multiset(results[name].result()) == to_multiset(
        EXAMPLES[name].expected[name]
    )


def test_incremental_master_refreshes_match_full_refresh_of_latest_snapshot(
    site, stopped_at_commit
):
    tables = EdgeCaseTables(seed=2).build()
    snapshots = tables.pop("master_copies")
    latest = [row for row in snapshots if row["copied_at"] == DST_GAP_TIMES[1]]
    site.land(
        **tables
        | {
            "master_owners": latest,
            "master_copies": [row for row in snapshots if row not in latest],
        }
    )
    with stopped_at_commit(2, mentioning="master_copy"):
        site.run(master_incremental_refresh)
    site.run(drift_refresh)
    site.run(master_incremental_refresh)
    site.land(master_copies=latest).run(master_incremental_refresh)
    job_by_table = {
        "master_changes": "master_incremental_refresh",
        "drift": "drift_refresh",
        "master_snapshot": None,
    }
    for table, job in job_by_table.items():
        assert to_multiset(site.table(table)) == to_multiset(
            connect_duckdb(site.data_dir).execute(spec_sql(job or table)).fetchall()
        )


def test_schema_profile_quarantines_overly_nested_payload_without_python_udfs(
    site, written_plans
):
    site.land(unit_payloads=[fetched(1, '{"d":' * 30_000 + "1" + "}" * 30_000)]).run(
        payload_schema_profile
    )
    assert site.table("unprofiled_payloads", "seq") == [1]
    assert not any(
        keyword in plan
        for plan in written_plans
        for keyword in ("Python", "Arrow", "Pandas")
    )
