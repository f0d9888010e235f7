"""Check that every job with a SQL spec returns exactly the result of running that spec in DuckDB."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from deedwatch.cli import jobs
from deedwatch.sources.tables import SCHEMAS
from deedwatch.specs import has_spec, spec_sql
from tests.awkward_tables import EdgeCaseTables
from tests.builders import (
    NO_BROADCAST_OR_COALESCE_CONFIG,
    Site,
    to_multiset,
    connect_duckdb,
)

JOBS_WITH_SPECS = {name: job for name, job in jobs().items() if has_spec(name)}
SAMPLE_DATA_DIR = os.environ.get("TEST_DATA_DIR")
NEEDS_SAMPLES = pytest.mark.skipif(
    not SAMPLE_DATA_DIR, reason="TEST_DATA_DIR is not set"
)


@pytest.fixture(scope="module")
def data_dirs(spark, tmp_path_factory):
    return {
        "sample": SAMPLE_DATA_DIR and f"{SAMPLE_DATA_DIR}/sf0.01",
        "awkward": Site(spark, tmp_path_factory.mktemp("awkward"))
        .land(**EdgeCaseTables(seed=1).build())
        .data_dir,
        "empty": Site(spark, tmp_path_factory.mktemp("empty"))
        .land(**dict.fromkeys(SCHEMAS, []))
        .data_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a future for each selected case. Jobs on small inputs are mostly idle, so they run concurrently."""

    def run_job(tables, name):
        session = spark.newSession()
        for key, value in (
            NO_BROADCAST_OR_COALESCE_CONFIG if tables == "awkward" else {}
        ).items():
            session.conf.set(key, value)
        result_df = JOBS_WITH_SPECS[name](session, data_dirs[tables])
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables", [pytest.param("sample", marks=NEEDS_SAMPLES), "awkward", "empty"]
)
@pytest.mark.parametrize("name", sorted(JOBS_WITH_SPECS))
def test_job_output_matches_sql_spec(results, data_dirs, tables, name):
    expected = connect_duckdb(data_dirs[tables]).execute(spec_sql(name))
    columns, rows = results[tables, name].result()
    assert columns == [column[0] for column in expected.description]
    assert to_multiset(rows) == to_multiset(expected.fetchall())
    assert rows or tables != "sample"
