import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from deedwatch.session import create_local_session, settings
from deedwatch.sources.files import Files
from tests.builders import NO_BROADCAST_OR_COALESCE_CONFIG, Site, get_physical_plan


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(
        os.cpu_count(), {"spark.sql.shuffle.partitions": "4"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the sample data directory (one subdirectory per scale factor), or skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark):
    """Disable auto-broadcast joins and partition coalescing so small inputs execute like large tables."""
    with settings(spark, NO_BROADCAST_OR_COALESCE_CONFIG):
        yield


@pytest.fixture
def site(spark, tmp_path) -> Site:
    """Create empty landed tables and an isolated store for the test."""
    return Site(spark, tmp_path)


@pytest.fixture
def stopped_at_commit(monkeypatch):
    """Return a context manager that injects a commit failure and asserts that the job raises it.

    The n-th commit containing `mentioning` fails after publishing if `published` is true, and before otherwise.
    """

    @contextmanager
    def fail_at_commit(number: int, *, published: bool = False, mentioning: str = ""):
        original_publish = Files.publish_text
        commit_counter = count(1)

        def publish_or_fail(files, path, text):
            should_fail = mentioning in text and next(commit_counter) == number
            if published or not should_fail:
                original_publish(files, path, text)
            if should_fail:
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Files, "publish_text", publish_or_fail)
            yield

    return fail_at_commit


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every subsequent Parquet write, with untruncated paths."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
