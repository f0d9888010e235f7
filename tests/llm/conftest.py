import pytest

from deedwatch.session import settings


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so blocks and groups span multiple batches, as they do at scale."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield
