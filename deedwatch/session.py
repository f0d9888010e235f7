"""SparkSession helpers and the configuration the library requires."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The jobs run many short queries. These settings stop PySpark from recording a call site for every column
# expression, and cache generated code across batches. They only take effect at session startup.
FAST_PLANNING_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Allow duplicate keys in JSON objects, keeping the last value. Spark rejects them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def create_local_session(
    cores: int, extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session for tests and experiments. On a cluster, spark-submit provides the session."""
    options = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.bindAddress": "127.0.0.1",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": str(cores),
        **FAST_PLANNING_CONFIG,
        **(extra_config or {}),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("deedwatch")
    return configure_session(builder.config(map=options).getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
