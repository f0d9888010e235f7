"""Read and write bucketed Parquet directories, so that joins on the bucket key avoid shuffling them.

Spark tracks bucketing only in its catalog. Each directory is registered as an external table for the duration
of a call; registering and dropping it requires no metastore and never modifies the files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from deedwatch.sources.files import Files


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write `df` to a new directory, with one file per bucket, sorted by `key`."""
    with _temporary_catalog_table(df.sparkSession) as table_name:
        writer = (
            df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
        )
        writer.saveAsTable(
            table_name, format="parquet", path=Files(df.sparkSession).qualified(path)
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a directory written by `write_bucketed` in this or any other session."""
    with _temporary_catalog_table(spark) as table_name:
        bucket_spec = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets:d} BUCKETS"
        )
        sql_args = {"folder": Files(spark).qualified(path)}
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION :folder",
            sql_args,
        )
        return spark.table(table_name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"deedwatch_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
