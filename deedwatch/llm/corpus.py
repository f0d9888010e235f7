"""Shared operator helpers for tokenizing text, joining results back to documents and staging intermediate tables."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from string import whitespace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedwatch.llm.arrays import text_chunk_slices
from deedwatch.session import settings, get_shuffle_partitions
from deedwatch.sources.workspace import passing_stages, ship_library

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so results are joined back to documents on a composite key of id and text hash.
ROW_KEY = ["row_id", "text_hash"]

# Approximate amount of text processed at a time in Python.
CHUNK_BYTES = 2 * 2**20

_LOW_FOOTPRINT_CONF = {
    # Without this, shuffle files are not removed until JVM garbage collection runs.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Each Arrow batch is held off-heap twice: once by the JVM and once by Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column, separators: str = whitespace) -> Column:
    """Split `text` on the ASCII characters in `separators` and return the non-empty words in order."""
    # Splitting avoids a match object per word. Java matches listed characters with one table lookup, unlike ranges.
    char_class = "".join(rf"\x{ord(separator):02X}" for separator in separators)
    return F.array_remove(F.split(text, f"[{char_class}]+"), "")


def _row_key_columns() -> list[Column]:
    return [
        F.zeroifnull(F.col("doc_id").cast("long")).alias("row_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `ROW_KEY` columns and `text`, to avoid name collisions with other input columns."""
    return docs.select(*_row_key_columns(), text_or_empty().alias("text"))


def join_on_row_key(docs: DataFrame, result_df: DataFrame) -> DataFrame:
    """Left join `result_df`, which must be unique on `ROW_KEY`, onto `docs`. Unmatched documents get nulls."""
    result_cols = result_df.drop(*ROW_KEY).columns
    wrapped_df = docs.drop(*result_cols).select(
        F.struct("*").alias("document"), *_row_key_columns()
    )
    return wrapped_df.join(result_df, ROW_KEY, "left").select(
        "document.*", *result_cols
    )


def with_arrow_columns(
    docs: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to `inputs` as Arrow arrays. The first input must be the text.

    `func` receives whole texts in chunks of about `chunk_bytes`. No shuffle is required.
    """
    output_schema = StructType.fromDDL(schema)

    @F.arrow_udf(output_schema)
    def process_batch(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in text_chunk_slices(columns[0], chunk_bytes)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(result, output_schema.names)
                for result in results
            ]
        )

    ship_library(docs.sparkSession)
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    result_cols = {name: F.col(temp_col)[name] for name in output_schema.names}
    return (
        docs.withColumn(temp_col, process_batch(*inputs))
        .withColumns(result_cols)
        .drop(temp_col)
    )


def compute_partition_count(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the partition count that caps partitions at about `partition_size`, with at least one per core."""
    return max(
        math.ceil(total_size / partition_size), spark.sparkContext.defaultParallelism
    )


def group_by_shard(df: DataFrame) -> GroupedData:
    """Group by the integer `shard`, assigning shards to partitions round-robin for less skew than hash partitioning."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), "shard").groupBy(
        "shard"
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope for steps that each materialise a scratch table in the shared directory.

    A step's shuffle files are deleted once its table is written. The tables are deleted on exit, except for those
    written with the yielded function.
    """
    with settings(spark, _LOW_FOOTPRINT_CONF), passing_stages(
        spark
    ) as materialise_result:
        yield materialise_result
