"""Table size estimates for broadcast, bucketing and repartitioning decisions."""

import math
from collections import Counter
from posixpath import dirname

from pyspark.sql import DataFrame

from deedwatch.session import get_shuffle_partitions
from deedwatch.sources.workspace import materialise

# Below this size, processing in a single task is faster than shuffling.
_MIN_REPARTITION_BYTES = 256 * 2**10

# Approximate maximum size of a Parquet row group.
ROW_GROUP_BYTES = 128 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate for `df`, based on file sizes. Does not trigger a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within the session's broadcast threshold and can be joined without a shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def with_size_stats(df: DataFrame) -> DataFrame:
    """Materialise `df` to get accurate size statistics, unless it is already broadcastable.

    The planner assumes that filters and aggregates remove no rows, so it often misses broadcast joins.
    """
    return df if is_broadcastable(df) else materialise(df)


def bucket_count(df: DataFrame) -> int:
    """Return a count of one bucket per row group, at least the shuffle partition count, capped at `maxBuckets`."""
    spark = df.sparkSession
    target_buckets = max(
        math.ceil(estimate_size_bytes(df) / ROW_GROUP_BYTES),
        get_shuffle_partitions(spark),
    )
    return min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def spread(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition `df` before expensive per-row work if its file layout would leave most cores idle.

    Each Parquet row group is read by a single task. Tables with enough files or bytes are never repartitioned.
    Pass a downstream aggregation's evenly distributed key as `partition_cols` to avoid a second shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        not _MIN_REPARTITION_BYTES
        < estimate_size_bytes(df)
        < ROW_GROUP_BYTES * cores / 2
    ):
        return df
    files_per_folder = Counter(map(dirname, df.inputFiles()))
    too_few_files = any(count < cores / 2 for count in files_per_folder.values())
    return df.repartition(cores, *partition_cols) if too_few_files else df
