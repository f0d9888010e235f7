"""Joins against large tables, optimised for small batches and skewed keys."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.functions.times import timestamp_ntz_literal
from deedwatch.operators.keyed import approx_most_frequent
from deedwatch.operators.sizing import (
    ROW_GROUP_BYTES,
    estimate_size_bytes,
    is_broadcastable,
)
from deedwatch.session import get_shuffle_partitions
from deedwatch.sources.workspace import materialise

# Maximum number of keys to salt. Each remaining key then accounts for under 0.1% of the rows, and
# adaptive query execution splits any partitions that are still skewed.
MAX_HOT_KEYS = 1000

# Salt buckets are hash-partitioned, so several per task are needed to balance the load.
SALT_BUCKETS_PER_TASK = 16

# Thresholds for pushing an IN filter down to the scan: the minimum row group count and the maximum key count.
MANY_ROW_GROUPS = 100
MAX_LISTED_KEYS = 10_000


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `table`, assuming no key skew in `df`. `how` is left, inner, left_semi or left_anti.

    Spark cannot broadcast the left side of a left join and would shuffle an entire large table for a small
    batch. To avoid this, the table is first filtered by a semi join on the batch's keys.
    """
    if (
        how != "inner"
        and not is_broadcastable(table)
        and is_broadcastable(keys_df := df.select(*keys))
    ):
        table = table.join(keys_df, list(keys), "left_semi")
    return df.join(table, list(keys), how)


def prefilter_if_large(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Filter `table` to the keys in `wanted` ahead of a join, unless it is small enough to broadcast."""
    return table if is_broadcastable(table) else filter_by_keys(table, wanted, key)


def filter_by_keys(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Return the rows of `table` whose `key` appears in `wanted`.

    Intended for stored tables with large rows. With fewer keys than row groups, the keys are pushed down to the
    scan, which then skips most of a bucketed or sorted table. Larger key sets use a broadcast or bucketed semi
    join, so only matching rows are shuffled.
    """
    keys = wanted.select(key)
    n_row_groups = estimate_size_bytes(table) // ROW_GROUP_BYTES
    if n_row_groups >= MANY_ROW_GROUPS:
        limit = min(n_row_groups, MAX_LISTED_KEYS)
        if len(key_rows := keys.take(limit + 1)) <= limit:
            table = table.filter(F.col(key).isin([row[key] for row in key_rows]))
    return table.join(keys, key, "left_semi")


def filter_to_batch_range(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Filter `table` to rows between the batch's minimum and maximum values of `column`.

    For tables appended in order of that column, the scan skips data that cannot match the batch.
    """
    bounds = batch.agg(F.min(column), F.max(column)).first()
    return table.filter(
        F.col(column).between(
            *(
                timestamp_ntz_literal(bound) if isinstance(bound, datetime) else bound
                for bound in bounds
            )
        )
    )


def skewed_lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    stage: bool = False,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Join like `lookup_join`, but handle skewed join keys in `df`, including null keys.

    If neither side is broadcastable, hot keys are detected in one pass with bounded memory. Their rows are salted
    by a hash of the `dealt_by` columns (all columns by default), and only the few matching rows in `table` are
    replicated to each salt bucket. Rows with equal values in those columns share a bucket, so deduplicate first.
    Set `stage` to materialise `df` if it is expensive to compute, as it is read twice unless `table` is small.
    """
    if is_broadcastable(table):
        return df.join(table, list(keys), how)
    if stage:
        df = materialise(df)
    if is_broadcastable(df):
        return lookup_join(df, table, keys, how)
    if hot_keys := find_hot_keys(df, keys):
        salted, replicated = salt_hot_keys(df, table, keys, hot_keys, dealt_by)
        return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
    return df.join(table, list(keys), how)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[tuple[int, int]]:
    """Return (key hash, salt bucket count) for each key with too many rows for a single bucket."""
    n_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    n_keys = min(n_buckets, MAX_HOT_KEYS)
    top_keys, n_rows = df.agg(
        approx_most_frequent(F.xxhash64(*keys), n_keys, counters=16 * n_keys),
        F.count("*"),
    ).first()
    return [
        (key, math.ceil(count * n_buckets / n_rows))
        for key, count in top_keys
        if count * n_buckets > n_rows
    ]


def salt_hot_keys(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[tuple[int, int]],
    dealt_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` join key, hashing hot-key rows of `df` into buckets and replicating their matches in `table`."""
    key_hash = F.xxhash64(*keys)
    bucket_counts = dict(hot_keys)
    bucket_count_map = F.map_from_arrays(
        F.lit(list(bucket_counts)), F.lit(list(bucket_counts.values()))
    )
    n_salts = (
        F.when(key_hash.isin(*bucket_counts), bucket_count_map[key_hash]).otherwise(1)
        if bucket_counts
        else F.lit(1)
    )
    salt = F.pmod(F.hash(*(dealt_by or df.columns)), n_salts)
    salted = df.withColumn("_salt", F.when(n_salts > 1, salt).otherwise(0))
    return salted, table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
