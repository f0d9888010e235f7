"""Compare the key sets of two DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.domain import EXTRA, MISSING


def presence(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every distinct key in either table, with `in_left` and `in_right` flags. Comparison is null-safe.

    A single aggregation over the union replaces two deduplications and two anti joins: each table is read and
    shuffled once, and partial aggregation collapses duplicates before the shuffle.
    """
    left_keys = left.select(*keys, F.lit(True).alias("_left"))
    right_keys = right.select(*keys, F.lit(False).alias("_left"))
    return (
        left_keys.unionByName(right_keys)
        .groupBy(*keys)
        .agg(
            F.bool_or("_left").alias("in_left"),
            F.bool_or(~F.col("_left")).alias("in_right"),
        )
    )


def two_way_diff(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys present in only one table. `diff_type` marks each as missing from or extra in `right`."""
    return (
        presence(left, right, keys)
        .filter(F.col("in_left") != F.col("in_right"))
        .select(
            *keys, F.when(F.col("in_left"), MISSING).otherwise(EXTRA).alias("diff_type")
        )
    )
