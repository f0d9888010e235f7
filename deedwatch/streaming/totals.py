"""Table-backed state for deduplication and running totals across micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwatch.operators.joins import lookup_join, filter_to_batch_range
from deedwatch.sources.store import Transaction


def first_seen(
    transaction: Transaction, table: str, df: DataFrame, range_col: str
) -> DataFrame:
    """Append and return the distinct rows of `df` that are not yet in `table`, matching on the table's columns.

    Unlike streaming state, a table does not have to expire entries at a watermark and drop late rows. Only the
    files that overlap the batch's range of `range_col` are read.
    """
    seen = filter_to_batch_range(transaction.store.read(table), df, range_col)
    return transaction.append(
        table, lookup_join(df.distinct(), seen, seen.columns, "left_anti")
    ).result()


def add_to_totals(
    transaction: Transaction, table: str, increments: DataFrame, keys: Sequence[str]
) -> None:
    """Add `increments`, which must have one row per key, to the running totals in `table`."""
    count_cols = [name for name in increments.columns if name not in keys]
    stored = transaction.store.read(table).select(
        *keys, F.struct(*count_cols).alias("stored")
    )
    totals = (F.col(name) + F.zeroifnull(F.col("stored")[name]) for name in count_cols)
    transaction.merge(
        table,
        lookup_join(increments, stored, keys)
        .select(*keys, *totals)
        .toDF(*keys, *count_cols),
        keys,
    )
