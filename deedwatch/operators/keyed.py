"""Select rows by order or frequency without sorting an entire group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)


def _select_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_schema = df.drop(*keys).schema
    # Fixed-width types support hash aggregation. Others need sort aggregation, where a single struct is cheapest.
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_schema):
        return df.groupBy(*keys).agg(
            *(agg_func(name, order_by).alias(name) for name in value_schema.names),
            *extra_aggs
        )
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_schema.names), order_by).alias("_row"), *extra_aggs
    )
    return aggregated.select(
        *("_row.*" if name == "_row" else name for name in aggregated.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest `order_by` value per key, plus the aggregates in `extra_aggs`.

    Rows that tie on `order_by` must be duplicates, and rows where it is null are never selected. Partial
    aggregation shuffles only one row per key and task, however often the key occurs. All columns are shuffled,
    so select the required ones first.
    """
    return _select_per_key(F.min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_by` value per key; see `first_per_key`."""
    return _select_per_key(F.max_by, df, keys, order_by, extra_aggs)


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`, with a 1-based row number in `rank_col`.

    Each task keeps only its local top `n`, and only the global top `n` reach the row-numbering window.
    """
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def approx_most_frequent(value: Column, n: int, counters: int) -> Column:
    """Aggregate up to `n` of the most frequent values with their estimated counts, most frequent first.

    Only `counters` values are tracked in memory. Counts are never underestimated, and are overestimated by at
    most 3.5 / `counters` of the total row count.
    """
    return F.call_function("approx_top_k", value, F.lit(n), F.lit(counters))
