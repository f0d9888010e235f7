"""Bitmap index for the rank and predecessor of feed sequence numbers, without sorting the events.

Sequence numbers are packed into 64-bit words before the shuffle, which also deduplicates them. Only the words
are sorted, and a number's rank within its word is computed by counting set bits.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.running import max_before, sum_before, with_running_aggregates

_WORD_BASE_EXPR = "seq & ~63"
_BIT_MASK_EXPR = "shiftleft(1L, int(seq & 63))"


def build_seq_index(events: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    """Build a bitmap index of `seq` in `events`, adding empty words so any `seq` in `probes` can be looked up.

    Each row is a word whose `bits` cover the 64 values starting at `base`. `n_before` is the number of indexed
    values below `base`, and `previous` is the highest of them.
    """
    bitmaps = _build_bitmaps(events, probes)
    return with_running_aggregates(
        bitmaps,
        order_by=["base"],
        n_before=sum_before(F.bit_count("bits")),
        previous=max_before(_highest_seq_in_word(F.col("bits"))),
    )


def with_rank(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add `rank`, the count of indexed values <= `seq`, and `previous`, the highest indexed value < `seq`."""
    return skewed_lookup_join(
        df.withColumn("base", F.expr(_WORD_BASE_EXPR)), index, ["base"]
    ).select(*df.columns, *_rank_and_previous_columns())


def unpacked(index: DataFrame) -> DataFrame:
    """Expand the index to one row per `seq`, with `rank` and `previous` as in `with_rank`."""
    return _explode_bitmaps(index).select("seq", *_rank_and_previous_columns())


def top_n_seqs(events: DataFrame, n: int, order: Callable[[str], Column]) -> DataFrame:
    """Return the first `n` distinct `seq` values in `order`. Only the first `n` words need to be expanded."""
    bitmaps = _build_bitmaps(events).orderBy(order("base")).limit(n)
    return _explode_bitmaps(bitmaps).select("seq").orderBy(order("seq")).limit(n)


def count_seqs(events: DataFrame) -> DataFrame:
    """Return one row with the total row count and the null count, distinct count, minimum and maximum of `seq`."""
    word_stats = events.groupBy(F.expr(_WORD_BASE_EXPR).alias("base")).agg(
        F.count("*").alias("n_rows"),
        F.bit_or(F.expr(_BIT_MASK_EXPR)).alias("bits"),
        F.min("seq").alias("first_seq"),
    )
    return word_stats.agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(F.col("base").isNull(), F.col("n_rows"))).alias("without_seq"),
        F.sum(F.bit_count("bits")).alias("n_distinct"),
        F.min("first_seq").alias("first_seq"),
        F.max(_highest_seq_in_word(F.col("bits"))).alias("last_seq"),
    ).fillna(0, ["n_rows", "without_seq", "n_distinct"])


def _build_bitmaps(events: DataFrame, probes: DataFrame | None = None) -> DataFrame:
    bit_masks = events.selectExpr(
        f"{_WORD_BASE_EXPR} AS base", f"{_BIT_MASK_EXPR} AS bits"
    )
    if probes is not None:
        bit_masks = bit_masks.union(probes.selectExpr(_WORD_BASE_EXPR, "0L"))
    return bit_masks.dropna().groupBy("base").agg(F.bit_or("bits").alias("bits"))


def _explode_bitmaps(bitmaps: DataFrame) -> DataFrame:
    return bitmaps.withColumn(
        "seq", F.explode(F.sequence("base", F.col("base") + 63))
    ).filter(f"bits & {_BIT_MASK_EXPR} != 0")


def _rank_and_previous_columns() -> tuple[Column, Column]:
    lower_bits = F.expr("bits & ~shiftleft(-1L, int(seq & 63))")
    rank = (
        F.col("n_before")
        + F.bit_count(lower_bits)
        + F.expr(f"bit_count(bits & {_BIT_MASK_EXPR})")
    )
    return rank.alias("rank"), F.coalesce(
        _highest_seq_in_word(lower_bits), "previous"
    ).alias("previous")


def _highest_seq_in_word(bits: Column) -> Column:
    return F.when(bits != 0, F.col("base") + (F.length(F.bin(bits)) - 1))
