"""Fuzzy-match strings within groups without comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.sources.workspace import materialise

# For groups with at most this many left-side strings, comparing all pairs is cheaper than generating signatures.
FEW_TEXTS = 16

# Signatures are built from a suffix of this length, which bounds their count for strings of any length.
SIGNATURE_WIDTH = 16


def deletion_signatures(text: Column, max_deletions: int) -> Column:
    """Return all variants of the suffix of `text` with up to `max_deletions` characters deleted.

    Two strings within that edit distance always share a signature: deleting the edited characters, and any
    characters that the edits shifted across the suffix boundary, reduces both suffixes to the same string.
    """

    def with_one_deletion(variant: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(positions, lambda pos: F.overlay(variant, F.lit(""), pos, 1))

    variants = F.array(F.right(text, F.lit(SIGNATURE_WIDTH)))
    for _ in range(max_deletions):
        variants = F.array_distinct(F.flatten(F.transform(variants, with_one_deletion)))
    return variants


def find_near_pairs(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    left_col: str,
    right_col: str,
    max_distance: int,
) -> DataFrame:
    """Return all left/right string pairs in the same group within `max_distance`, with their `edit_distance`.

    Large groups use deletion signatures as blocking keys. Blocking loses no matches, and the distance is
    always computed on the full strings. Both inputs are scanned multiple times.
    """
    groups = left.groupBy(*group_cols).agg((F.count("*") > FEW_TEXTS).alias("crowded"))

    def explode_signatures(df: DataFrame, text_col: str) -> DataFrame:
        signatures = F.when(
            F.col("crowded"), deletion_signatures(F.col(text_col), max_distance)
        )
        with_size_flag = skewed_lookup_join(
            df.filter(F.col(text_col).isNotNull()), groups, group_cols, "inner"
        )
        return with_size_flag.select(
            *group_cols,
            text_col,
            F.explode(signatures.otherwise(F.array(F.lit("")))).alias("signature")
        )

    # Materialise both sides: the planner underestimates the exploded size and would otherwise broadcast them.
    left_signatures = materialise(explode_signatures(left, left_col))
    right_signatures = materialise(explode_signatures(right, right_col))
    candidates = skewed_lookup_join(
        right_signatures, left_signatures, [*group_cols, "signature"], "inner"
    )
    distance = F.levenshtein(left_col, right_col, max_distance).alias("edit_distance")
    return (
        candidates.select(*group_cols, left_col, right_col, distance)
        .filter("edit_distance >= 0")
        .distinct()
    )
