"""Running aggregates over ordered groups of any size.

A window sorts each group in one task, which does not scale to hot keys (a unit with very many events),
low-cardinality keys (a log with two services) or a global ordering. Instead, rows are range-partitioned evenly,
splitting large groups across partitions. Each partition evaluates its own window, and a group's aggregates from
earlier partitions are carried forward through a table with one row per partition.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedwatch.session import get_shuffle_partitions
from deedwatch.sources.workspace import materialise


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` over preceding rows. `combine` merges an earlier and a later partial result."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> RunningAggregate:
    """Sum `value` over the preceding rows, giving 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later)
    )


def count_before() -> RunningAggregate:
    """Count the preceding rows."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Take the maximum `value` over the preceding rows."""
    return RunningAggregate(value, F.max, F.greatest)


def min_before(value: Column) -> RunningAggregate:
    """Take the minimum `value` over the preceding rows."""
    return RunningAggregate(value, F.min, F.least)


def last_before(value: Column) -> RunningAggregate:
    """Take the last non-null `value` from the preceding rows."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
    )


def with_running_aggregates(
    df: DataFrame,
    *,
    group_by: Sequence[str] = (),
    order_by: Sequence[Column | str],
    **measures: RunningAggregate
) -> DataFrame:
    """Add one column per measure, aggregated over the preceding rows in each row's group.

    `order_by` must be unique within each group. Without `group_by`, all rows form a single group.
    """
    if not group_by:
        single_group = df.withColumn("_whole", F.lit(True))
        return with_running_aggregates(
            single_group, group_by=["_whole"], order_by=order_by, **measures
        ).drop("_whole")

    # Range boundaries come from a random sample, so materialise to give both reads below the same partitioning.
    partials = materialise(
        _aggregate_within_partitions(df, group_by, order_by, measures)
    )
    carry = _compute_partition_carry(partials, group_by, measures)
    is_same_group = reduce(
        and_, (F.col("_group")[name].eqNullSafe(F.col(name)) for name in group_by)
    )
    return partials.join(F.broadcast(carry), "_slice", "left").select(
        *df.columns,
        *(
            measure.combine(
                F.when(is_same_group, F.col("_earlier")[name]), F.col(name)
            ).alias(name)
            for name, measure in measures.items()
        ),
    )


def _aggregate_within_partitions(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.repartitionByRange(*group_by, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
        .select(
            "*",
            *(
                measure.aggregate(measure.value).over(preceding).alias(name)
                for name, measure in measures.items()
            ),
            F.lead("_slice").over(window).isNull().alias("_ends_group"),
        )
    )


def _compute_partition_carry(
    partials: DataFrame,
    group_by: Sequence[str],
    measures: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return each partition's first group and that group's aggregates from earlier partitions.

    The result has at most one row per shuffle partition. Only a partition's first group can start in an earlier
    partition, and only its last group can continue into a later one.
    """
    group_key = F.struct(*group_by)
    totals = F.struct(
        *(m.combine(F.col(name), m.value).alias(name) for name, m in measures.items())
    )
    boundaries = (
        partials.filter("_ends_group")
        .groupBy("_slice")
        .agg(
            F.array(F.min(group_key), F.max(group_key)).alias("groups"),
            F.max_by(totals, group_key).alias("totals"),
        )
        .select("_slice", "totals", F.posexplode("groups").alias("side", "_group"))
    )
    is_last_group = F.col("side") == 1
    preceding = (
        Window.partitionBy("_group")
        .orderBy("_slice", "side")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_aggs = (
        measure.aggregate(F.when(is_last_group, F.col("totals")[name]))
        .over(preceding)
        .alias(name)
        for name, measure in measures.items()
    )
    return (
        boundaries.withColumn("_earlier", F.struct(*carry_aggs))
        .filter(~is_last_group)
        .drop("side", "totals")
    )
