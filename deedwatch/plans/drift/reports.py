"""Drift reports and aggregations.

The master register lags behind the source. Drift is therefore expected for a unit whose document changed
within the grace period, and most reports exclude it.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import DEFAULT_NOW, EXTRA, GRACE_PERIOD, MISSING, PERSON_CLASSES
from deedwatch.operators.drift import OWNERSHIP_KEY, is_past_grace_period
from deedwatch.operators.joins import lookup_join
from deedwatch.operators.keyed import top_n
from deedwatch.operators.running import sum_before, with_running_aggregates
from deedwatch.plans.drift.refresh import (
    get_current_drift,
    get_drift_with_documents,
    get_overdue_drift,
)
from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise


class UndecodableDriftError(ValueError):
    """Raised in strict mode when a drift row lacks a `unit_id`, an `nr` or a known `person_class`."""


def _has_diff_type(diff_type: str) -> Column:
    return F.col("diff_type") == diff_type


def drift_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    grace: timedelta = GRACE_PERIOD,
    strict: bool = False,
) -> DataFrame:
    """Return the drift rows past the grace period.

    Rows without a `unit_id`, `nr` or known `person_class` are not actionable. They get a `reject_reason` and are
    also written to `drift_rejects`; with `strict` they fail the job instead.
    """
    store = Store(spark, data_dir, store_dir)
    reason = (
        F.when(F.col("unit_id").isNull(), "no_unit")
        .when(F.col("nr").isNull(), "no_nr")
        .when(F.col("person_class").isNull(), "no_class")
        .when(~F.col("person_class").isin(*PERSON_CLASSES), "unknown_class")
    )
    report = materialise(
        get_overdue_drift(store, now, grace)
        .drop("updated_at")
        .withColumn("reject_reason", reason)
    )
    rejects = report.filter("reject_reason IS NOT NULL")
    if strict and (reject := rejects.first()):
        raise UndecodableDriftError(
            f"A drift row of unit {reject.unit_id} is rejected: {reject.reject_reason}"
        )
    with store.transaction() as transaction:
        transaction.replace("drift_rejects", rejects)
    return report


def drift_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Count drift by diff type, class and level: total rows, plus rows and units past the grace period."""
    is_overdue = is_past_grace_period(now, grace)
    return (
        get_drift_with_documents(Store(spark, data_dir, store_dir), "updated_at")
        .groupBy("diff_type", "person_class", "level_code")
        .agg(
            F.count("*").alias("drift_rows"),
            F.count_if(is_overdue).alias("counted_rows"),
            F.count_distinct(F.when(is_overdue, F.col("unit_id"))).alias(
                "counted_units"
            ),
        )
    )


def drift_by_municipality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Rank municipalities by drift rate: the fraction of their units past the grace period that have drift."""
    store = Store(spark, data_dir, store_dir)
    counts_per_unit = (
        get_current_drift(store)
        .select(*OWNERSHIP_KEY, "diff_type")
        .distinct()
        .groupBy("unit_id")
        .agg(
            F.count_if(_has_diff_type(MISSING)).alias("missing"),
            F.count_if(_has_diff_type(EXTRA)).alias("extra"),
        )
    )
    rates = materialise(
        store.read("unit_documents")
        .filter(is_past_grace_period(now, grace))
        .join(counts_per_unit, "unit_id", "left")
        .groupBy("municipality")
        .agg(
            F.count("*").alias("n_units"),
            F.count("missing").alias("drifting_units"),
            F.zeroifnull(F.sum("missing")).alias("missing_owners"),
            F.zeroifnull(F.sum("extra")).alias("extra_owners"),
        )
        .withColumn("drift_rate", F.col("drifting_units") / F.col("n_units"))
    )
    rank_offsets = with_running_aggregates(
        rates.groupBy("drift_rate").count(),
        order_by=[F.desc("drift_rate")],
        ahead=sum_before(F.col("count")),
    )
    return rates.join(rank_offsets, "drift_rate").select(
        *rates.columns, (F.col("ahead") + 1).alias("rate_rank")
    )


def drift_grace_sweep(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    grace_hours: Sequence[int] = (0, 1, 6, 24, 72, 168, 720),
) -> DataFrame:
    """Count overdue drift for each of several grace periods in a single pass.

    Drift that disappears with a longer period is sync lag; the remainder is a real mismatch.
    """
    store = Store(spark, data_dir, store_dir)
    counts_per_unit = (
        get_current_drift(store)
        .groupBy("unit_id")
        .agg(*(F.count_if(_has_diff_type(d)).alias(d) for d in (MISSING, EXTRA)))
    )
    timestamped_counts = lookup_join(
        materialise(counts_per_unit),
        store.read("unit_documents").select("unit_id", "updated_at"),
        ["unit_id"],
    )

    def count_overdue(hours: int, diff_type: str) -> Column:
        is_overdue = is_past_grace_period(now, timedelta(hours=hours)) & (
            F.col(diff_type) > 0
        )
        return F.struct(
            F.lit(hours).alias("grace_hours"),
            F.lit(diff_type).alias("diff_type"),
            F.zeroifnull(F.sum(F.when(is_overdue, F.col(diff_type)))).alias(
                "drift_rows"
            ),
            F.count(F.when(is_overdue, F.col("unit_id"))).alias("drift_units"),
        )

    sweep = F.array(
        *(
            count_overdue(hours, diff_type)
            for hours in grace_hours
            for diff_type in (MISSING, EXTRA)
        )
    )
    return timestamped_counts.agg(sweep.alias("sweep")).select(F.inline("sweep"))


def drift_top_owners(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    count: int = 100,
    now: datetime = DEFAULT_NOW,
    grace: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Return the top `count` owners by number of units with overdue drift, to prioritise corrections."""
    owners = (
        get_overdue_drift(Store(spark, data_dir, store_dir), now, grace)
        .dropna(subset=["unit_id", "nr"])
        .groupBy("nr", "unit_id")
        .agg(
            F.bool_or(_has_diff_type(MISSING)).alias("missing"),
            F.bool_or(_has_diff_type(EXTRA)).alias("extra"),
        )
        .groupBy("nr")
        .agg(
            F.count("*").alias("n_units"),
            F.count_if("missing").alias("missing_units"),
            F.count_if("extra").alias("extra_units"),
        )
    )
    ranked = top_n(owners, count, [F.desc("n_units"), "nr"], "owner_rank")
    return ranked.select("nr", "owner_rank", "n_units", "missing_units", "extra_units")
