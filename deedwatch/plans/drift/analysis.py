"""Drift analysis: raw differences, likely causes and sketch-based size estimates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedwatch.domain import DELETED, EXTRA, MISSING, SYNCED
from deedwatch.operators.drift import (
    OWNERSHIP_KEY,
    apply_identity_rule,
    known_numbers,
    diff_owners,
    filter_ownership_rows,
    with_document_columns,
)
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.similarity import find_near_pairs
from deedwatch.plans.ownership.reported import get_current_reported_owners
from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise

RIGHT_KEY = ["unit_id", "level_code"]

# A theta sketch of 2**17 hashes takes one megabyte and has a standard error of 0.3 percent.
SKETCH_SIZE_LOG2 = 17


def owner_two_way_diff(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the ownerships present in only one register, before applying the identity rule and grace period."""
    store = Store(spark, data_dir, store_dir)
    return diff_owners(get_current_reported_owners(store), store.read("master_owners"))


def drift_causes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify each drifting ownership by its likely cause.

    A missing, deleted or unsynced document indicates a sync issue. Otherwise the registers disagree: the owner
    has a different level, the level has a different owner, or the other register has no counterpart.
    """
    store = Store(spark, data_dir, store_dir)
    differences = materialise(
        diff_owners(get_current_reported_owners(store), store.read("master_owners"))
    )
    is_missing = F.col("diff_type") == MISSING
    replacement_flags = differences.groupBy(RIGHT_KEY).agg(
        (F.max(is_missing) & ~F.min(is_missing)).alias("owner_replaced")
    )
    # Differences are distinct, so each window partition has at most one row per ownership level.
    owner_window = Window.partitionBy("unit_id", "nr")
    has_both_diff_types = F.max(is_missing).over(owner_window) & ~F.min(
        is_missing
    ).over(owner_window)
    flagged = skewed_lookup_join(differences, replacement_flags, RIGHT_KEY).withColumn(
        "level_differs", has_both_diff_types
    )
    drift = apply_identity_rule(flagged, known_numbers(store.read("person_identities")))
    cause = (
        F.when(F.col("status").isNull(), "no_document")
        .when(F.col("status") == DELETED, "deleted")
        .when(F.col("status") != SYNCED, "not_synced")
        .when(F.col("level_differs"), "level_differs")
        .when(F.col("owner_replaced"), "owner_replaced")
        .otherwise("one_sided")
    )
    with_status = with_document_columns(drift, store.read("unit_documents"), "status")
    return with_status.select(*OWNERSHIP_KEY, "diff_type", cause.alias("cause"))


def split_unmatched_numbers(differences: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the differences into `reported_nr` and `master_nr` DataFrames, each with unit and level."""

    def select_numbers(diff_type: str, output_col: str) -> DataFrame:
        return (
            differences.filter(F.col("diff_type") == diff_type)
            .select(*RIGHT_KEY, F.col("nr").alias(output_col))
            .dropna()
        )

    return select_numbers(MISSING, "reported_nr"), select_numbers(EXTRA, "master_nr")


def drift_near_matches(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    max_distance: int = 2
) -> DataFrame:
    """Find likely typos by fuzzy-matching missing and extra owner numbers within the same unit and level."""
    missing, extra = split_unmatched_numbers(
        materialise(owner_two_way_diff(spark, data_dir, store_dir))
    )
    return find_near_pairs(
        missing, extra, RIGHT_KEY, "reported_nr", "master_nr", max_distance
    )


def drift_size_estimate(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the cardinality of both registers and of their differences without shuffling either.

    Each side is summarised independently as a theta sketch, stored as `reported_sketch` and `master_sketch`. The
    estimates use only the two sketches, and are exact as long as each side fits within its sketch.
    """
    store = Store(spark, data_dir, store_dir)

    def build_sketch(ownerships: DataFrame, name: str) -> DataFrame:
        return ownerships.agg(
            F.theta_sketch_agg(
                F.to_json(F.struct(*OWNERSHIP_KEY)), SKETCH_SIZE_LOG2
            ).alias(name)
        )

    with store.transaction() as transaction:
        transaction.replace(
            "reported_sketch",
            build_sketch(get_current_reported_owners(store), "reported"),
        )
        transaction.replace(
            "master_sketch",
            build_sketch(filter_ownership_rows(store.read("master_owners")), "master"),
        )

    def get_sketch(name: str) -> Column:
        return F.any_value(name, True)

    sketches = store.read("reported_sketch").unionByName(
        store.read("master_sketch"), allowMissingColumns=True
    )
    return sketches.agg(
        F.theta_sketch_estimate(get_sketch("reported")).alias("est_reported"),
        F.theta_sketch_estimate(get_sketch("master")).alias("est_master"),
        F.theta_sketch_estimate(
            F.theta_difference(get_sketch("reported"), get_sketch("master"))
        ).alias("est_missing"),
        F.theta_sketch_estimate(
            F.theta_difference(get_sketch("master"), get_sketch("reported"))
        ).alias("est_extra"),
    )
