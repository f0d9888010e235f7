"""Distinguish drift caused by one person having two ID numbers from real ownership changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import EXTRA
from deedwatch.operators.drift import OWNERSHIP_KEY
from deedwatch.operators.joins import skewed_lookup_join
from deedwatch.operators.keyed import last_per_key
from deedwatch.plans.drift.refresh import get_current_drift
from deedwatch.plans.ownership.reported import get_reported_owners_for_units
from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise, passing_stages


def get_reviewed_links(reviews: DataFrame) -> DataFrame:
    """Return the `current_nr` from the latest manual review of each `master_nr`; null means no link was found."""
    findings = reviews.filter("master_nr IS NOT NULL").select(
        "master_nr", "current_nr", "review_id"
    )
    return last_per_key(findings, ["master_nr"], "review_id").drop("review_id")


def get_inferred_links(owner_links: DataFrame) -> DataFrame:
    """Return the most probable `current_nr` for each `master_nr` matched by `owner_identity_linkage`."""
    best_match = F.max_by(
        "reported_nr", F.struct("probability", "n_units", "reported_nr")
    )
    return (
        owner_links.filter("same_person")
        .groupBy("master_nr")
        .agg(best_match.alias("current_nr"))
    )


def drift_renumbering(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    links: DataFrame | None = None,
    with_learned_links: bool = False,
) -> DataFrame:
    """Flag drift caused only by renumbering, so that it is not patched as an ownership change.

    `links` maps each `master_nr` to at most one `current_nr` and defaults to the manual `number_reviews`.
    `with_learned_links` falls back to the stored `owner_links` for all other numbers. An extra owner is flagged if
    the source reports the linked number for the same right, as is any missing-owner row for that number. Links are
    not transitive. Writes and returns `marked_drift` without modifying `drift`.
    """
    store = Store(spark, data_dir, store_dir)
    links = (
        get_reviewed_links(store.read("number_reviews"))
        if links is None
        else links.select("master_nr", "current_nr")
    )
    if with_learned_links:
        links = links.unionByName(
            get_inferred_links(store.read("owner_links")).join(
                links, "master_nr", "left_anti"
            )
        )
    with passing_stages(spark), store.transaction() as transaction:
        drift = materialise(
            get_current_drift(store).select(*OWNERSHIP_KEY, "diff_type").distinct()
        )
        extra_owners = drift.filter(F.col("diff_type") == EXTRA).withColumnRenamed(
            "nr", "master_nr"
        )
        linked_owners = skewed_lookup_join(
            extra_owners, links.dropna(), ["master_nr"], "inner"
        )
        candidates = materialise(linked_owners.withColumnRenamed("current_nr", "nr"))
        confirmed_pairs = materialise(
            candidates.join(
                get_reported_owners_for_units(store, candidates),
                OWNERSHIP_KEY,
                "left_semi",
            )
        )
        old_nr_rows = confirmed_pairs.selectExpr(
            "unit_id", "master_nr AS nr", "level_code", "nr AS other_nr"
        )
        new_nr_rows = confirmed_pairs.groupBy(OWNERSHIP_KEY).agg(
            F.min("master_nr").alias("other_nr")
        )
        marked_drift = drift.join(
            old_nr_rows.unionByName(new_nr_rows), OWNERSHIP_KEY, "left"
        )
        is_renumbered = F.col("other_nr").isNotNull().alias("renumbered")
        transaction.replace(
            "marked_drift",
            marked_drift.select(*drift.columns, is_renumbered, "other_nr"),
        )
    return store.read("marked_drift")
