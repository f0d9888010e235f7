"""Rules for classifying differences between the two registers as drift."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedwatch.domain import EXTRA, FREEHOLD, OTHER_PERSON
from deedwatch.functions.times import timestamp_ntz_literal
from deedwatch.operators.compare import two_way_diff
from deedwatch.operators.joins import skewed_lookup_join

# An ownership is identified by its unit, owner and ownership level.
OWNERSHIP_KEY = ["unit_id", "nr", "level_code"]
DRIFT_COLUMNS = [*OWNERSHIP_KEY, "diff_type", "person_class"]


def filter_ownership_rows(master_owners: DataFrame) -> DataFrame:
    """Filter the master register to ownership rows. Level codes below `FREEHOLD` represent other rights."""
    ownerships = master_owners.filter(F.col("level_code") >= FREEHOLD)
    return ownerships.withColumn("level_code", F.col("level_code").cast("int"))


def master_ownerships(master_owners: DataFrame) -> DataFrame:
    """Return the distinct ownership keys in the master register."""
    return filter_ownership_rows(master_owners).select(OWNERSHIP_KEY).distinct()


def distinct_identities(identities: DataFrame) -> DataFrame:
    """Return the distinct pairs of identity number and person class."""
    return identities.select("nr", "person_class").distinct()


def diff_owners(reported_owners: DataFrame, master_owners: DataFrame) -> DataFrame:
    """Return ownerships found in only one register, including expected differences."""
    return two_way_diff(
        reported_owners, filter_ownership_rows(master_owners), OWNERSHIP_KEY
    )


def known_numbers(identities: DataFrame) -> DataFrame:
    """Return one row per identity number, with its `classes` and whether it is `admissible` as an owner.

    The master register only accepts owners registered with a class other than "other person".
    """
    # Wrap the class in a struct so that collect_set preserves nulls.
    return identities.groupBy("nr").agg(
        F.collect_set(F.struct("person_class"))["person_class"].alias("classes"),
        F.bool_or(F.col("person_class") != OTHER_PERSON).alias("admissible"),
    )


def apply_identity_rule(
    differences: DataFrame, identity_lookup: DataFrame, *, stage: bool = True
) -> DataFrame:
    """Drop expected differences and add each owner's `classes` from the output of `known_numbers`.

    Inadmissible owners are missing from the master register by design. Extra owners always count as drift.
    Disable `stage` if the differences are already materialised; see `skewed_lookup_join`.
    """
    joined = skewed_lookup_join(differences, identity_lookup, ["nr"], stage=stage)
    return joined.filter((F.col("diff_type") == EXTRA) | F.col("admissible")).select(
        *differences.columns, "classes"
    )


def to_drift_rows(
    differences: DataFrame, identity_lookup: DataFrame, *, stage: bool = True
) -> DataFrame:
    """Return one row per unexpected difference and owner class. The class is null for unknown identity numbers."""
    drift = apply_identity_rule(differences, identity_lookup, stage=stage)
    return drift.select(
        *differences.columns, F.explode_outer("classes").alias("person_class")
    )


def find_drift(
    reported_owners: DataFrame, master_owners: DataFrame, identities: DataFrame
) -> DataFrame:
    """Compare the two registers and return the drift; see `to_drift_rows`."""
    return to_drift_rows(
        diff_owners(reported_owners, master_owners), known_numbers(identities)
    )


def with_document_columns(
    drift: DataFrame, documents: DataFrame, *columns: str, stored: bool = False
) -> DataFrame:
    """Add `columns` from each unit's document, or nulls if the unit has none.

    Set `stored` to skip staging when `drift` is already materialised and therefore cheap to read twice.
    """
    return skewed_lookup_join(
        drift, documents.select("unit_id", *columns), ["unit_id"], stage=not stored
    )


def is_past_grace_period(now: datetime, grace_period: timedelta) -> Column:
    """Check whether the master register has had time to sync since `updated_at`. True if there is no document."""
    return F.coalesce(
        F.col("updated_at") < timestamp_ntz_literal(now - grace_period), F.lit(True)
    )
