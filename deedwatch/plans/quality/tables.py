"""Validate incoming and stored rows against their tables' constraints."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import EVENT_TYPES, STATUSES
from deedwatch.functions.text import UUID
from deedwatch.operators.documents import SET_STATUS
from deedwatch.operators.drift import filter_ownership_rows
from deedwatch.operators.sizing import spread
from deedwatch.operators.validation import (
    Field,
    all_failures,
    matches,
    one_of,
    passes_validation,
)
from deedwatch.sources.store import Store

# The source's published data contract for events. Every field is optional.
EVENT_FIELDS = [
    Field("event_type", [one_of(EVENT_TYPES)]),
    Field("municipality", [matches("[0-9]{4}", "must be four digits")]),
    Field("event_id", [matches(UUID, "must be a UUID")]),
]


def event_contract_check(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every value in the deliveries that violates the feed's data contract.

    Writes `clean_deliveries` and `malformed_deliveries`. The latter has one row per invalid delivery, with all
    of its `failures`.
    """
    store = Store(spark, data_dir, store_dir)
    deliveries = store.read("feed_events")
    validated = spread(deliveries).withColumn(
        "failures", F.when(~passes_validation(EVENT_FIELDS), all_failures(EVENT_FIELDS))
    )
    with store.transaction() as transaction:
        transaction.split(
            validated,
            F.when(F.col("failures").isNull(), "clean_deliveries").otherwise(
                "malformed_deliveries"
            ),
            clean_deliveries=deliveries.columns,
            malformed_deliveries=validated.columns,
        )
    return (
        store.read("malformed_deliveries")
        .select("delivery_id", F.inline("failures"))
        .drop("problem")
    )


def _count_nulls(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def _count_duplicates(column: str) -> Column:
    return F.count(column) - F.count_distinct(column)


def _count_invalid_statuses(column: str) -> Column:
    return F.count("*") - F.count_if(F.col(column).isin(*STATUSES))


def _count_violations(df: DataFrame, **counts: Column) -> DataFrame:
    """Return one row per rule with its violation count, computed in a single pass over `df`."""
    totals = df.agg(
        F.count("*").alias("rows_checked"),
        *(count.alias(rule) for rule, count in counts.items())
    )
    return totals.unpivot("rows_checked", list(counts), "rule_name", "violations")


def table_constraint_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate unique-key, not-null and status constraints.

    Parquet does not enforce constraints, so this shows both what the jobs must quarantine and what invalid data
    is already stored.
    """
    store = Store(spark, data_dir, store_dir)
    reports = [
        _count_violations(
            store.read("feed_events"),
            seq_not_null=_count_nulls("seq"),
            unit_id_not_null=_count_nulls("unit_id"),
            seq_unique=_count_duplicates("seq"),
        ),
        _count_violations(
            store.read("unit_documents"),
            stored_status=_count_invalid_statuses("status"),
        ),
        _count_violations(
            store.read("document_patches").filter(F.col("patch_kind") == SET_STATUS),
            patched_status=_count_invalid_statuses("new_value"),
        ),
        _count_violations(
            store.read("state_changes").filter("change_kind = 'set'"),
            state_key_not_null=_count_nulls("state_key"),
            state_value_not_null=_count_nulls("state_value"),
        ),
    ]
    return reduce(DataFrame.unionByName, reports).select(
        "rule_name", "rows_checked", "violations"
    )


def identity_reference_check(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find master register owner numbers whose class in the identity table is missing, ambiguous or mismatched.

    These numbers are omitted from or duplicated in the drift table, so they should be corrected first.
    """
    store = Store(spark, data_dir, store_dir)
    owners = (
        filter_ownership_rows(store.read("master_owners"))
        .filter("nr IS NOT NULL")
        .groupBy("nr")
        .agg(
            F.count_distinct("unit_id").alias("n_units"),
            F.collect_set("owner_class").alias("owner_classes"),
        )
    )
    identities = (
        store.read("person_identities")
        .groupBy("nr")
        .agg(F.collect_set("person_class").alias("classes"))
    )
    problem = (
        F.when(F.col("classes").isNull(), "unlisted")
        .when(F.array_size("classes") == 0, "no_class")
        .when(F.array_size("classes") > 1, "several_classes")
        .when(
            F.array_size(F.array_except("owner_classes", "classes")) > 0,
            "class_differs",
        )
    )
    classes = F.sort_array(F.coalesce("classes", F.array()))
    return (
        owners.join(identities, "nr", "left")
        .select("nr", problem.alias("problem"), classes.alias("classes"), "n_units")
        .filter("problem IS NOT NULL")
    )
