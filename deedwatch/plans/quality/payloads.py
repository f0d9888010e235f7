"""Validate stored payloads and reconcile them with the fetch log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import HTTP_OK, MAX_ATTEMPTS, SYNCED
from deedwatch.operators.payloads import (
    level_code,
    filter_active_documents,
    with_parsed_payload,
    explode_entries,
)
from deedwatch.sources.store import Store

_IDENTITY_SCHEMA = """
    identifier struct<unit_id bigint>, event_id string, property struct<parcel struct<municipality string>>,
    owner_missing boolean, owners array<struct<>>
"""
_SHARE_SCHEMA = (
    "ownership struct<level string, share struct<numerator bigint, denominator bigint>>"
)

# Share sums within these bounds are treated as equal to 1.
SHARE_SUM_BOUNDS = (0.999999, 1.000001)


def _explode_problems(problems: dict[str, Column]) -> Column:
    detected = F.array_compact(
        F.array(
            *(F.when(condition, problem) for problem, condition in problems.items())
        )
    )
    return F.explode(detected).alias("problem")


def payload_consistency_check(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List synced documents whose payload is unparseable, has mismatched identifiers or is internally inconsistent."""
    synced = (
        Store(spark, data_dir, store_dir)
        .read("unit_documents")
        .filter(F.col("status") == SYNCED)
    )
    problems = {
        "no_payload": F.col("content").isNull(),
        "unit_differs": F.col("content.identifier.unit_id") != F.col("unit_id"),
        "event_differs": F.col("content.event_id") != F.col("event_id"),
        "municipality_differs": F.col("content.property.parcel.municipality")
        != F.col("municipality"),
        "owner_flag_wrong": F.col("content.owner_missing")
        == (F.zeroifnull(F.array_size("content.owners")) > 0),
    }
    return with_parsed_payload(synced, _IDENTITY_SCHEMA).select(
        "unit_id", _explode_problems(problems)
    )


def fetch_log_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Reconcile logged fetch attempts with landed payloads, returning one row per event and problem.

    Enrichment relies on both tables. A missing payload fails its document even though the fetch succeeded, and a
    payload without a logged success is never applied. The other problems indicate a faulty fetcher.
    """
    store = Store(spark, data_dir, store_dir)
    success_id = F.when(F.col("http_status") == HTTP_OK, F.col("attempt_id"))
    events = (
        store.read("fetch_attempts")
        .unionByName(store.read("unit_payloads"), allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            (F.count(success_id) > 0).alias("succeeded"),
            (F.count("fetched_at") > 0).alias("landed"),
            (F.min(success_id) < F.max(success_id)).alias("fetched_again"),
            (F.min("unit_id") < F.max("unit_id")).alias("several_units"),
            F.max("attempt").alias("last_attempt"),
        )
    )
    problems = {
        "payload_lost": F.col("succeeded") & ~F.col("landed"),
        "success_not_logged": F.col("landed") & ~F.col("succeeded"),
        "fetched_again": F.col("fetched_again"),
        "several_units": F.col("several_units"),
        "too_many_attempts": F.col("last_attempt") > MAX_ATTEMPTS,
    }
    return events.select("event_id", _explode_problems(problems))


def ownership_share_check(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check that ownership shares sum to 1 for each active unit and ownership level.

    The verdict is "incomplete" if any share is missing or invalid, because the sum is then inconclusive.
    """
    entries = explode_entries(
        filter_active_documents(
            Store(spark, data_dir, store_dir).read("unit_documents")
        ),
        _SHARE_SCHEMA,
    )
    numerator = F.col("share.numerator")
    denominator = F.col("share.denominator")
    shares = entries.select("unit_id", "entry.ownership.*").select(
        "unit_id",
        level_code(F.col("level")).alias("level_code"),
        F.when((numerator >= 0) & (denominator >= 1), numerator / denominator).alias(
            "fraction"
        ),
    )
    verdict = (
        F.when(F.col("n_unusable") > 0, "incomplete")
        .when(F.col("share_sum") < SHARE_SUM_BOUNDS[0], "under")
        .when(F.col("share_sum") > SHARE_SUM_BOUNDS[1], "over")
        .otherwise("whole")
    )
    return (
        shares.filter("level_code IS NOT NULL")
        .groupBy("unit_id", "level_code")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(F.col("fraction").isNull()).alias("n_unusable"),
            F.zeroifnull(F.sum("fraction")).alias("share_sum"),
        )
        .withColumn("verdict", verdict)
    )
