"""Model that predicts which failed fetches are likely to succeed on retry."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import DEFAULT_NOW, HTTP_OK
from deedwatch.functions.times import timestamp_ntz_literal
from deedwatch.operators.enrichment import with_error_code
from deedwatch.operators.running import last_before, with_running_aggregates
from deedwatch.plans.models.classifier import train_and_score
from deedwatch.sources.store import Store


def retry_success_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    held_out_days: int = 4,
) -> DataFrame:
    """Score each failed attempt with the probability that the next attempt for its event succeeds.

    Features are the status, error code and attempt number. Attempts from today and the previous
    `held_out_days` days form the holdout set, whose metrics are written to `retry_success_quality`.
    """
    store = Store(spark, data_dir, store_dir)
    holdout_start = datetime.combine(
        now.date() - timedelta(days=held_out_days), time.min
    )
    status = F.coalesce(F.col("http_status").cast("string"), F.lit("no answer"))
    features = {
        "status": status,
        "status_and_code": F.concat_ws(" ", status, "error_code"),
        "status_and_attempt": F.concat_ws(" ", status, "attempt"),
        "attempt": F.col("attempt").cast("string"),
    }
    attempts = with_error_code(store.read("fetch_attempts")).select(
        "attempt_id",
        "event_id",
        F.col("http_status").eqNullSafe(HTTP_OK).alias("succeeded"),
        (F.col("started_at") >= timestamp_ntz_literal(holdout_start)).alias("held_out"),
        *(feature.alias(name) for name, feature in features.items()),
    )
    labelled = with_running_aggregates(
        attempts.distinct(),
        group_by=["event_id"],
        order_by=[F.desc("attempt_id")],
        label=last_before(F.col("succeeded")),
    )
    failures = labelled.filter("NOT succeeded").drop("event_id", "succeeded")
    scores = train_and_score(store, "retry_success", failures, list(features))
    return scores.selectExpr(
        "attempt_id", "held_out", "label AS next_succeeded", "chance AS success_chance"
    )
