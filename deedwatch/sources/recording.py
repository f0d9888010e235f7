"""Replay responses logged by another deployment to backfill a replica without calling the source again."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import HTTP_OK, MAX_ATTEMPTS, PAGE_ROUTE, PAYLOAD_ROUTE
from deedwatch.operators.enrichment import get_fetch_outcomes
from deedwatch.operators.joins import lookup_join, skewed_lookup_join
from deedwatch.sources.remote import CALL_SCHEMA, FeedExtent
from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise


@dataclass(frozen=True)
class Recording:
    """Drop-in `Client` that joins against the pages, attempts and payloads recorded in the given directories."""

    data_dir: str
    store_dir: str | None = None

    def extent(self, spark: SparkSession, cursor: int, day: date) -> FeedExtent:
        """Return an empty extent. A recording has no day offsets and needs no end offset to be read in parallel."""
        return FeedExtent(None, cursor, spark.createDataFrame([], CALL_SCHEMA).limit(0))

    def pages(self, ranges_df: DataFrame) -> DataFrame:
        """Return the recorded pages, starting with the page that contains the start of the first range."""
        pages_df = self._read(ranges_df, "feed_pages")
        min_seq = ranges_df.agg(F.min("from_seq")).first()[0]
        start_seq = (
            pages_df.filter(F.col("from_seq") <= min_seq)
            .agg(F.coalesce(F.max("from_seq"), F.lit(min_seq)))
            .first()[0]
        )
        responses_df = pages_df.filter(F.col("from_seq") >= start_seq).withColumns(
            {
                "started_at": F.col("received_at"),
                "gave_up": F.lit(False),
                "message": F.lit(None).cast("string"),
            }
        )
        return _to_call_records(responses_df, PAGE_ROUTE, "from", "from_seq")

    def payloads(self, events_df: DataFrame) -> DataFrame:
        """Return the recorded attempts for each event, up to the last one allowed by the retry policy."""
        log_df = (
            self._read(events_df, "fetch_attempts")
            .filter(F.col("attempt") <= MAX_ATTEMPTS)
            .drop("unit_id")
            .distinct()
        )
        attempts_df = materialise(
            skewed_lookup_join(log_df, events_df, ["event_id"], "inner", stage=True)
        )
        outcomes_df = get_fetch_outcomes(attempts_df).selectExpr(
            "event_id", "attempt_id AS last_id"
        )
        replayed_df = skewed_lookup_join(attempts_df, outcomes_df, ["event_id"]).filter(
            "last_id IS NULL OR attempt_id <= last_id"
        )
        succeeded = F.col("http_status").eqNullSafe(HTTP_OK)
        payloads_df = self._read(events_df, "unit_payloads").selectExpr(
            "event_id", "payload AS body"
        )
        responses_df = replayed_df.filter(~succeeded).unionByName(
            lookup_join(
                replayed_df.filter(succeeded).drop("body"), payloads_df, ["event_id"]
            )
        )
        return _to_call_records(responses_df, PAYLOAD_ROUTE, "event_id", "event_id")

    def _read(self, requests_df: DataFrame, table: str) -> DataFrame:
        return Store(requests_df.sparkSession, self.data_dir, self.store_dir).read(
            table
        )


def _to_call_records(
    responses_df: DataFrame, route: str, param_name: str, value_col: str
) -> DataFrame:
    parameters = F.create_map(F.lit(param_name), F.col(value_col).cast("string"))
    null_duration = F.lit(None).cast("double")
    return responses_df.withColumns(
        {"route": F.lit(route), "parameters": parameters, "duration_ms": null_duration}
    )
