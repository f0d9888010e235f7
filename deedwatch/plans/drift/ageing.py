"""Track drift history and duration, since the drift table holds only the current state."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedwatch.domain import DEFAULT_NOW
from deedwatch.functions.times import timestamp_ntz_literal
from deedwatch.operators.drift import OWNERSHIP_KEY
from deedwatch.plans.drift.refresh import get_current_drift
from deedwatch.sources.store import Store

_DRIFT_KEY = [*OWNERSHIP_KEY, "diff_type"]
_LOG_SCHEMA = "unit_id bigint, nr string, level_code int, diff_type string, opened_at timestamp_ntz, closed_at timestamp_ntz"


def drift_ageing(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Record in `drift_log` when each ownership's drift was first detected and first seen resolved.

    Run after every refresh. Closed rows measure the master register's lag. Open rows expose drift that would
    otherwise stay within the grace period indefinitely because the unit changes frequently. Recurring drift
    opens a new row. Returns the log.
    """
    store = Store(spark, data_dir, store_dir)
    store.create_if_missing(drift_log=_LOG_SCHEMA)
    current_drift = get_current_drift(store).select(
        *_DRIFT_KEY, F.lit(True).alias("drifting")
    )
    transitions = (
        store.read("drift_log")
        .filter("closed_at IS NULL")
        .unionByName(current_drift, allowMissingColumns=True)
        .groupBy(_DRIFT_KEY)
        .agg(
            F.min("opened_at").alias("opened_at"),
            (F.count("drifting") > 0).alias("drifting"),
        )
        .filter(F.col("drifting") == F.col("opened_at").isNull())
        .select(
            *_DRIFT_KEY,
            F.coalesce("opened_at", timestamp_ntz_literal(now)).alias("opened_at"),
            F.when(~F.col("drifting"), timestamp_ntz_literal(now)).alias("closed_at"),
        )
    )
    with store.transaction() as transaction:
        transaction.merge("drift_log", transitions, [*_DRIFT_KEY, "opened_at"])
    return store.read("drift_log")
