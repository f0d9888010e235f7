"""Daily event volume forecast."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedwatch.sources.store import Store
from deedwatch.sources.workspace import materialise

HORIZON_DAYS = 28
MIN_TRAINING_DAYS = 28


def feed_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    half_life_days: float = 91
) -> DataFrame:
    """Forecast the ledger's last four weeks from all earlier days and return forecast and actual event counts.

    The forecast is a linear trend multiplied by each weekday's mean volume. Training weights decay exponentially
    with a half-life of `half_life_days`. A large deviation from the forecast indicates a stalled feed or a volume
    spike. Returns no rows if there are fewer than eight weeks of data.
    """
    ledger = (
        Store(spark, data_dir, store_dir)
        .read("event_ledger")
        .filter("registered_at IS NOT NULL")
    )
    daily_counts = materialise(
        ledger.groupBy(
            F.unix_date(F.col("registered_at").cast("date")).alias("day")
        ).count()
    )
    first_day, last_day = daily_counts.agg(
        F.zeroifnull(F.min("day")), F.zeroifnull(F.max("day"))
    ).first()
    forecast_start = last_day + 1 - HORIZON_DAYS
    start_day = (
        first_day if forecast_start - first_day >= MIN_TRAINING_DAYS else last_day + 1
    )

    daily_series = (
        spark.range(start_day, last_day + 1)
        .toDF("day")
        .join(daily_counts, "day", "left")
        .fillna({"count": 0})
    )
    t = F.col("day") - forecast_start
    count = F.col("count")
    seasonal_series = daily_series.withColumn(
        "usual", F.avg(F.when(t < 0, count)).over(Window.partitionBy(F.pmod("day", 7)))
    )

    # Weighted least squares fit of count = usual * (intercept + slope * t), where `usual` is the weekday mean.
    weight = F.pow(2, t / half_life_days) * F.col("usual") ** 2
    ratio = F.try_divide(count, "usual")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    slope_expr = F.try_divide(
        weighted_mean(t * ratio) - weighted_mean(t) * weighted_mean(ratio),
        weighted_mean(t * t) - weighted_mean(t) ** 2,
    )
    intercept, slope = (
        seasonal_series.filter(t < 0)
        .agg(weighted_mean(ratio) - slope_expr * weighted_mean(t), slope_expr)
        .first()
    )
    return seasonal_series.filter(t >= 0).select(
        F.date_from_unix_date("day").alias("event_date"),
        count.alias("actual_events"),
        F.greatest(
            F.col("usual") * (F.lit(intercept) + F.lit(slope) * t), F.lit(0.0)
        ).alias("forecast_events"),
    )
