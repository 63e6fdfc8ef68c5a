"""Hourly load forecasting and load anomaly detection per region.

The forecast is a region's mean hourly load multiplied by seasonal factors for the local hour of day and day
of week. The factors are pooled across regions, which keeps them stable for low-volume regions.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.measures import SQRT_COUNT_VARIANCE
from cellmeter.workspace import materialize

HISTORY = dt.timedelta(days=49)
HORIZON = dt.timedelta(days=7)

# An hour is anomalous if its absolute residual is at least this multiple of the region's historical RMSE.
ANOMALY_THRESHOLD = 4.0


def hourly_forecast(
    events: DataFrame, regions: DataFrame, cutoff: clock.TimestampLike
) -> DataFrame:
    """Return ``forecast`` and ``actual`` event counts per known region and hour for the week from ``cutoff``."""
    cutoff = clock.as_instant(cutoff)
    return _fit_forecast(events, regions, cutoff).where(F.col("hour_start") >= cutoff)


def detect_load_anomalies(
    events: DataFrame,
    regions: DataFrame,
    cutoff: clock.TimestampLike,
    threshold: float = ANOMALY_THRESHOLD,
    as_of: clock.TimestampLike | None = None,
) -> DataFrame:
    """Return forecast hours with a load surge (positive ``score``) or a drop such as an outage (negative).

    The score is the residual divided by the region's RMSE before the cutoff. Both use a square-root transform
    to stabilize variance across busy and quiet hours. Only hours complete at ``as_of`` are evaluated. It
    defaults to the latest event time, with each event capped at its ingestion time to handle clock skew.
    """
    cutoff = clock.as_instant(cutoff)
    if as_of is None:
        as_of = (
            events.where(F.col("timestamp") >= cutoff)
            .agg(F.max(F.least("timestamp", "created_at")))
            .scalar()
        )
    else:
        as_of = clock.as_instant(as_of)
    residual = F.sqrt("actual") - F.sqrt("forecast")
    is_history = F.col("hour_start") < cutoff
    variance = F.avg(F.when(is_history, residual**2)).over(Window.partitionBy("region"))
    return (
        _fit_forecast(events, regions, cutoff)
        .withColumn(
            "score", residual / F.sqrt(F.greatest(variance, F.lit(SQRT_COUNT_VARIANCE)))
        )
        .where(
            ~is_history
            & (clock.add_seconds("hour_start", clock.HOUR) <= as_of)
            & (F.abs("score") >= threshold)
        )
    )


def _fit_forecast(
    events: DataFrame, regions: DataFrame, cutoff: dt.datetime
) -> DataFrame:
    """Return the actual and forecast load for every hour of the history and the forecast horizon."""
    if cutoff.timestamp() % clock.HOUR:
        raise ValueError("the cutoff must be a full hour")
    hourly_load = materialize(
        _aggregate_hourly_load(events, regions, cutoff - HISTORY, cutoff + HORIZON),
        "hourly-load",
    )
    past_load = F.when(F.col("hour_start") < cutoff, F.col("actual"))
    global_mean = hourly_load.agg(F.avg(past_load)).scalar()

    def seasonal_factor(season: Column) -> Column:
        return F.coalesce(
            F.try_divide(
                F.avg(past_load).over(Window.partitionBy(season)), global_mean
            ),
            F.lit(1.0),
        )

    region_mean = F.zeroifnull(F.avg(past_load).over(Window.partitionBy("region")))
    seasonality = seasonal_factor(clock.local_hour("hour_start")) * seasonal_factor(
        F.weekday(clock.local_date("hour_start"))
    )
    return hourly_load.withColumn("forecast", region_mean * seasonality)


def _aggregate_hourly_load(
    events: DataFrame, regions: DataFrame, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Count events as ``actual`` per known region and hour in ``[start, end)``, filling missing hours with 0."""
    counts = (
        events.where(clock.in_range("timestamp", start, end))
        .groupBy(
            "region", clock.floor_time("timestamp", clock.HOUR).alias("hour_start")
        )
        .agg(F.count("*").alias("actual"))
    )
    epoch_seconds = F.sequence(
        F.lit(int(start.timestamp())),
        F.lit(int(end.timestamp()) - 1),
        F.lit(clock.HOUR),
    )
    hour_spine = regions.select(
        "region",
        F.explode(F.transform(epoch_seconds, F.timestamp_seconds)).alias("hour_start"),
    )
    return hour_spine.join(counts, ["region", "hour_start"], "left").fillna(0, "actual")
