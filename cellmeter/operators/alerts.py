"""Alert detection for traffic spikes, event bursts and impossible travel between regions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null
from cellmeter.operators.slices import with_close_predecessor

REGION_HOP_SECONDS = 5 * clock.MINUTE


@dataclass(frozen=True)
class SpikeRule:
    """An hour is a spike if it is more than ``deviations`` standard deviations above the rolling mean of the
    preceding ``baseline_hours``. The baseline requires at least ``min_hours`` of data.
    """

    baseline_hours: int = 24
    min_hours: int = 6
    deviations: float = 3.0


@dataclass(frozen=True)
class BurstRule:
    """A burst is at least ``min_events`` of one type from one subscriber in a sliding window."""

    min_events: int = 5
    window_seconds: int = 10 * clock.MINUTE
    step_seconds: int = 5 * clock.MINUTE


def aggregate_hourly_traffic(
    df: DataFrame, time_col: str, data_mb_col: str
) -> DataFrame:
    """Aggregate events or minute metrics to ``data_mb`` per region and clock hour, omitting hours without data."""
    return (
        df.where(all_not_null(data_mb_col))
        .groupBy("region", F.window(time_col, clock.format_interval(clock.HOUR)))
        .agg(F.sum(data_mb_col).alias("data_mb"))
        .select("region", F.col("window.start").alias("hour_start"), "data_mb")
    )


def detect_spikes(traffic: DataFrame, rule: SpikeRule = SpikeRule()) -> DataFrame:
    """Return spikes in ``aggregate_hourly_traffic`` output with their baseline, which skips hours without data."""
    baseline_window = (
        Window.partitionBy("region")
        .orderBy("hour_start")
        .rowsBetween(-rule.baseline_hours, -1)
    )
    threshold = F.col("baseline_mean") + rule.deviations * F.col("baseline_stddev")
    return traffic.withColumns(
        {
            "baseline_hours": F.count("data_mb").over(baseline_window),
            "baseline_mean": F.avg("data_mb").over(baseline_window),
            "baseline_stddev": F.stddev_samp("data_mb").over(baseline_window),
        }
    ).where(
        (F.col("baseline_hours") >= rule.min_hours) & (F.col("data_mb") > threshold)
    )


def detect_bursts(events: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return each window in which a subscriber has a burst, with its event count and total amount."""
    window = F.window(
        "timestamp",
        clock.format_interval(rule.window_seconds),
        clock.format_interval(rule.step_seconds),
    )
    return (
        events.groupBy("msisdn", "event_type", window)
        .agg(F.count("*").alias("events"), F.sum("amount").alias("total_amount"))
        .where(F.col("events") >= rule.min_events)
        .select(
            "msisdn",
            "event_type",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "events",
            "total_amount",
        )
    )


def region_hops(
    sightings: DataFrame, within_seconds: int = REGION_HOP_SECONDS
) -> DataFrame:
    """Return events whose subscriber's previous event was in another region at most ``within_seconds`` earlier."""
    with_previous = with_close_predecessor(
        sightings, ["event_id", "region"], within_seconds
    )
    return with_previous.where(F.col("region") != F.col("previous_region"))
