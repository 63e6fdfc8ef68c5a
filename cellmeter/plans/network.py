"""Network load queries."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.functions import clock
from cellmeter.operators import alerts, baselines, capacity, zones
from cellmeter.operators.alerts import SpikeRule
from cellmeter.plans.folders import read
from cellmeter.sources.layouts import EVENTS, METRICS


def busy_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    offset_hours: float = clock.LOCAL_OFFSET_HOURS,
) -> DataFrame:
    """Find the busiest 60-minute window for each local day and region."""
    return capacity.find_busy_hours(read(spark, data_dir, METRICS), offset_hours)


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent calls and data sessions per day and region."""
    return capacity.compute_peak_concurrency(read(spark, data_dir, EVENTS))


def hourly_traffic_prorated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data traffic per hour and region, prorating each session across the hours it spans."""
    return capacity.prorate_hourly_traffic(read(spark, data_dir, EVENTS))


def top_towers_by_region(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` cell towers by load in each region."""
    return capacity.get_top_towers(read(spark, data_dir, EVENTS), k)


def tower_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cell tower to a zone: a group of towers connected by subscriber movement."""
    return zones.assign_tower_zones(read(spark, data_dir, EVENTS))


def traffic_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_hours: int = SpikeRule.baseline_hours,
    min_hours: int = SpikeRule.min_hours,
    deviations: float = SpikeRule.deviations,
) -> DataFrame:
    """Detect hours in which a region's data traffic was far above its trailing baseline."""
    hourly_df = alerts.aggregate_hourly_traffic(
        read(spark, data_dir, METRICS), "window_start", "total_data_mb"
    )
    return alerts.detect_spikes(
        hourly_df, SpikeRule(baseline_hours, min_hours, deviations)
    )


def robust_traffic_baseline(
    spark: SparkSession, data_dir: str, *, deviations: float = 3.0
) -> DataFrame:
    """Compute an events-per-minute baseline for each type and region that is robust to spikes."""
    return baselines.compute_clipped_baselines(
        read(spark, data_dir, METRICS), deviations
    )
