"""Exact and approximate queries on subscriber usage."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.jobs import event_store
from cellmeter.operators import sketches, usage
from cellmeter.plans.folders import OutputFolder, read
from cellmeter.sources.layouts import AUDIENCE_SKETCHES, EVENTS


def per_event_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average duration, data volume and amount per event, by day, type and region."""
    return usage.compute_per_event_averages(read(spark, data_dir, EVENTS))


def per_subscriber_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active subscribers and the data usage and revenue per subscriber, by region and overall."""
    return usage.compute_per_subscriber_averages(read(spark, data_dir, EVENTS))


def subscriber_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, SMS, data usage and recharges by subscriber and day."""
    return usage.aggregate_daily_usage(read(spark, data_dir, EVENTS))


def subscriber_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each subscriber's full history in one row."""
    return usage.build_subscriber_profiles(read(spark, data_dir, EVENTS))


def subscriber_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each weekly cohort of new subscribers in every subsequent week."""
    return usage.compute_weekly_retention(read(spark, data_dir, EVENTS))


def recharge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recharge with the subscriber's usage until their next recharge."""
    return usage.recharge_cycles(read(spark, data_dir, EVENTS))


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct subscriber and tower counts per day, type and region."""
    return sketches.estimate_daily_audience(read(spark, data_dir, EVENTS))


def approx_rolling_subscribers(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write sketches per day and region and use them to estimate daily, weekly and monthly active subscribers."""
    sketch_table = OutputFolder(spark, out_dir, "audience").table(AUDIENCE_SKETCHES)
    event_store.write_audience_sketches(read(spark, data_dir, EVENTS), sketch_table)
    return sketches.estimate_rolling_audience(sketch_table.read())


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of duration, session volume and recharge amount per type and region."""
    return sketches.estimate_usage_quantiles(read(spark, data_dir, EVENTS))


def approx_heavy_subscribers(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = sketches.HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find heavy hitters: the MSISDNs that account for a disproportionate share of all events."""
    return sketches.find_heavy_subscribers(read(spark, data_dir, EVENTS), min_share)
