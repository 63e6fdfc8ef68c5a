"""Queries that compute, store, report on and validate daily statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.jobs import daily_run, daily_table
from cellmeter.operators import daily, daily_health, reports, windows
from cellmeter.operators.literals import create_literal_df
from cellmeter.plans.folders import OutputFolder, read, table
from cellmeter.schemas import ALL_REGIONS, DAILY_STAT
from cellmeter.sources.layouts import DAILY_STATS, EVENTS, METRICS


def daily_region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per event type and region from the minute metrics."""
    return daily.compute_regional_stats(read(spark, data_dir, METRICS))


def daily_overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per event type across all regions from the minute metrics."""
    return daily.compute_overall_stats(read(spark, data_dir, METRICS))


def most_active_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's most active (event type, region) pair, including the type that the daily table omits."""
    return daily.find_most_active_pairs(read(spark, data_dir, METRICS))


def daily_stats_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the regional, overall and most-active rows of a backfill without writing them."""
    return daily.daily_stats(read(spark, data_dir, METRICS))


def daily_stats_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics from the event store, for use when days are missing from the minute metrics."""
    return daily.daily_stats(windows.tumbling_totals(read(spark, data_dir, EVENTS)))


def daily_stats_job(
    spark: SparkSession,
    data_dir: str,
    *,
    date: clock.DateLike = "2025-03-29",
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild one day in a copy of the daily table and return its stored rows (empty if it has no metrics)."""
    day = clock.as_day(date)
    stats_table = OutputFolder(spark, out_dir, "daily-stats").copy_of(
        data_dir, DAILY_STATS
    )
    written = daily_table.rebuild_daily_stats(
        table(spark, data_dir, METRICS), stats_table, [day]
    )
    return stats_table.read([day] if written else []).select(*DAILY_STAT.names)


def daily_run_checked(
    spark: SparkSession,
    data_dir: str,
    *,
    dates: Sequence[clock.DateLike] = ("2025-03-12", "2025-03-28", "2025-03-29"),
    retry_pause_seconds: float = 5,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the scheduled job for each date on a copy of the daily table, and return a report per date."""
    stats_table = OutputFolder(spark, out_dir, "daily-stats").copy_of(
        data_dir, DAILY_STATS
    )
    retry_policy = daily_run.RetryPolicy(pause_seconds=retry_pause_seconds)
    return create_literal_df(
        spark,
        daily_run.run_days(
            table(spark, data_dir, METRICS), stats_table, dates, retry_policy
        ),
        "date date, status string, metric_rows long, total_records long, event_types long, regions long",
    )


def daily_stats_backfill(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild every day that has metrics in a copy of the daily table, and return the whole table."""
    stats_table = OutputFolder(spark, out_dir, "daily-stats").copy_of(
        data_dir, DAILY_STATS
    )
    daily_table.rebuild_daily_stats(table(spark, data_dir, METRICS), stats_table)
    return stats_table.read().select(*DAILY_STAT.names)


def daily_stats_catch_up(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backfill missing and stale days in a copy of the daily table, and return each day's action and counts."""
    stats_table = OutputFolder(spark, out_dir, "daily-stats").copy_of(
        data_dir, DAILY_STATS
    )
    actions = daily_table.backfill_daily_stats(
        table(spark, data_dir, METRICS), stats_table
    )
    overall_events = F.sum(
        F.when(F.col("region") == ALL_REGIONS, F.col("total_events"))
    )
    stored_counts = (
        stats_table.read()
        .groupBy("date")
        .agg(F.count("*").alias("stored_rows"), overall_events.alias("total_events"))
    )
    return create_literal_df(spark, actions.items(), "date date, action string").join(
        stored_counts, "date"
    )


def daily_report(
    spark: SparkSession, data_dir: str, *, date: clock.DateLike = "2025-03-29"
) -> DataFrame:
    """Report one day's stored statistics by event type and region, most active first."""
    return reports.build_day_report(
        table(spark, data_dir, DAILY_STATS).read([clock.as_day(date)]), date
    )


def daily_report_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all stored days by event type and region, excluding rows that would double-count events."""
    return reports.build_regional_report(read(spark, data_dir, DAILY_STATS))


def daily_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics by event type and region, with subtotals for each and a grand total."""
    return daily.compute_rollup_stats(read(spark, data_dir, METRICS))


def most_active_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's most active region across all event types."""
    return daily.find_most_active_region(read(spark, data_dir, METRICS))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly totals per event type and region, with a week-over-week comparison."""
    return daily.compute_weekly_trend(read(spark, data_dir, METRICS))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows, event types and regions per day of the daily table, flagging empty days."""
    return daily_health.build_validation_summary(read(spark, data_dir, DAILY_STATS))


def daily_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the daily table that would be duplicated by appending recomputed statistics."""
    recomputed_stats = daily.daily_stats(read(spark, data_dir, METRICS))
    return daily_health.find_key_conflicts(
        read(spark, data_dir, DAILY_STATS), recomputed_stats
    )


def daily_stats_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored day's overall and most-active rows are consistent with its regional rows."""
    return daily_health.check_consistency(read(spark, data_dir, DAILY_STATS))


def daily_stats_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored daily totals that no longer match the minute metrics."""
    return daily_health.compute_drift(
        read(spark, data_dir, DAILY_STATS), read(spark, data_dir, METRICS)
    )
