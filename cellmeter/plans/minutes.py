"""Queries that compute, repair, report on and validate minute metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.jobs import minute_table
from cellmeter.operators import delays, metric_health, reports, windows
from cellmeter.plans.folders import OutputFolder, read, table, topic_messages
from cellmeter.schemas import WINDOW_TOTALS
from cellmeter.sources.layouts import COMPACTED_METRICS, EVENTS, METRICS, REGIONS


def minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, duration, data volume and amount of all stored events by minute, type and region."""
    return windows.tumbling_totals(read(spark, data_dir, EVENTS))


def sliding_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    length_seconds: int = 5 * clock.MINUTE,
    step_seconds: int = clock.MINUTE
) -> DataFrame:
    """Compute the same totals as ``minute_metrics`` over longer, sliding windows."""
    return windows.compute_sliding_totals(
        read(spark, data_dir, EVENTS), length_seconds, step_seconds
    )


def metrics_for_day(
    spark: SparkSession, data_dir: str, *, date: clock.DateLike = "2025-03-29"
) -> DataFrame:
    """Read the stored minute metrics for one UTC day, which are the input to the daily job."""
    return table(spark, data_dir, METRICS).read([clock.as_day(date)])


def minute_metrics_upsert(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Repair a copy of the minute table from the topic and return it; ``kept_id`` is set for untouched rows."""
    metrics_table = OutputFolder(spark, out_dir, "repaired-metrics").copy_of(
        data_dir, METRICS
    )
    repaired_at = minute_table.recompute_windows(
        topic_messages(spark, data_dir), metrics_table
    )
    kept_id = F.when(F.col("processed_at") != repaired_at, F.col("id")).alias("kept_id")
    return metrics_table.read().select(*WINDOW_TOTALS.names, kept_id)


def metrics_compaction(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write and return a compacted copy of the minute table without the duplicates from replayed batches."""
    compacted_table = OutputFolder(spark, out_dir, "compacted-metrics").table(
        COMPACTED_METRICS
    )
    minute_table.compact(read(spark, data_dir, METRICS), compacted_table)
    return compacted_table.read()


def recent_type_totals(
    spark: SparkSession, data_dir: str, *, as_of: clock.TimestampLike | None = None
) -> DataFrame:
    """Compute event totals by type for the last hour."""
    metrics_table = table(spark, data_dir, METRICS)
    if as_of is None:
        return reports.compute_recent_type_totals(metrics_table.read_latest(days=2))
    return reports.compute_recent_type_totals(
        metrics_table.read_span(since=clock.as_instant(as_of) - reports.RECENT_WINDOW),
        as_of,
    )


def top_regions_by_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    date: clock.DateLike | None = None,
    k: int = 5
) -> DataFrame:
    """Return the top ``k`` regions by data traffic on ``date``, which defaults to the latest day."""
    metrics_table = table(spark, data_dir, METRICS)
    metrics_df = (
        metrics_table.read_latest(days=1)
        if date is None
        else metrics_table.read([clock.as_day(date)])
    )
    return reports.get_top_regions_by_traffic(metrics_df, date, k)


def data_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the minute table has data for each calendar day and how many minutes it covers."""
    return metric_health.compute_availability(read(spark, data_dir, METRICS))


def metric_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    min_minutes: int = metric_health.MIN_OUTAGE_MINUTES
) -> DataFrame:
    """Find outages during which a known region has no minute metrics."""
    return metric_health.find_outages(
        read(spark, data_dir, METRICS), read(spark, data_dir, REGIONS), min_minutes
    )


def metric_write_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report window write latency per day and the number of windows written too late for the daily job."""
    return delays.compute_write_delays(read(spark, data_dir, METRICS))
