"""Completeness checks for the minute table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.operators.daily import metric_date
from cellmeter.operators.regions import filter_known_regions

MIN_OUTAGE_MINUTES = 15


def compute_availability(metrics: DataFrame) -> DataFrame:
    """Count rows and distinct minutes for every date in the table's range, including dates with no data."""
    daily_counts = metrics.groupBy(metric_date()).agg(
        F.count("*").alias("metric_rows"),
        F.count_distinct("window_start").alias("minutes"),
    )
    # Expand each date to cover the missing dates after it. The unpartitioned window sees only one row per date.
    span_end = F.coalesce(
        F.date_sub(F.lead("date").over(Window.orderBy("date")), 1), F.col("date")
    )
    spans = daily_counts.withColumn("days", F.sequence("date", span_end)).drop("date")
    all_dates = spans.select("*", F.posexplode("days").alias("later", "date"))
    is_available = F.col("later") == 0
    count_cols = (
        F.when(is_available, F.col(name)).otherwise(0).alias(name)
        for name in ("metric_rows", "minutes")
    )
    return all_dates.select("date", *count_cols, is_available.alias("available"))


def find_outages(
    metrics: DataFrame, regions: DataFrame, min_minutes: int = MIN_OUTAGE_MINUTES
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` between consecutive metric windows in each known region.

    The window function runs over one row per region and minute, regardless of the number of writers and types.
    """
    previous_start = F.lag("window_start").over(
        Window.partitionBy("region").orderBy("window_start")
    )
    gap_minutes = clock.micros_between("gap_start", "gap_end") / (
        clock.MINUTE * clock.MICROS_PER_SECOND
    )
    return (
        filter_known_regions(metrics, regions)
        .select("region", "window_start")
        .distinct()
        .select(
            "region",
            clock.add_seconds(previous_start, clock.MINUTE).alias("gap_start"),
            F.col("window_start").alias("gap_end"),
        )
        .withColumn("minutes", F.floor(gap_minutes))
        .where(F.col("minutes") >= min_minutes)
    )
