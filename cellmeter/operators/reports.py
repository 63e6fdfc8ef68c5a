"""Standard reports on the minute and daily tables. Only aggregated rows are ranked."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.measures import to_terabytes
from cellmeter.operators.daily import DAILY_KEY, total_events_desc, is_regional_row
from cellmeter.schemas import ALL_REGIONS

TERABYTE_DECIMALS = 4
MONEY_DECIMALS = 2
RECENT_WINDOW = dt.timedelta(hours=1)


def compute_recent_type_totals(
    metrics: DataFrame, as_of: clock.TimestampLike | None = None
) -> DataFrame:
    """Count minute rows and events per type since an hour before ``as_of`` (default: the latest window)."""
    if as_of is None:
        since = metrics.agg(
            clock.add_seconds(F.max("window_start"), -RECENT_WINDOW.total_seconds())
        ).scalar()
    else:
        since = clock.as_instant(as_of) - RECENT_WINDOW
    return (
        metrics.where(F.col("window_start") >= since)
        .groupBy("event_type")
        .agg(F.count("*").alias("windows"), F.sum("event_count").alias("total_events"))
        .withColumn(
            "rank",
            F.row_number().over(Window.orderBy(*total_events_desc("event_type"))),
        )
    )


def get_top_regions_by_traffic(
    metrics: DataFrame, day: clock.DateLike | None = None, k: int = 5
) -> DataFrame:
    """Return the top ``k`` regions by data volume in terabytes on ``day`` (default: the latest window's date)."""
    if day is None:
        day_start = metrics.agg(
            clock.floor_time(F.max("window_start"), clock.DAY)
        ).scalar()
        date_filter = F.col("window_start") >= day_start
    else:
        day = clock.as_day(day)
        date_filter = clock.in_range("window_start", day, day + dt.timedelta(days=1))
    order_cols = [F.desc_nulls_last("data_tb"), F.asc_nulls_last("region")]
    return (
        metrics.where(date_filter)
        .groupBy("region")
        .agg(
            F.round(to_terabytes(F.sum("total_data_mb")), TERABYTE_DECIMALS).alias(
                "data_tb"
            )
        )
        .orderBy(*order_cols)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)))
    )


def build_day_report(stats: DataFrame, day: clock.DateLike) -> DataFrame:
    """Rank the region-specific rows for ``day`` by total events, including the most-active row."""
    return _format_ranked_report(
        stats.where(
            (F.col("date") == clock.as_day(day)) & (F.col("region") != ALL_REGIONS)
        )
    )


def build_regional_report(stats: DataFrame) -> DataFrame:
    """Rank each date's regional rows by total events, excluding summary rows to avoid double counting."""
    return _format_ranked_report(stats.where(is_regional_row()))


def _format_ranked_report(stats: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("date").orderBy(
        *total_events_desc("region", "event_type", "id")
    )
    return stats.select(
        *DAILY_KEY,
        "total_events",
        F.round("total_data_tb", TERABYTE_DECIMALS).alias("data_tb"),
        F.round("total_amount", MONEY_DECIMALS).alias("amount"),
        F.row_number().over(rank_window).alias("rank"),
    )
