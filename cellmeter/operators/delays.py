"""Write and load latency: exact daily percentiles and counts of rows that arrived too late for the daily job."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null

# The daily job runs at this UTC hour of the following day.
DAILY_RUN_HOUR = 2

# Maps each output column to the delay percentile it reports.
PERCENTILES = {"median_seconds": 50, "p95_seconds": 95, "max_seconds": 100}


def compute_write_delays(
    metrics: DataFrame, run_hour: int = DAILY_RUN_HOUR
) -> DataFrame:
    """Summarize the delay from window end to write time for each date in the minute table."""
    delays = _compute_delays(
        metrics, "window_start", "window_end", "processed_at", run_hour
    )
    return _summarize_delays(delays).withColumnRenamed("of_day", "metric_rows")


def compute_load_delays(events: DataFrame, run_hour: int = DAILY_RUN_HOUR) -> DataFrame:
    """Summarize the delay from event time to load time per date, skipping events missing either timestamp."""
    delays = _compute_delays(
        events.where(all_not_null("timestamp", "created_at")),
        "timestamp",
        "timestamp",
        "created_at",
        run_hour,
    )
    return _summarize_delays(delays).withColumnRenamed("of_day", "events")


def _compute_delays(
    df: DataFrame,
    event_time_col: str,
    ready_at_col: str,
    written_at_col: str,
    run_hour: int,
) -> DataFrame:
    date = clock.utc_date(event_time_col)
    delay = clock.micros_between(ready_at_col, written_at_col)
    daily_run_at = clock.add_seconds(
        clock.day_start(date), clock.DAY + run_hour * clock.HOUR
    )
    return df.select(
        date.alias("date"),
        delay.alias("delay"),
        F.floor(delay / clock.MICROS_PER_SECOND).alias("second"),
        (F.col(written_at_col) >= daily_run_at).alias("missed"),
    )


def _summarize_delays(delays: DataFrame) -> DataFrame:
    """Compute exact daily percentiles, sorting only the buckets that contain one so no task holds a whole day."""
    bucket_window = Window.partitionBy("date", "second").orderBy("delay")
    percentiles = [
        (
            F.min(F.when(_reaches_percentile("up_to_delay", percent), F.col("delay")))
            / clock.MICROS_PER_SECOND
        ).alias(name)
        for name, percent in PERCENTILES.items()
    ]
    percentile_buckets = _find_percentile_buckets(delays)
    return (
        delays.join(F.broadcast(percentile_buckets), ["date", "second"])
        .groupBy(*percentile_buckets.columns, "delay")
        .count()
        .withColumn(
            "up_to_delay", F.col("before_second") + F.sum("count").over(bucket_window)
        )
        .groupBy("date", "of_day", "missed_daily_run")
        .agg(*percentiles)
        .select("date", "of_day", *PERCENTILES, "missed_daily_run")
    )


def _find_percentile_buckets(delays: DataFrame) -> DataFrame:
    """Return the one-second histogram buckets that contain the percentiles, at most three per date."""
    date_window = Window.partitionBy("date")
    cumulative_count = F.sum("rows").over(date_window.orderBy("second"))
    percentile_conditions = [
        _reaches_percentile("up_to_second", percent)
        & ~_reaches_percentile("before_second", percent)
        for percent in PERCENTILES.values()
    ]
    return (
        delays.groupBy("date", "second")
        .agg(F.count("*").alias("rows"), F.count_if("missed").alias("missed"))
        .select(
            "date",
            "second",
            cumulative_count.alias("up_to_second"),
            (cumulative_count - F.col("rows")).alias("before_second"),
            F.sum("rows").over(date_window).alias("of_day"),
            F.sum("missed").over(date_window).alias("missed_daily_run"),
        )
        .where(F.greatest(*percentile_conditions))
    )


def _reaches_percentile(cumulative_count_col: str, percent: int) -> Column:
    return F.col(cumulative_count_col) * 100 >= F.col("of_day") * percent
