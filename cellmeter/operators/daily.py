"""Minute metrics rolled up to UTC days and weeks, for any number of days at once.

As in the daily table, ``avg_duration_seconds`` and ``avg_data_per_user_mb`` are averages over minute rows,
not over events or users. See ``operators.usage`` for the true averages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import surrogate_key
from cellmeter.functions.measures import to_terabytes
from cellmeter.schemas import ALL_REGIONS, DAILY_STAT, MOST_ACTIVE

DAILY_KEY = ("date", "event_type", "region")

# Maps each rollup level to its grouping columns, in addition to the date.
ROLLUP_LEVELS = {
    "type_region": ["event_type", "region"],
    "type": ["event_type"],
    "region": ["region"],
    "day": [],
}


def metric_date() -> Column:
    """Return the UTC date of a minute metric row."""
    return clock.utc_date("window_start").alias("date")


def is_most_active_row() -> Column:
    """Check whether a daily row is the ``most_active`` copy of the day's busiest row."""
    return F.col("event_type").eqNullSafe(MOST_ACTIVE)


def is_overall_row() -> Column:
    """Check whether a daily row is an event type's total across all regions."""
    return F.col("region").eqNullSafe(ALL_REGIONS) & ~is_most_active_row()


def is_regional_row() -> Column:
    """Check whether a daily row covers a single type and region; these rows count each event once."""
    return ~F.col("region").eqNullSafe(ALL_REGIONS) & ~is_most_active_row()


def total_events_desc(*tiebreakers: str) -> list[Column]:
    """Return sort expressions for ``total_events`` descending, then ``tiebreakers`` ascending with nulls last."""
    return [F.desc("total_events"), *map(F.asc_nulls_last, tiebreakers)]


def compute_regional_stats(metrics: DataFrame) -> DataFrame:
    """Compute daily statistics per event type and region."""
    return _aggregate_regional_sums(metrics).select(*DAILY_KEY, *_stat_columns())


def compute_overall_stats(metrics: DataFrame) -> DataFrame:
    """Compute daily statistics per event type, with the region set to ``ALL``."""
    return compute_regional_stats(metrics.withColumn("region", F.lit(ALL_REGIONS)))


def find_most_active_pairs(metrics: DataFrame) -> DataFrame:
    """Return statistics for each day's busiest event type and region pair, without relabelling either."""
    rank = F.row_number().over(
        Window.partitionBy("date").orderBy(*total_events_desc("region", "event_type"))
    )
    return (
        compute_regional_stats(metrics)
        .withColumn("rank", rank)
        .where(F.col("rank") == 1)
        .drop("rank")
    )


def daily_stats(metrics: DataFrame) -> DataFrame:
    """Compute the daily table rows for every day in a single pass over the metrics.

    Each day has a row per event type and region, a row per event type with the region ``ALL``, and a copy of
    the regional row with the most events under the event type ``most_active``. All steps after the first
    aggregation work on one row per day, type and region, and share one shuffle by date.
    """
    sums = _aggregate_regional_sums(metrics)
    is_overall = F.col("overall")
    is_copy = F.col("copy")
    combined_stats = (
        sums.repartition("date")
        .withColumn("overall", F.explode(F.lit([False, True])))
        .withColumn(
            "region", F.when(is_overall, ALL_REGIONS).otherwise(F.col("region"))
        )
        .groupBy(*DAILY_KEY, "overall")
        .agg(*_sum_exprs(sums))
        .select(*DAILY_KEY, "overall", *_stat_columns())
    )
    rank_window = Window.partitionBy("date").orderBy(
        "overall", *total_events_desc("region", "event_type")
    )
    return (
        combined_stats.withColumn("leads", F.row_number().over(rank_window) == 1)
        .withColumn(
            "copy",
            F.explode(
                F.when(F.col("leads"), F.lit([False, True])).otherwise(F.lit([False]))
            ),
        )
        .withColumn(
            "event_type", F.when(is_copy, MOST_ACTIVE).otherwise(F.col("event_type"))
        )
        .select(*DAILY_STAT.names)
    )


def stamped(stats: DataFrame, created_at: Column) -> DataFrame:
    """Add the daily table's ``created_at`` write timestamp and surrogate key ``id`` to the statistics."""
    return stats.withColumn("created_at", created_at).withColumn(
        "id", surrogate_key(*DAILY_STAT.names, "created_at")
    )


def compute_rollup_stats(metrics: DataFrame) -> DataFrame:
    """Compute daily statistics at every rollup level; ``level`` distinguishes subtotals from null keys."""
    grouping_sets = [["date", *columns] for columns in ROLLUP_LEVELS.values()]
    level = F.lit(list(ROLLUP_LEVELS))[
        2 * F.grouping("event_type") + F.grouping("region")
    ]
    sums = _aggregate_regional_sums(metrics)
    return (
        sums.groupingSets(grouping_sets, *DAILY_KEY)
        .agg(level.alias("level"), *_sum_exprs(sums))
        .select("date", "level", "event_type", "region", *_stat_columns())
    )


def find_most_active_region(metrics: DataFrame) -> DataFrame:
    """Return each day's region with the most events across all types, and its share of the daily total."""
    date_window = Window.partitionBy("date")
    return (
        metrics.groupBy(metric_date(), "region")
        .agg(F.sum("event_count").alias("total_events"))
        .withColumn(
            "share",
            F.try_divide("total_events", F.sum("total_events").over(date_window)),
        )
        .withColumn(
            "rank",
            F.row_number().over(date_window.orderBy(*total_events_desc("region"))),
        )
        .where(F.col("rank") == 1)
        .drop("rank")
    )


def compute_weekly_trend(metrics: DataFrame) -> DataFrame:
    """Compute totals per week, event type and region, with the week-over-week event ratio."""
    previous_week_window = (
        Window.partitionBy("event_type", "region")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekday_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1), F.weekday("date"))
    )
    return (
        metrics.withColumn("date", metric_date())
        .groupBy(clock.week_start("date").alias("week_start"), "event_type", "region")
        .agg(
            F.bit_count(weekday_bitmask).cast("long").alias("days"),
            F.sum("event_count").alias("total_events"),
            to_terabytes(F.sum("total_data_mb")).alias("total_data_tb"),
            F.sum("total_amount").alias("total_amount"),
        )
        .withColumn(
            "events_ratio",
            F.try_divide(
                "total_events", F.sum("total_events").over(previous_week_window)
            ),
        )
    )


def _aggregate_regional_sums(metrics: DataFrame) -> DataFrame:
    """Aggregate sums and counts per day, type and region. Unlike averages, these are additive and can be rolled up."""
    return metrics.groupBy(metric_date(), "event_type", "region").agg(
        F.sum("event_count").alias("events"),
        F.sum("total_duration").alias("seconds"),
        F.count("total_duration").alias("rows_with_seconds"),
        F.sum("total_data_mb").alias("megabytes"),
        F.count("total_data_mb").alias("rows_with_megabytes"),
        F.sum("total_amount").alias("amount"),
    )


def _sum_exprs(sums: DataFrame) -> list[Column]:
    return [F.sum(name).alias(name) for name in sums.columns if name not in DAILY_KEY]


def _stat_columns() -> list[Column]:
    return [
        F.col("events").alias("total_events"),
        (F.col("seconds") / clock.HOUR).alias("total_duration_hours"),
        to_terabytes(F.col("megabytes")).alias("total_data_tb"),
        F.col("amount").alias("total_amount"),
        F.try_divide("seconds", "rows_with_seconds").alias("avg_duration_seconds"),
        F.try_divide("megabytes", "rows_with_megabytes").alias("avg_data_per_user_mb"),
    ]
