"""Approximate aggregations using bounded-size sketches, which merge before the shuffle regardless of skew.

Distinct values are counted with theta sketches. A sketch keeps the smallest hashes of its set, so it is
exact for small sets, and its estimate is unaffected by duplicates or row order.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null

# A sketch keeps 2^12 hashes (32 kB) and has a standard error of 1.6% above that cardinality.
SKETCH_BITS = 12

ROLLING_DAYS = (1, 7, 30)

# The reported quantiles, each with a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
QUANTILE_ACCURACY = 1000
MEASURES = ("duration_seconds", "data_mb", "amount")

HEAVY_HITTER_MIN_SHARE = 0.002

# A frequent-items sketch of n items overcounts by at most 3.5 / n of all rows. Spark caps n at one million.
MIN_TRACKED_ITEMS = 10_000
MAX_TRACKED_ITEMS = 1_000_000

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def distinct_sketch_agg(column: str) -> Column:
    """Aggregate the distinct non-null values of ``column`` into a theta sketch."""
    # Hash the values first, because the sketch would otherwise skip empty strings.
    return F.theta_sketch_agg(
        F.when(all_not_null(column), F.xxhash64(column)), SKETCH_BITS
    )


def estimate_daily_audience(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct subscribers and towers per date, event type and region."""
    return (
        events.where(all_not_null("timestamp"))
        .groupBy(clock.utc_date("timestamp").alias("date"), "event_type", "region")
        .agg(
            F.count("*").alias("events"),
            F.theta_sketch_estimate(distinct_sketch_agg("msisdn")).alias("subscribers"),
            F.theta_sketch_estimate(distinct_sketch_agg("cell_tower_id")).alias(
                "towers"
            ),
        )
    )


def hourly_audience(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct subscribers per hourly window and region, in batch or streaming mode."""
    return (
        events.groupBy(
            F.window("timestamp", clock.format_interval(clock.HOUR)), "region"
        )
        .agg(
            F.count("*").alias("events"),
            F.theta_sketch_estimate(distinct_sketch_agg("msisdn")).alias("subscribers"),
        )
        .select(
            F.col("window.start").alias("hour_start"), "region", "events", "subscribers"
        )
    )


def build_audience_sketches(events: DataFrame) -> DataFrame:
    """Count events and build a ``sketch`` of distinct subscribers per date and region."""
    return (
        events.where(all_not_null("msisdn", "timestamp"))
        .groupBy(clock.utc_date("timestamp").alias("date"), "region")
        .agg(
            F.count("*").alias("events"), distinct_sketch_agg("msisdn").alias("sketch")
        )
    )


def estimate_rolling_audience(
    sketches: DataFrame, window_days: Sequence[int] = ROLLING_DAYS
) -> DataFrame:
    """Estimate distinct subscribers over trailing windows ending on each date, from ``build_audience_sketches``."""
    region_window = Window.partitionBy("region").orderBy(F.unix_date("date"))
    merged_sketch = F.theta_union_agg("sketch", SKETCH_BITS)
    estimates = {
        f"subscribers_{days}d": F.theta_sketch_estimate(
            merged_sketch.over(region_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return sketches.withColumns(estimates).drop("sketch")


def estimate_usage_quantiles(events: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate quantiles of each measure per event type and region."""
    values = events.select(
        "event_type", "region", *(F.col(name).cast("double") for name in MEASURES)
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        values.unpivot(["event_type", "region"], list(MEASURES), "measure", "value")
        .where(all_not_null("value"))
        .groupBy("event_type", "region", "measure")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_subscribers(
    events: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return MSISDNs with at least ``min_share`` of all events that have an MSISDN, with estimated event counts.

    Each task emits one frequent-items sketch instead of a count per subscriber. The sketch never undercounts,
    so no heavy hitter is missed, and it overcounts by less than a quarter of the threshold.
    """
    if not 20 / MAX_TRACKED_ITEMS <= min_share <= 1:
        raise ValueError(f"min_share must lie between {20 / MAX_TRACKED_ITEMS:f} and 1")
    sketch_capacity = F.lit(max(MIN_TRACKED_ITEMS, round(20 / min_share)))
    sketch = F.call_function("approx_top_k_accumulate", "msisdn", sketch_capacity)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", sketch_capacity)
    top_items = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / min_share))
    )
    return (
        events.where(all_not_null("msisdn"))
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("events"))
        # Group by a constant: a global aggregate emits a row even for empty input, where the merge would fail.
        .groupBy(F.lit("everyone"))
        .agg(top_items.alias("leaders"), F.sum("events").alias("total_events"))
        .select(F.inline("leaders").alias("msisdn", "events"), "total_events")
        .where(F.col("events") / F.col("total_events") >= min_share)
    )
