"""Network capacity metrics: busy hours, peak concurrency, hourly traffic and top towers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null, null_safe_join_condition
from cellmeter.operators.slices import SliceConfig, assign_slices
from cellmeter.schemas import CALL, DATA_SESSION
from cellmeter.workspace import broadcast_if_small, materialize

MAX_SESSION_SECONDS = 2 * clock.HOUR


def find_busy_hours(
    metrics: DataFrame, offset_hours: float = clock.LOCAL_OFFSET_HOURS
) -> DataFrame:
    """Find the 60-minute window with the most events per region and local start date; ties go to the earliest.

    Metrics are pre-aggregated to one row per region and minute, regardless of the number of writers and types.
    """
    next_hour_window = (
        Window.partitionBy("region")
        .orderBy(F.unix_micros("window_start"))
        .rangeBetween(Window.currentRow, clock.HOUR * clock.MICROS_PER_SECOND - 1)
    )
    return (
        metrics.groupBy("region", "window_start")
        .agg(F.sum("event_count").alias("in_minute"))
        .withColumn("events", F.sum("in_minute").over(next_hour_window))
        .groupBy(
            clock.local_date("window_start", offset_hours).alias("local_date"), "region"
        )
        .agg(
            F.min_by("window_start", F.struct(-F.col("events"), "window_start")).alias(
                "busy_start"
            ),
            F.max("events").alias("events"),
        )
    )


def compute_peak_concurrency(
    events: DataFrame, slicing: SliceConfig = SliceConfig(seconds=clock.HOUR)
) -> DataFrame:
    """Compute peak concurrent calls or data sessions per day, type and region, and when the peak first occurred.

    Uses a sweep line: starts count +1 and ends -1, with ends first at equal timestamps. The running sum is
    computed within time slices, each reduced to its net change and local peak, then offset by the cumulative
    change of the preceding slices. This avoids sorting a whole region in one task, and each session produces
    two rows regardless of its duration.
    """
    if clock.DAY % slicing.seconds:
        raise ValueError("the length of a slice must divide a day")
    group_keys = ("event_type", "region")
    slice_keys = ("slice", "piece")
    slice_window = (
        Window.partitionBy(*slice_keys, *group_keys)
        .orderBy("at", "step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*slice_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_start = F.col("step") == 1
    peak_order = F.struct(-F.col("level"), "at")
    slice_stats = (
        assign_slices(
            _explode_session_boundaries(events),
            group_keys,
            slicing,
            ["at", "step", "salt"],
        )
        .withColumn("level", F.sum("step").over(slice_window))
        .groupBy(*slice_keys, *group_keys)
        .agg(
            F.sum("step").alias("change"),
            F.count_if(is_start).alias("starts"),
            F.max(F.when(is_start, F.col("level"))).alias("level"),
            F.min_by("at", F.when(is_start, peak_order)).alias("at"),
        )
    )
    return (
        slice_stats.withColumn(
            "level",
            F.col("level") + F.zeroifnull(F.sum("change").over(preceding_window)),
        )
        .where(F.col("starts") > 0)
        .groupBy(clock.utc_date("at").alias("date"), *group_keys)
        .agg(
            F.sum("starts").alias("sessions"),
            F.max("level").alias("peak"),
            F.min_by("at", peak_order).alias("peak_at"),
        )
    )


def _explode_session_boundaries(events: DataFrame) -> DataFrame:
    """Explode each session into a start row (``step`` 1) and an end row (``step`` -1), with the time in ``at``.

    The ``salt`` allows rows with the same timestamp to be split across partitions.
    """
    sessions = events.where(
        F.col("event_type").isin(CALL, DATA_SESSION)
        & all_not_null("timestamp")
        & (F.col("duration_seconds") > 0)
    )
    offset_seconds = (
        F.when(F.col("step") == 1, 0).otherwise(F.col("duration_seconds")).cast("long")
    )
    boundary_time = F.timestamp_micros(
        F.unix_micros("timestamp") + offset_seconds * clock.MICROS_PER_SECOND
    )
    boundaries = sessions.withColumn("salt", F.hash("event_id")).withColumn(
        "step", F.explode(F.lit([1, -1]))
    )
    return boundaries.select(
        "event_type", "region", boundary_time.alias("at"), "step", "salt"
    )


def prorate_hourly_traffic(
    events: DataFrame, max_session_seconds: int = MAX_SESSION_SECONDS
) -> DataFrame:
    """Compute data traffic per region and clock hour, prorating each session's megabytes over its duration.

    Sessions whose duration is not positive or exceeds ``max_session_seconds`` are excluded, since they cannot
    be prorated reliably.
    """
    hour_micros = clock.HOUR * clock.MICROS_PER_SECOND
    start = F.unix_micros("timestamp")
    end = start + F.col("duration_seconds").cast("long") * clock.MICROS_PER_SECOND
    overlap_micros = F.least(end, F.col("hour") + hour_micros) - F.greatest(
        start, F.col("hour")
    )
    overlap_seconds = overlap_micros / clock.MICROS_PER_SECOND
    return (
        events.where(F.col("event_type") == DATA_SESSION)
        .where(
            all_not_null("timestamp", "data_mb")
            & F.col("duration_seconds").between(1, max_session_seconds)
        )
        .withColumn(
            "hour",
            F.explode(
                F.sequence(
                    start - F.pmod(start, hour_micros), end - 1, F.lit(hour_micros)
                )
            ),
        )
        .groupBy("region", F.timestamp_micros("hour").alias("hour_start"))
        .agg(
            F.count("*").alias("sessions"),
            F.sum(overlap_seconds).alias("session_seconds"),
            F.sum(F.col("data_mb") * overlap_seconds / F.col("duration_seconds")).alias(
                "data_mb"
            ),
        )
    )


def get_top_towers(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` towers by event count per region, with subscriber count, traffic and share of events.

    Counting distinct subscribers shuffles about one row per event, so it is only done for the top towers.
    """
    tower_key = ("region", "cell_tower_id")
    region_window = Window.partitionBy("region")
    tower_events = events.where(all_not_null("cell_tower_id"))
    top_towers = materialize(
        tower_events.groupBy(*tower_key)
        .agg(F.count("*").alias("events"))
        .withColumn("share", F.col("events") / F.sum("events").over(region_window))
        .withColumn(
            "rank",
            F.row_number().over(
                region_window.orderBy(F.desc("events"), "cell_tower_id")
            ),
        )
        .where(F.col("rank") <= k),
        "leading-towers",
    )
    return (
        tower_events.alias("event")
        .join(
            broadcast_if_small(top_towers).alias("leader"),
            null_safe_join_condition("event", "leader", tower_key),
        )
        .groupBy("leader.region", "leader.cell_tower_id", "rank", "events", "share")
        .agg(
            F.count_distinct("msisdn").alias("subscribers"),
            F.sum("data_mb").alias("data_mb"),
        )
        .select(*tower_key, "rank", "events", "subscribers", "data_mb", "share")
    )
