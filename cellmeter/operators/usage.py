"""Per-event and per-subscriber usage metrics that cannot be derived from the minute metrics table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null
from cellmeter.functions.measures import count_of_type, is_type, sum_of_type
from cellmeter.operators.slices import EVENT_ORDER, SliceConfig, assign_slices
from cellmeter.schemas import (
    ACTIVATION,
    CALL,
    DATA_SESSION,
    INCOMING,
    OUTGOING,
    RECHARGE,
    SMS,
)

SESSION_GAP_SECONDS = 30 * clock.MINUTE


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null subscriber and timestamp, and add their UTC ``date``."""
    return events.where(all_not_null("msisdn", "timestamp")).withColumn(
        "date", clock.utc_date("timestamp")
    )


def compute_per_event_averages(events: DataFrame) -> DataFrame:
    """Compute the average event duration, data volume and amount per day, event type and region."""
    avg_aggs = [
        F.avg(name).alias(f"avg_{name}")
        for name in ("duration_seconds", "data_mb", "amount")
    ]
    return (
        events.where(all_not_null("timestamp"))
        .groupBy(clock.utc_date("timestamp").alias("date"), "event_type", "region")
        .agg(F.count("*").alias("events"), *avg_aggs)
    )


def compute_per_subscriber_averages(events: DataFrame) -> DataFrame:
    """Compute daily active subscribers and their average data volume and amount, by region and overall."""
    return (
        filter_attributable_events(events)
        .groupingSets([["date", "region"], ["date"]], "date", "region")
        .agg(
            (F.grouping("region") == 1).alias("all_regions"),
            F.count_distinct("msisdn").alias("subscribers"),
            F.sum("data_mb").alias("data_mb"),
            F.sum("amount").alias("amount"),
        )
        .select(
            "date",
            "all_regions",
            "region",
            "subscribers",
            (F.col("data_mb") / F.col("subscribers")).alias("avg_data_per_user_mb"),
            (F.col("amount") / F.col("subscribers")).alias("avg_amount_per_user"),
        )
    )


def aggregate_daily_usage(events: DataFrame) -> DataFrame:
    """Aggregate events, calls, SMS, data volume and recharges per subscriber and day."""
    return (
        filter_attributable_events(events)
        .groupBy("date", "msisdn")
        .agg(
            F.count("*").alias("events"),
            count_of_type(CALL).alias("calls"),
            count_of_type(SMS).alias("sms"),
            sum_of_type(CALL, "duration_seconds").alias("call_seconds"),
            sum_of_type(DATA_SESSION, "data_mb").alias("data_mb"),
            sum_of_type(RECHARGE, "amount").alias("recharge_amount"),
        )
    )


def build_subscriber_profiles(events: DataFrame) -> DataFrame:
    """Build one row per subscriber with their activity period, usage totals, tower count and home region.

    Grouping sets aggregate each subscriber by day, by tower and by region in a single scan. Counting these
    groups gives the distinct days and towers. The home region is the one with the most events.
    """
    direction = F.when(is_type(CALL), F.col("event_subtype"))
    usage_aggs = {
        "events": F.count("*"),
        "incoming_calls": F.count_if(direction == INCOMING),
        "outgoing_calls": F.count_if(direction == OUTGOING),
        "activations": count_of_type(ACTIVATION),
        "data_mb": sum_of_type(DATA_SESSION, "data_mb"),
        "recharge_amount": sum_of_type(RECHARGE, "amount"),
    }
    dimensions = ("date", "cell_tower_id", "region")
    dimension_totals = (
        filter_attributable_events(events)
        .groupingSets(
            [["msisdn", dimension] for dimension in dimensions], "msisdn", *dimensions
        )
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            *(agg_expr.alias(name) for name, agg_expr in usage_aggs.items()),
        )
    )
    return dimension_totals.groupBy("msisdn").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count("date").alias("active_days"),
        *(
            F.sum(F.when(all_not_null("date"), F.col(name))).alias(name)
            for name in usage_aggs
        ),
        F.count("cell_tower_id").alias("towers"),
        F.min_by(
            "region",
            F.when(all_not_null("region"), F.struct(-F.col("events"), "region")),
        ).alias("home_region"),
    )


def compute_current_state(events: DataFrame) -> DataFrame:
    """Compute each subscriber's latest event and running totals, independent of event arrival order."""
    return (
        filter_attributable_events(events)
        .groupBy("msisdn")
        .agg(
            F.max(F.struct("timestamp", "event_id", "event_type", "region")).alias(
                "latest"
            ),
            F.count("*").alias("events"),
            F.max(F.when(is_type(RECHARGE), F.col("timestamp"))).alias(
                "last_recharge_at"
            ),
            sum_of_type(RECHARGE, "amount").alias("recharge_amount"),
        )
        .select(
            "msisdn",
            F.col("latest.event_id").alias("last_event_id"),
            F.col("latest.timestamp").alias("last_seen"),
            F.col("latest.event_type").alias("last_event_type"),
            F.col("latest.region").alias("last_region"),
            "events",
            "last_recharge_at",
            "recharge_amount",
        )
    )


def sessionize_events(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each subscriber's events into sessions, split by more than ``gap_seconds`` of inactivity."""
    return (
        events.where(all_not_null("msisdn"))
        .groupBy(
            "msisdn", F.session_window("timestamp", clock.format_interval(gap_seconds))
        )
        .agg(
            F.count("*").alias("events"),
            F.sum("data_mb").alias("data_mb"),
            F.sum("amount").alias("amount"),
        )
        .select(
            "msisdn",
            F.col("session_window.start").alias("session_start"),
            clock.add_seconds("session_window.end", -gap_seconds).alias(
                "last_event_at"
            ),
            "events",
            "data_mb",
            "amount",
        )
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of subscribers first seen in the same week."""
    active_weeks = (
        filter_attributable_events(events)
        .select("msisdn", clock.week_start("date").alias("week"))
        .distinct()
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    # Every member is active in the cohort's first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("msisdn"))
        )
        .groupBy("cohort_week", weeks_since)
        .agg(F.count("*").alias("active"))
        .select(
            "cohort_week", "weeks_since", cohort_size.alias("cohort_size"), "active"
        )
        .withColumn("retention", F.col("active") / F.col("cohort_size"))
    )


def recharge_cycles(
    events: DataFrame, slicing: SliceConfig = SliceConfig()
) -> DataFrame:
    """Compute subscriber usage from each recharge until the next one.

    A subscriber's events are sorted within slices and aggregated into segments that start at each recharge.
    Only a slice's boundary segments (at most three) can belong to a cycle that involves another slice.
    Only those are shuffled to one task per subscriber; interior segments stay partitioned by slice.
    """
    is_interior = (F.col("stretch") > 1) & F.col("next_in_slice").isNotNull()
    cycle_window = Window.partitionBy("msisdn", "enclosed_in")
    cycles = (
        _aggregate_recharge_segments(events, slicing)
        .withColumn("enclosed_in", F.when(is_interior, F.struct("slice", "piece")))
        .withColumn(
            "cycle",
            F.count("recharge").over(cycle_window.orderBy("slice", "piece", "stretch")),
        )
        .where(F.col("cycle") > 0)
        .groupBy("msisdn", "enclosed_in", "cycle")
        .agg(
            F.max("recharge").alias("recharge"),
            F.min("next_in_slice").alias("next_in_slice"),
            *(
                F.sum(name).alias(name)
                for name in ("events", "call_seconds", "data_mb")
            ),
        )
    )
    next_cycle_start = F.lead("recharge.timestamp").over(cycle_window.orderBy("cycle"))
    return cycles.select(
        "recharge.event_id",
        "msisdn",
        "recharge.amount",
        F.col("recharge.timestamp").alias("recharged_at"),
        F.coalesce("next_in_slice", next_cycle_start).alias("next_recharge_at"),
        "events",
        "call_seconds",
        "data_mb",
    )


def _aggregate_recharge_segments(events: DataFrame, slicing: SliceConfig) -> DataFrame:
    """Aggregate usage per subscriber, slice and segment (the ``stretch`` column).

    Segment 0 precedes the slice's first recharge; segment n starts at its nth recharge.
    """
    is_recharge = is_type(RECHARGE)
    slice_window = Window.partitionBy("msisdn", "slice", "piece")
    cumulative_window = slice_window.orderBy(*EVENT_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        assign_slices(filter_attributable_events(events), ["msisdn"], slicing)
        .withColumn("stretch", F.count_if(is_recharge).over(cumulative_window))
        .groupBy("msisdn", "slice", "piece", "stretch")
        .agg(
            F.max(
                F.when(is_recharge, F.struct("timestamp", "event_id", "amount"))
            ).alias("recharge"),
            F.count_if(~is_recharge).alias("events"),
            sum_of_type(CALL, "duration_seconds").alias("call_seconds"),
            sum_of_type(DATA_SESSION, "data_mb").alias("data_mb"),
        )
        .withColumn(
            "next_in_slice",
            F.lead("recharge.timestamp").over(slice_window.orderBy("stretch")),
        )
    )
