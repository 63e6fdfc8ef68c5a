"""Completeness, consistency and freshness checks for the daily table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.keys import all_not_null
from cellmeter.functions.measures import sum_or_zero
from cellmeter.operators.daily import (
    DAILY_KEY,
    is_most_active_row,
    is_overall_row,
    is_regional_row,
    metric_date,
)
from cellmeter.operators.sequences import build_date_spine

# Actions a catch-up run can take for a date.
ADDED = "added"
REFRESHED = "refreshed"
KEPT = "kept"


def summarize_days(stats: DataFrame) -> DataFrame:
    """Count rows, distinct event types and distinct regions per date, including ``ALL`` and ``most_active``."""
    return stats.groupBy("date").agg(
        F.count("*").alias("total_records"),
        F.count_distinct("event_type").alias("event_types"),
        F.count_distinct("region").alias("regions"),
    )


def build_validation_summary(stats: DataFrame) -> DataFrame:
    """Summarize every date in the stored range. Dates with no rows get status ``warning``."""
    summary = (
        build_date_spine(stats, F.col("date"))
        .join(summarize_days(stats), "date", "left")
        .fillna(0)
    )
    return summary.withColumn(
        "status", F.when(F.col("total_records") > 0, "ok").otherwise("warning")
    )


def check_key_uniqueness(stats: DataFrame) -> DataFrame:
    """Return one row with the row count (``rows``) and a duplicate key (``repeated``, null if there is none).

    As with a SQL unique constraint, keys containing a null are never considered duplicates.
    """
    is_duplicate = all_not_null(*DAILY_KEY) & (F.col("count") > 1)
    return (
        stats.groupBy(*DAILY_KEY)
        .count()
        .agg(
            sum_or_zero("count").alias("rows"),
            F.min(F.when(is_duplicate, F.struct(*DAILY_KEY))).alias("repeated"),
        )
    )


def find_key_conflicts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return keys that would be duplicated after appending ``incoming`` to ``stored``, with row counts per side."""
    combined = stored.select(*DAILY_KEY, F.lit(True).alias("is_stored")).unionByName(
        incoming.select(*DAILY_KEY, F.lit(False).alias("is_stored"))
    )
    return (
        combined.where(all_not_null(*DAILY_KEY))
        .groupBy(*DAILY_KEY)
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.count_if(~F.col("is_stored")).alias("new_rows"),
        )
        .where(F.col("stored_rows") + F.col("new_rows") > 1)
    )


def check_consistency(stats: DataFrame) -> DataFrame:
    """Check per date that overall totals equal regional sums and the most-active row matches a top regional row."""
    date_window = Window.partitionBy("date")
    total_events = F.col("total_events")
    annotated = stats.withColumns(
        {
            "most_events": F.max(F.when(is_regional_row(), total_events)).over(
                date_window
            ),
            "top": F.max(
                F.when(is_most_active_row(), F.struct("region", "total_events"))
            ).over(date_window),
        }
    )
    matches_most_active = (
        is_regional_row()
        & (total_events == F.col("most_events"))
        & (total_events == F.col("top.total_events"))
        & F.col("region").eqNullSafe(F.col("top.region"))
    )
    type_totals = annotated.groupBy("date", "event_type").agg(
        sum_or_zero(F.when(is_regional_row(), total_events)).alias("regional"),
        sum_or_zero(F.when(is_overall_row(), total_events)).alias("overall"),
        F.count_if(is_most_active_row()).alias("top_rows"),
        F.count_if(matches_most_active).alias("copied_leaders"),
    )
    return type_totals.groupBy("date").agg(
        F.sum("regional").alias("regional_events"),
        F.sum("overall").alias("overall_events"),
        F.count_if(F.col("regional") != F.col("overall")).alias("mismatched_types"),
        ((F.sum("top_rows") == 1) & (F.sum("copied_leaders") > 0)).alias(
            "most_active_ok"
        ),
    )


def compute_drift(stats: DataFrame, metrics: DataFrame) -> DataFrame:
    """Reconcile stored event totals against the minute table for dates present in both tables."""
    metric_totals = metrics.groupBy(metric_date(), "event_type", "region").agg(
        F.sum("event_count").alias("metric_events")
    )
    stored_totals = stats.select(
        *DAILY_KEY,
        F.when(is_regional_row(), F.col("total_events")).alias("stored_events"),
        F.lit(True).alias("is_stored"),
    )
    date_window = Window.partitionBy("date")
    date_in_both = (F.count("is_stored").over(date_window) > 0) & (
        F.count("metric_events").over(date_window) > 0
    )
    status = (
        F.when(F.col("metric_events").isNull(), "only_stored")
        .when(F.col("stored_events").isNull(), "only_metrics")
        .when(F.col("stored_events") == F.col("metric_events"), "equal")
        .otherwise("differs")
    )
    return (
        stored_totals.unionByName(metric_totals, allowMissingColumns=True)
        .withColumn("in_both", date_in_both)
        .where(
            F.col("in_both") & F.coalesce("stored_events", "metric_events").isNotNull()
        )
        .groupBy(*DAILY_KEY)
        .agg(
            F.sum("stored_events").alias("stored_events"),
            F.sum("metric_events").alias("metric_events"),
        )
        .withColumn("status", status)
    )


def plan_catch_up_actions(stats: DataFrame, metrics: DataFrame) -> DataFrame:
    """Choose an action for each date with metrics: add if missing, refresh if metrics are newer, otherwise keep."""
    latest_metrics = metrics.groupBy(metric_date()).agg(
        F.max("processed_at").alias("last_metric")
    )
    latest_builds = stats.groupBy("date").agg(F.max("created_at").alias("last_build"))
    action = (
        F.when(F.col("last_build").isNull(), ADDED)
        .when(F.col("last_metric") > F.col("last_build"), REFRESHED)
        .otherwise(KEPT)
    )
    return latest_metrics.join(latest_builds, "date", "left").select(
        "date", action.alias("action")
    )
