"""Event validation against per-type rules, and impact analysis of recorded anomalies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import clock, rules
from cellmeter.functions.measures import sum_or_zero
from cellmeter.operators.regions import with_known_region


def find_violations(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per event and column that fails validation, using the anomaly table's columns.

    The description states the rule but not the value, which may be a subscriber's unmasked number.
    """
    enriched_events, errors = _prepare_rule_checks(events, regions)
    errors_by_type = F.map_from_arrays(
        F.lit([f"bad_{name}" for name in errors]), F.array(*errors.values())
    )
    return (
        enriched_events.where(F.coalesce(*errors.values()).isNotNull())
        .select(
            "event_id",
            "event_type",
            F.explode(errors_by_type).alias("anomaly_type", "anomaly_description"),
        )
        .where(F.col("anomaly_description").isNotNull())
    )


def compute_daily_conformance(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Count events, invalid events and rule violations per day and event type."""
    enriched_events, errors = _prepare_rule_checks(events, regions)
    violation_count = sum(error.isNotNull().cast("int") for error in errors.values())
    return (
        enriched_events.select(
            clock.utc_date("timestamp").alias("date"),
            "event_type",
            violation_count.alias("broken"),
        )
        .groupBy("date", "event_type")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("broken") > 0).alias("bad_events"),
            F.sum("broken").alias("violations"),
        )
    )


def _prepare_rule_checks(
    events: DataFrame, regions: DataFrame
) -> tuple[DataFrame, dict[str, Column]]:
    return with_known_region(events, regions), rules.validation_errors(
        F.col("region_is_known")
    )


def compute_anomaly_impact(anomalies: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate the affected subscribers, data volume and amount per anomaly type and region.

    Anomalies are aggregated per event and type before the join, so duplicates do not double-count an event.
    Anomalies with no matching event are reported with ``matched`` set to false.
    """
    anomaly_counts = anomalies.groupBy("event_id", "anomaly_type").agg(
        F.count("*").alias("cases")
    )
    matched_events = events.join(anomaly_counts, "event_id", "left_semi").withColumn(
        "found", F.lit(True)
    )
    return (
        anomaly_counts.join(matched_events, "event_id", "left")
        .groupBy("anomaly_type", F.col("found").isNotNull().alias("matched"), "region")
        .agg(
            F.sum("cases").alias("cases"),
            F.count("found").alias("events"),
            F.count_distinct("msisdn").alias("subscribers"),
            sum_or_zero("data_mb").alias("data_mb"),
            sum_or_zero("amount").alias("amount"),
        )
    )
