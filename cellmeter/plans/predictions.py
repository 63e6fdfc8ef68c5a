"""Queries that train a model on the stored events and apply it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.jobs import anomaly_store
from cellmeter.models import churn, forecast, fraud, outliers, segments
from cellmeter.plans.folders import OutputFolder, read, table
from cellmeter.sources.layouts import ANOMALIES, EVENTS, REGIONS
from cellmeter.workspace import generate_folder_path


def churn_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: clock.TimestampLike = "2025-03-17",
    model_path: str | None = None,
) -> DataFrame:
    """Return the churn probability and actual outcome for each subscriber active at ``cutoff``.

    Churn means two weeks of inactivity. The model is saved to ``model_path``, which must not already exist.
    """
    events_df = table(spark, data_dir, EVENTS).read_span(
        *churn.required_time_range(cutoff)
    )
    model = churn.train(events_df, cutoff)
    model.save(model_path or generate_folder_path(spark, "churn-model"))
    return churn.predict(events_df, model, cutoff)


def fraud_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: clock.TimestampLike = "2025-03-17",
    model_path: str | None = None,
) -> DataFrame:
    """Train on confirmed fraud before ``cutoff`` and return scores and labels for events at or after it.

    The model is saved to ``model_path``, which must not already exist.
    """
    events_df = read(spark, data_dir, EVENTS)
    anomalies_df = read(spark, data_dir, ANOMALIES)
    model = fraud.train(events_df, anomalies_df, cutoff, hindsight=True)
    model.save(model_path or generate_folder_path(spark, "fraud-model"))
    scored_df = fraud.score(
        fraud.select_scoring_input(events_df, cutoff), model, hindsight=True
    )
    holdout_df = scored_df.where(F.col("timestamp") >= clock.as_instant(cutoff))
    return fraud.with_labels(holdout_df, anomalies_df).select(
        "event_id", "msisdn", "is_fraud", "fraud_score"
    )


def fraud_review_yield(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: clock.TimestampLike = "2025-03-17",
    thresholds: Sequence[float] = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75),
) -> DataFrame:
    """Report the manual review volume and the fraud detected at each score threshold."""
    return fraud.evaluate_thresholds(
        fraud_scoring(spark, data_dir, cutoff=cutoff), thresholds
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: clock.TimestampLike = "2025-03-24"
) -> DataFrame:
    """Return forecast and actual event counts per region and hour for the week starting at ``cutoff``."""
    cutoff = clock.as_instant(cutoff)
    events_df = table(spark, data_dir, EVENTS).read_span(
        cutoff - forecast.HISTORY, cutoff + forecast.HORIZON
    )
    return forecast.hourly_forecast(events_df, read(spark, data_dir, REGIONS), cutoff)


def forecast_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: clock.TimestampLike = "2025-03-24",
    threshold: float = forecast.ANOMALY_THRESHOLD,
    as_of: clock.TimestampLike | None = None,
) -> DataFrame:
    """Detect elapsed hours in the week from ``cutoff`` when a region's load was far above or below forecast."""
    events_df = table(spark, data_dir, EVENTS).read_span(
        since=clock.as_instant(cutoff) - forecast.HISTORY
    )
    return forecast.detect_load_anomalies(
        events_df, read(spark, data_dir, REGIONS), cutoff, threshold, as_of
    )


def subscriber_segments(
    spark: SparkSession, data_dir: str, *, k: int = segments.NUM_SEGMENTS
) -> DataFrame:
    """Cluster subscribers into ``k`` segments by usage."""
    return segments.usage_segments(read(spark, data_dir, EVENTS), k)


def unusual_subscriber_days(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = outliers.OUTLIER_FRACTION,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute outlier scores per subscriber and day, recording the top ``share`` in a copy of the anomaly table.

    ``is_fraud`` is included for evaluation only and does not affect the scores.
    """
    events_df = read(spark, data_dir, EVENTS)
    anomaly_table = OutputFolder(spark, out_dir, "anomalies").copy_of(
        data_dir, ANOMALIES
    )
    scored_days_df = outliers.score_subscriber_days(events_df, share)
    anomaly_store.append_new_anomalies(
        outliers.find_new_anomalies(scored_days_df, events_df, anomaly_table.read()),
        anomaly_table,
    )
    fraud_days_df = outliers.find_days_with_case(
        events_df, read(spark, data_dir, ANOMALIES), fraud.CONFIRMED_FRAUD
    )
    return scored_days_df.join(
        fraud_days_df.withColumn("is_fraud", F.lit(True)), ["msisdn", "date"], "left"
    ).select(
        "msisdn",
        "date",
        "events",
        "score",
        "unusual",
        F.when(F.col("unusual"), F.col("event_id")).alias("case_event_id"),
        F.col("is_fraud").isNotNull().alias("is_fraud"),
    )
