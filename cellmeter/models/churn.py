"""Churn prediction for active subscribers.

The model uses recency and activity counts over trailing periods as features. It is trained on
historical snapshots whose labels were already known at the cutoff.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.masking import is_masked
from cellmeter.models import classifier

# A subscriber is active if they have an event within this many days before a snapshot, and has churned if
# they have none within this many days after it.
HORIZON_DAYS = 14

# Lookback periods for the event count features, as (start, end) in days before the snapshot.
ACTIVITY_PERIODS = {
    "last_week": (7, 0),
    "week_before": (14, 7),
    "fortnight_before": (28, 14),
}
HISTORY_DAYS = max(start for start, _ in ACTIVITY_PERIODS.values())
FEATURES = ("silent_weeks", *ACTIVITY_PERIODS)

# Training snapshot times, in days before the cutoff.
TRAINING_SNAPSHOT_OFFSETS = (HORIZON_DAYS, HORIZON_DAYS + 7)


def required_time_range(cutoff: clock.TimestampLike) -> tuple[dt.datetime, dt.datetime]:
    """Return the event time range needed for training and prediction."""
    cutoff = clock.as_instant(cutoff)
    return cutoff - dt.timedelta(
        days=max(TRAINING_SNAPSHOT_OFFSETS) + HISTORY_DAYS
    ), cutoff + dt.timedelta(days=HORIZON_DAYS)


def train(events: DataFrame, cutoff: clock.TimestampLike) -> classifier.Model:
    """Fit the model; features and labels both come from events before ``cutoff``."""
    training_events = events.where(F.col("timestamp") < clock.as_instant(cutoff))
    examples = _build_snapshots(
        training_events, cutoff, TRAINING_SNAPSHOT_OFFSETS
    ).withColumnRenamed("churned", "label")
    return classifier.fit(examples, FEATURES)


def predict(
    events: DataFrame, model: classifier.Model, cutoff: clock.TimestampLike
) -> DataFrame:
    """Return the ``churn_score`` and observed ``churned`` label for each subscriber active at ``cutoff``."""
    score = classifier.predict_probability(model, FEATURES)
    return _build_snapshots(events, cutoff, (0,)).select(
        "msisdn", "recent_events", "churned", score.alias("churn_score")
    )


def _build_snapshots(
    events: DataFrame, cutoff: clock.TimestampLike, days_back: tuple[int, ...]
) -> DataFrame:
    """Build features and labels for the subscribers active at each snapshot, ``days_back`` days before the cutoff."""
    cutoff = clock.as_instant(cutoff)
    range_start = cutoff - dt.timedelta(days=max(days_back) + HISTORY_DAYS)
    range_end = cutoff + dt.timedelta(days=HORIZON_DAYS - min(days_back))
    days_since_cutoff = F.floor(
        clock.micros_between(F.lit(cutoff), "timestamp")
        / (clock.DAY * clock.MICROS_PER_SECOND)
    )
    day = F.col("day")

    def count_events_between(start: int, end: int) -> Column:
        return F.count_if((day >= start) & (day < end))

    return (
        events.where(clock.in_range("timestamp", range_start, range_end))
        .withColumn("days_back", F.explode(F.lit(list(days_back))))
        .withColumn("day", days_since_cutoff + F.col("days_back"))
        .where(is_masked(F.col("msisdn")))
        .groupBy("msisdn", "days_back")
        .agg(
            count_events_between(-HORIZON_DAYS, 0).alias("recent_events"),
            (count_events_between(0, HORIZON_DAYS) == 0).alias("churned"),
            (-F.max(F.when(day < 0, day)) / 7).alias("silent_weeks"),
            *(
                F.log1p(count_events_between(-start, -end)).alias(name)
                for name, (start, end) in ACTIVITY_PERIODS.items()
            ),
        )
        .where(F.col("recent_events") > 0)
    )
