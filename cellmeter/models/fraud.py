"""Event-level fraud scoring, trained on confirmed fraud cases.

The model combines event attributes with velocity features, which measure how many events of the same
subscriber, type and subtype occur close in time. All features are boolean, so the model is robust to
outliers and the training examples aggregate to a small table regardless of event volume.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null
from cellmeter.functions.measures import is_type
from cellmeter.models import classifier
from cellmeter.operators.mix import BANDS
from cellmeter.operators.slices import BY_DAY, with_neighbours
from cellmeter.schemas import CALL, DATA_SESSION, OUTGOING, RECHARGE, SMS

CONFIRMED_FRAUD = "confirmed_fraud"

# Partition key for the velocity features. Events that share this key form a run.
RUN_KEY = ("msisdn", "event_type", "event_subtype")

# Each velocity feature checks whether at least N other events of the run fall within the context window.
# The largest N separates continuous machine traffic from short bursts of fraud.
CONTEXT_WINDOW_SECONDS = 10 * clock.MINUTE
RUN_LENGTHS = (1, 2, 4, 8, 16)


def select_scoring_input(
    events: DataFrame, since: clock.TimestampLike | None = None
) -> DataFrame:
    """Select the rows and columns needed to score all events, or those from ``since`` onward."""
    valid_events = events.where(all_not_null("msisdn", "timestamp"))
    if since is not None:
        valid_events = valid_events.where(
            F.col("timestamp")
            >= clock.as_instant(since) - dt.timedelta(seconds=CONTEXT_WINDOW_SECONDS)
        )
    return valid_events.select(
        "event_id", *RUN_KEY, "duration_seconds", "data_mb", "amount", "timestamp"
    )


def with_labels(events: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Add ``is_fraud``, which is true if a confirmed fraud case references the event."""
    fraud_ids = (
        anomalies.where(F.col("anomaly_type") == CONFIRMED_FRAUD)
        .select("event_id")
        .distinct()
    )
    labelled = events.join(
        fraud_ids.withColumn("is_fraud", F.lit(True)), "event_id", "left"
    )
    return labelled.withColumn("is_fraud", F.col("is_fraud").isNotNull())


def train(
    events: DataFrame,
    anomalies: DataFrame,
    cutoff: clock.TimestampLike,
    *,
    hindsight: bool,
) -> classifier.Model:
    """Fit the model to the events before ``cutoff``.

    ``hindsight`` adds look-ahead features, which are available for offline review but not for live scoring.
    """
    training_events = select_scoring_input(events).where(
        F.col("timestamp") < clock.as_instant(cutoff)
    )
    examples, features = build_features(training_events, hindsight)
    return classifier.fit(
        with_labels(examples, anomalies).withColumnRenamed("is_fraud", "label"),
        features,
    )


def score(events: DataFrame, model: classifier.Model, *, hindsight: bool) -> DataFrame:
    """Add ``fraud_score`` (0 to 1) to the output of ``select_scoring_input``; ``hindsight`` must match training."""
    featurized, features = build_features(events, hindsight)
    return featurized.select(
        *events.columns,
        classifier.predict_probability(model, features).alias("fraud_score"),
    )


def evaluate_thresholds(labelled: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute flagged events, true positives, precision and recall against ``is_fraud`` per score threshold."""
    is_flagged = F.col("fraud_score") >= F.col("threshold")
    is_fraud = F.col("is_fraud")
    flagged_count = F.count_if(is_flagged)
    true_positives = F.count_if(is_flagged & is_fraud)
    return (
        labelled.withColumn(
            "threshold", F.explode(F.lit(sorted(set(map(float, thresholds)))))
        )
        .groupBy("threshold")
        .agg(
            flagged_count.alias("flagged"),
            true_positives.alias("caught"),
            F.try_divide(true_positives, flagged_count).alias("precision"),
            F.try_divide(true_positives, F.count_if(is_fraud)).alias("recall"),
        )
    )


def build_features(events: DataFrame, hindsight: bool) -> tuple[DataFrame, list[str]]:
    """Return the events with feature columns added, and the names of those columns."""
    event_features = _event_features()
    offsets = {f"follows_{length}": length for length in RUN_LENGTHS}
    if hindsight:
        offsets |= {f"precedes_{length}": -length for length in RUN_LENGTHS}

    def build_feature_columns(window: WindowSpec) -> dict[str, Column]:
        max_gap_micros = CONTEXT_WINDOW_SECONDS * clock.MICROS_PER_SECOND
        velocity_features = {
            name: F.abs(
                clock.micros_between(
                    F.lag("timestamp", offset).over(window), "timestamp"
                )
            )
            <= max_gap_micros
            for name, offset in offsets.items()
        }
        return {
            name: condition.eqNullSafe(True)
            for name, condition in (event_features | velocity_features).items()
        }

    max_offset = max(RUN_LENGTHS)
    lookahead = CONTEXT_WINDOW_SECONDS if hindsight else 0
    featurized = with_neighbours(
        events,
        RUN_KEY,
        build_feature_columns,
        rows=max_offset,
        seconds_back=CONTEXT_WINDOW_SECONDS,
        seconds_ahead=lookahead,
        slicing=BY_DAY,
    )
    return featurized, [*event_features, *offsets]


def _event_features() -> dict[str, Column]:
    hour = clock.local_hour("timestamp")
    return {
        "at_night": hour.isin(*BANDS["night"].hours),
        "in_evening": hour.isin(*BANDS["evening"].hours),
        **{
            f"is_{event_type}": is_type(event_type)
            for event_type in (CALL, SMS, DATA_SESSION, RECHARGE)
        },
        "is_outgoing": F.col("event_subtype") == OUTGOING,
        **{
            f"call_under_{limit}s": is_type(CALL) & (F.col("duration_seconds") < limit)
            for limit in (30, 60)
        },
        **{f"data_from_{limit}mb": F.col("data_mb") >= limit for limit in (100, 250)},
        **{f"amount_from_{limit}": F.col("amount") >= limit for limit in (5000, 10000)},
    }
