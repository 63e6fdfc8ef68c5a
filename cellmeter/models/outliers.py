"""Unsupervised detection of days on which a subscriber's usage far exceeds their own baseline."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.masking import masked
from cellmeter.functions.measures import (
    SQRT_COUNT_VARIANCE,
    count_of_type,
    is_type,
    sum_of_type,
)
from cellmeter.operators.mix import BANDS
from cellmeter.operators.ranking import with_top_fraction_flag
from cellmeter.operators.usage import filter_attributable_events
from cellmeter.schemas import CALL, DATA_SESSION, OUTGOING, RECHARGE, SMS
from cellmeter.workspace import broadcast_if_small, scratch

ANOMALY_TYPE = "unusual_day"

# Fraction of all subscriber days flagged as outliers.
OUTLIER_FRACTION = 0.01

# Prior strength: each subscriber's baseline is smoothed with this many days of the population average.
PRIOR_DAYS = 10

# Metrics that sum a column instead of counting events, as name -> (event type, column).
SUM_METRICS = {
    "data_mb": (DATA_SESSION, "data_mb"),
    "recharge_amount": (RECHARGE, "amount"),
}

# Fraction of values used to estimate dispersion. The largest are trimmed because they may be bad data.
INLIER_FRACTION = 0.99


def score_subscriber_days(
    events: DataFrame, fraction: float = OUTLIER_FRACTION, prior_days: int = PRIOR_DAYS
) -> DataFrame:
    """Score each subscriber day on its most anomalous ``measure`` and flag the top ``fraction`` as ``unusual``.

    The baseline is the mean and standard deviation of the subscriber's other active days, after a
    variance-stabilizing square-root transform. Smoothing with the prior compares new subscribers with the
    population, and consistently busy machines with their own history. ``event_id`` and ``event_type`` come
    from the day's first event.
    """
    aggregations = _daily_aggregations()
    dispersions = _estimate_dispersion(filter_attributable_events(events))
    with scratch(events.sparkSession, "subscriber-days") as store:
        daily_usage = store(
            filter_attributable_events(events)
            .groupBy("date", "msisdn")
            .agg(
                F.min(F.struct("timestamp", "event_id", "event_type")).alias("first"),
                F.count("*").alias("events"),
                *(
                    _valid_or_zero(total).alias(name)
                    for name, total in aggregations.items()
                ),
            )
        )
        priors = daily_usage.agg(
            *(
                F.array(F.avg(F.sqrt(name)), F.avg(name)).alias(name)
                for name in aggregations
            )
        ).first()
        max_deviation = F.greatest(
            *(
                _deviation_score(
                    name, *priors[name], dispersions.get(name, 1), prior_days
                )
                for name in aggregations
            )
        )
        scored = daily_usage.withColumn("worst", max_deviation).select(
            "date", "msisdn", "first.event_id", "first.event_type", "events", "worst.*"
        )
        return with_top_fraction_flag(
            scored, [F.desc("score"), "date", "msisdn"], fraction, "unusual"
        )


def find_new_anomalies(
    scored_days: DataFrame, events: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Return the unusual days not yet recorded in ``anomalies``, using the anomaly table's columns.

    Existing anomalies are matched on the subscriber and date of their event, so a late-arriving earlier event
    does not create a duplicate.
    """
    description = F.format_string(
        "%s of subscriber %s on %s was %.0f where about %.1f is normal (%.1f standard deviations)",
        "measure",
        masked(F.col("msisdn")),
        F.col("date").cast("string"),
        "observed",
        "normal",
        "score",
    )
    new_outliers = scored_days.where("unusual").join(
        find_days_with_case(events, anomalies, ANOMALY_TYPE),
        ["msisdn", "date"],
        "left_anti",
    )
    return new_outliers.select(
        "event_id",
        "event_type",
        F.lit(ANOMALY_TYPE).alias("anomaly_type"),
        description.alias("anomaly_description"),
    )


def find_days_with_case(
    events: DataFrame, anomalies: DataFrame, anomaly_type: str
) -> DataFrame:
    """Return the distinct ``msisdn`` and ``date`` pairs of events referenced by an anomaly of the given type."""
    event_ids = broadcast_if_small(
        anomalies.where(F.col("anomaly_type") == anomaly_type).select("event_id")
    )
    return (
        filter_attributable_events(events)
        .join(event_ids, "event_id", "left_semi")
        .select("msisdn", "date")
        .distinct()
    )


def _estimate_dispersion(events: DataFrame) -> dict[str, float]:
    """Estimate each sum metric's dispersion as E[X^2] / E[X], the variance-to-mean ratio of a compound Poisson sum."""
    value_columns = [
        _valid_or_zero(F.when(is_type(event_type), F.col(field))).alias(name)
        for name, (event_type, field) in SUM_METRICS.items()
    ]
    values = events.select(*value_columns).unpivot(
        [], list(SUM_METRICS), "measure", "value"
    )
    # One row per measure and log2 bucket.
    histogram = (
        values.where(F.col("value") > 0)
        .groupBy("measure", F.ceil(F.log2("value")).alias("magnitude"))
        .agg(
            F.count("*").alias("terms"),
            F.sum("value").alias("total"),
            F.sum(F.col("value") ** 2).alias("squares"),
        )
        .collect()
    )
    dispersions = {}
    for measure in {row.measure for row in histogram}:
        buckets = sorted(row for row in histogram if row.measure == measure)
        *counts_below, total_count = accumulate(
            (bucket.terms for bucket in buckets), initial=0
        )
        inliers = [
            bucket
            for bucket, count_below in zip(buckets, counts_below, strict=True)
            if count_below < INLIER_FRACTION * total_count
        ]
        dispersions[measure] = sum(bucket.squares for bucket in inliers) / sum(
            bucket.total for bucket in inliers
        )
    return dispersions


def _daily_aggregations() -> dict[str, Column]:
    is_outgoing = F.col("event_subtype") == OUTGOING
    return {
        "outgoing_calls": F.count_if(is_type(CALL) & is_outgoing),
        "outgoing_sms": F.count_if(is_type(SMS) & is_outgoing),
        "data_sessions": count_of_type(DATA_SESSION),
        "recharges": count_of_type(RECHARGE),
        "night_events": F.count_if(
            clock.local_hour("timestamp").isin(*BANDS["night"].hours)
        ),
        **{name: sum_of_type(*source) for name, source in SUM_METRICS.items()},
    }


def _valid_or_zero(value: Column) -> Column:
    """Replace null, negative and non-finite values with 0, since one bad value would corrupt every baseline."""
    value = value.cast("double")
    return F.when((value > 0) & (value < float("inf")), value).otherwise(0.0)


def _deviation_score(
    measure: str,
    prior_mean_sqrt: float | None,
    prior_mean: float | None,
    dispersion: float,
    prior_days: int,
) -> Column:
    """Build a struct with the measure's leave-one-out z-score, name, observed value and baseline.

    ``prior_mean_sqrt`` and ``prior_mean`` are the population means of the square-root and raw values.
    """
    subscriber_window = Window.partitionBy("msisdn")
    value = F.col(measure)
    sqrt_value = F.sqrt(measure)
    effective_days = F.count("*").over(subscriber_window) - 1 + prior_days
    mean = (
        F.sum(sqrt_value).over(subscriber_window)
        - sqrt_value
        + prior_days * F.lit(prior_mean_sqrt)
    ) / effective_days
    variance = (
        F.sum(value).over(subscriber_window) - value + prior_days * F.lit(prior_mean)
    ) / effective_days - mean**2
    score = (sqrt_value - mean) / F.sqrt(
        F.greatest(variance, F.lit(SQRT_COUNT_VARIANCE * dispersion))
    )
    # Round so that equivalent days tie regardless of floating-point summation order.
    score = F.round(F.nanvl(F.zeroifnull(score), F.lit(0.0)), 9)
    return F.struct(
        score.alias("score"),
        F.lit(measure).alias("measure"),
        value.alias("observed"),
        (mean**2).alias("normal"),
    )
