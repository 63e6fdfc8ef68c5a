"""Test the churn and fraud models for held-out accuracy and target leakage."""

import math
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.models import churn, classifier, fraud
from cellmeter.operators.slices import SliceConfig
from cellmeter.plans import live, predictions
from cellmeter.plans.folders import read
from cellmeter.sources.layouts import ANOMALIES
from tests.builders import (
    MSISDN,
    at,
    make_anomaly,
    make_anomalies_df,
    event,
    make_events_df,
)
from tests.compare import assert_same, values

CUTOFF = at("2025-03-17")


def roc_auc(df: DataFrame, label_col: str, score_col: str) -> float:
    pdf = df.select(label_col, score_col).toArrow().to_pandas()
    assert pdf[score_col].between(0, 1).all()
    positives = pdf[label_col].sum()
    negatives = (~pdf[label_col]).sum()
    return (
        pdf[score_col].rank()[pdf[label_col]].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.fixture(scope="module")
def fading_usage() -> list[dict]:
    """Return events for subscribers whose usage declines over the three weeks before they churn."""
    rng, rows = random.Random(0), []
    for subscriber in range(400):
        churn_day = rng.randrange(-30, 40)
        active_days = [
            day
            for day in range(-50, 14)
            if rng.random() < min(1, (churn_day - day) / 21)
        ]
        rows += [
            event(at(CUTOFF, days=day + rng.random()), msisdn=f"{subscriber:07}****")
            for day in active_days
        ]
    return [
        *rows,
        event(None),
        event("2025-03-16", msisdn="withheld"),
        event("2025-03-16", msisdn=None),
    ]


def churn_scores(rows: list[dict]) -> DataFrame:
    events_df = make_events_df(*rows)
    return churn.predict(events_df, churn.train(events_df, CUTOFF), CUTOFF)


def test_classifier_recovers_known_log_odds_with_constant_feature(spark):
    flag = F.col("id") % 2 == 0
    label = F.col("id") < F.when(flag, 500_000).otherwise(1000)
    training_df = spark.range(1_000_000).select(
        flag.alias("flag"), F.lit(0).alias("constant"), label.alias("label")
    )
    model = classifier.fit(training_df, ["flag", "constant"])
    assert [model.intercept, *model.coefficients] == pytest.approx(
        [-math.log(999), math.log(999), math.log(999)], 0.01
    )


def test_churn_is_predicted_for_exactly_the_active_subscribers(fading_usage):
    def count_events_by_subscriber(first_day: int) -> dict[str, int]:
        start, counts = at(CUTOFF, days=first_day), {}
        for row in fading_usage[:-3]:
            if start <= row["timestamp"] < at(start, days=14):
                counts[row["msisdn"]] = counts.get(row["msisdn"], 0) + 1
        return counts

    scored_df = churn_scores(fading_usage)
    future_counts = count_events_by_subscriber(0)
    expected = sorted(
        (msisdn, count, msisdn not in future_counts)
        for msisdn, count in count_events_by_subscriber(-14).items()
    )
    assert values(scored_df, "msisdn", "recent_events", "churned") == expected
    assert roc_auc(scored_df, "churned", "churn_score") > 0.9


def test_events_after_cutoff_do_not_affect_churn_scores(fading_usage):
    pre_cutoff_rows = [
        row for row in fading_usage if row["timestamp"] and row["timestamp"] < CUTOFF
    ]
    assert_same(
        churn_scores(pre_cutoff_rows).drop("churned"),
        churn_scores(fading_usage).drop("churned"),
    )


def test_insufficient_history_gives_neutral_churn_score():
    assert values(churn_scores([event("2025-03-16")])) == [
        (MSISDN, 1, True, pytest.approx(0.5))
    ]


@pytest.mark.parametrize("hindsight", [True, False])
def test_detects_fraud_bursts_without_target_leakage(hindsight):
    rng, rows, fraud_rows = random.Random(0), [], []
    for subscriber in range(1500):
        start, num_calls = at(CUTOFF, days=rng.uniform(-7, 7)), (
            12 if subscriber % 50 == 0 else rng.choice([1, 2])
        )
        calls = [
            event(at(start, seconds=40 * step), "call", msisdn=f"{subscriber}")
            for step in range(num_calls)
        ]
        rows += calls
        fraud_rows += calls if num_calls > 2 else []
    events_df = make_events_df(
        *rows,
        event(
            "2025-03-18", "unheard of", data_mb=float("nan"), duration_seconds=2**31 - 1
        ),
    )

    def train_model(labelled_rows: list[dict]) -> classifier.Model:
        return fraud.train(
            events_df,
            make_anomalies_df(
                *(make_anomaly(row["event_id"]) for row in labelled_rows)
            ),
            CUTOFF,
            hindsight=hindsight,
        )

    model = train_model([row for row in fraud_rows if row["timestamp"] < CUTOFF])
    assert list(train_model(fraud_rows).coefficients) == pytest.approx(
        list(model.coefficients)
    )
    scored_df = fraud.score(
        fraud.select_scoring_input(events_df), model, hindsight=hindsight
    ).where(F.col("timestamp") >= CUTOFF)
    labelled_df = fraud.with_labels(
        scored_df,
        make_anomalies_df(*(make_anomaly(row["event_id"]) for row in fraud_rows * 2)),
    )
    assert labelled_df.count() == scored_df.count()
    assert roc_auc(labelled_df, "is_fraud", "fraud_score") > 0.9


def test_higher_threshold_flags_fewer_events(spark):
    scored_rows = [
        (0.1, False),
        (0.1, True),
        (0.5, False),
        (0.5, True),
        (0.8, True),
        (0.0, True),
    ]
    labelled_df = spark.createDataFrame(
        scored_rows, "fraud_score double, is_fraud boolean"
    )
    assert values(fraud.evaluate_thresholds(labelled_df, [0.1, 0.8, 0.9])) == [
        (0.1, 5, 3, 0.6, 0.75),
        (0.8, 1, 1, 1.0, 0.25),
        (0.9, 0, 0, None, 0.0),
    ]


def test_models_meet_auc_thresholds_on_sample_data_and_churn_model_is_saved(
    spark, data_dir, tmp_path
):
    churn_df = predictions.churn_prediction(
        spark, data_dir, model_path=str(tmp_path / "churn")
    )
    assert roc_auc(churn_df, "churned", "churn_score") > 0.7
    assert classifier.Model.load(str(tmp_path / "churn")).numFeatures == len(
        churn.FEATURES
    )

    assert (
        roc_auc(predictions.fraud_scoring(spark, data_dir), "is_fraud", "fraud_score")
        > 0.9
    )
    live_scores_df = fraud.with_labels(
        live.stream_fraud_scoring(spark, data_dir), read(spark, data_dir, ANOMALIES)
    )
    assert roc_auc(live_scores_df, "is_fraud", "fraud_score") > 0.85


def test_fraud_features_match_reference_when_daily_slice_is_split(monkeypatch):
    monkeypatch.setattr(fraud, "BY_DAY", SliceConfig(seconds=86_400, piece_rows=1))
    seconds = sorted(random.Random(0).choices(range(0, 90_000, 30), k=2_500))
    rows = [event(at("00:00", seconds=second)) for second in seconds]
    features_df, _ = fraud.build_features(
        fraud.select_scoring_input(make_events_df(*rows)), hindsight=True
    )
    within_window = [
        later - earlier <= 600
        for earlier, later in zip(seconds, seconds[16:], strict=False)
    ]
    expected = zip(
        (row["event_id"] for row in rows),
        [False] * 16 + within_window,
        within_window + [False] * 16,
        strict=True,
    )
    assert values(features_df, "event_id", "follows_16", "precedes_16") == list(
        expected
    )
