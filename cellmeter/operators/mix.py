"""Compare the observed traffic distribution with the expected one."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null
from cellmeter.functions.measures import sum_or_zero
from cellmeter.operators.literals import create_literal_df
from cellmeter.schemas import ACTIVATION, CALL, DATA_SESSION, RECHARGE, SMS


class TimeBand(NamedTuple):
    """A range of local hours and its expected load relative to a normal hour."""

    hours: range
    multiplier: float


# The expected percentage of each event type.
TYPE_WEIGHTS = {CALL: 20, SMS: 15, DATA_SESSION: 50, RECHARGE: 10, ACTIVATION: 5}

# The expected load profile by local time of day. All other hours are normal, with multiplier 1.
BANDS = {
    "night": TimeBand(range(0, 6), 0.3),
    "morning": TimeBand(range(8, 10), 1.5),
    "lunch": TimeBand(range(12, 14), 1.3),
    "evening": TimeBand(range(18, 22), 2.0),
}
NORMAL_BAND = "normal"
BAND_OF_HOUR = [
    next((name for name, band in BANDS.items() if hour in band.hours), NORMAL_BAND)
    for hour in range(24)
]


def compute_type_mix(
    events: DataFrame, weights: Mapping[str, float] = TYPE_WEIGHTS
) -> DataFrame:
    """Compute the observed and expected share of every event type in ``events`` or ``weights``."""
    expected = create_literal_df(
        events.sparkSession, weights.items(), "event_type string, weight double"
    )
    return compare_shares(events, expected, "event_type")


def compute_band_profile(
    events: DataFrame, offset_hours: float = clock.LOCAL_OFFSET_HOURS
) -> DataFrame:
    """Compute the observed and expected share of events in each local time band."""
    multipliers = {name: band.multiplier for name, band in BANDS.items()} | {
        NORMAL_BAND: 1.0
    }
    bands = create_literal_df(
        events.sparkSession,
        [
            (name, BAND_OF_HOUR.count(name), multiplier)
            for name, multiplier in multipliers.items()
        ],
        "band string, hours int, multiplier double",
    )
    band = F.lit(BAND_OF_HOUR)[clock.local_hour("timestamp", offset_hours)]
    event_bands = events.where(all_not_null("timestamp")).select(band.alias("band"))
    expected = bands.withColumn("weight", F.col("hours") * F.col("multiplier"))
    return compare_shares(event_bands, expected, "band").drop("difference")


def compare_shares(events: DataFrame, expected: DataFrame, group_col: str) -> DataFrame:
    """Compare each ``group_col`` value's share of events with its share of the ``weight`` in ``expected``.

    A value missing from one side counts as 0 there. Any extra columns in ``expected`` are passed through.
    """
    extra_cols = [
        name for name in expected.columns if name not in (group_col, "weight")
    ]
    counts = events.groupBy(group_col).agg(F.count("*").alias("events"))
    combined = (
        counts.unionByName(expected, allowMissingColumns=True)
        .groupBy(group_col)
        .agg(
            *(F.max(name).alias(name) for name in extra_cols),
            sum_or_zero("events").alias("events"),
            sum_or_zero("weight").alias("weight"),
        )
    )
    observed_share = F.try_divide("events", counts.agg(F.sum("events")).scalar())
    expected_share = F.coalesce(
        F.try_divide("weight", expected.agg(F.sum("weight")).scalar()), F.lit(0.0)
    )
    return combined.select(
        group_col,
        *extra_cols,
        "events",
        observed_share.alias("observed_share"),
        expected_share.alias("expected_share"),
    ).withColumn("difference", F.col("observed_share") - F.col("expected_share"))
