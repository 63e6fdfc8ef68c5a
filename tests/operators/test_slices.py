import collections
import itertools
import random

import pytest
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.operators.slices import (
    SliceConfig,
    assign_slices,
    with_close_predecessor,
    with_neighbours,
)
from tests.builders import at, event, make_events_df
from tests.compare import get_physical_plan, values

SLICINGS = [
    SliceConfig(),
    SliceConfig(seconds=7),
    SliceConfig(piece_rows=1),
    SliceConfig(seconds=600, piece_rows=1),
]


@pytest.fixture(scope="module")
def histories() -> dict[str | None, list[dict]]:
    """Return sorted events for three MSISDN keys; a third share one timestamp just before an hour boundary."""
    rng = random.Random(0)
    events_by_msisdn = collections.defaultdict(list)
    times = [at("10:30", seconds=rng.randrange(14_400) / 2) for _ in range(800)] + [
        at("10:59:59.5")
    ] * 400
    for time in sorted(times):
        msisdn = rng.choice(["a", "a", "a", "b", None])
        events_by_msisdn[msisdn].append(event(time, msisdn=msisdn))
    return events_by_msisdn


@pytest.mark.parametrize("slicing", SLICINGS)
def test_neighbours_match_sorted_history(histories, slicing):
    def build_neighbour_columns(window):
        is_close_before = clock.within(
            F.lag("timestamp", 3).over(window), "timestamp", 40
        )
        is_close_after = clock.within(
            "timestamp", F.lead("timestamp", 2).over(window), 20
        )
        return {
            "third_before": F.when(is_close_before, F.lag("event_id", 3).over(window)),
            "second_after": F.when(is_close_after, F.lead("event_id", 2).over(window)),
        }

    def get_neighbour_id(
        history: list[dict], index: int, offset: int, max_gap_seconds: int
    ) -> str | None:
        if not 0 <= index + offset < len(history):
            return None
        gap = history[index + offset]["timestamp"] - history[index]["timestamp"]
        return (
            history[index + offset]["event_id"]
            if abs(gap.total_seconds()) <= max_gap_seconds
            else None
        )

    events_df = make_events_df(*itertools.chain(*histories.values()))
    result_df = with_neighbours(
        events_df,
        ["msisdn"],
        build_neighbour_columns,
        rows=3,
        seconds_back=40,
        seconds_ahead=20,
        slicing=slicing,
    )
    assert result_df.columns == [*events_df.columns, "third_before", "second_after"]
    assert values(result_df, "event_id", "third_before", "second_after") == sorted(
        (
            row["event_id"],
            get_neighbour_id(history, index, -3, 40),
            get_neighbour_id(history, index, 2, 20),
        )
        for history in histories.values()
        for index, row in enumerate(history)
    )


def test_predecessor_gap_has_microsecond_precision():
    events_df = make_events_df(
        event("10:59:50"), event("11:00:20"), event("11:00:50.000001")
    )
    assert values(with_close_predecessor(events_df, [], 30), "previous_timestamp") == [
        (at("10:59:50"),)
    ]


def test_skewed_slice_of_duplicates_is_split_into_ordered_pieces():
    skewed_df = make_events_df(*(event("10:00") for _ in range(20_000)), event("12:00"))
    assignments = values(
        assign_slices(skewed_df, ["msisdn"], SliceConfig(piece_rows=100)),
        "event_id",
        "is_crowded",
        "piece",
    )
    piece_ids = [piece_id for _, is_skewed, piece_id in assignments if is_skewed]
    assert len(piece_ids) == 20_000 and piece_ids == sorted(piece_ids)
    assert max(collections.Counter(piece_ids).values()) < 20_000 / 8


def test_plan_without_skew_has_one_shuffle_and_no_join():
    plan = get_physical_plan(
        with_close_predecessor(make_events_df(event(), event()), ["region"], 30)
    )
    assert plan.count(") Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    ("slicing", "passes"), [(SliceConfig(), 2), (SliceConfig(piece_rows=1), 3)]
)
def test_input_is_scanned_twice_without_skew_and_three_times_with_skew(
    spark, slicing, passes
):
    events_df = make_events_df(*(event() for _ in range(500)))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert (
        with_close_predecessor(
            events_df.mapInArrow(count_rows, events_df.schema), [], 30, slicing
        ).count()
        == 499
    )
    assert rows_read.value == passes * 500
