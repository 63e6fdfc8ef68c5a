import datetime as dt

import pytest

from cellmeter.jobs.warehouse import DanglingReferenceError, Warehouse
from cellmeter.schemas import EVENT_FACT
from tests.builders import event, make_events_df, make_df
from tests.compare import values
from tests.database import create_database

WEEKS = [dt.date(2025, 3, 3) + dt.timedelta(weeks=week) for week in range(5)]


def weekly_region_events(week: int, *regions: str | None) -> list[dict]:
    return [event(f"{WEEKS[week]}", region=region, amount=1.0) for region in regions]


UNVERSIONED_EVENTS = [event(None), event(msisdn=None)]
FIRST_RUN_EVENTS = [
    *weekly_region_events(1, "B", "A"),
    *weekly_region_events(2, "B"),
    *weekly_region_events(3, "A", None, None),
    *weekly_region_events(4, None),
    *UNVERSIONED_EVENTS,
]
LATE_EVENTS = [*weekly_region_events(0, "A"), *weekly_region_events(2, "A")]
MERGED_VERSIONS = [(WEEKS[0], WEEKS[4], "A", 8), (WEEKS[4], None, None, 1)]


def history(warehouse: Warehouse) -> list[tuple]:
    return values(
        warehouse.usage_by_version(), "valid_from", "valid_to", "home_region", "events"
    )


@pytest.mark.parametrize("in_database", [False, True])
def test_late_events_shift_and_merge_versions_and_rekey_facts(
    spark, tmp_path, in_database
):
    warehouse = Warehouse.at(spark, create_database() if in_database else str(tmp_path))
    warehouse.load(make_events_df(*FIRST_RUN_EVENTS))
    assert history(warehouse) == [
        (*WEEKS[1:3], "A", 2),
        (*WEEKS[2:4], "B", 1),
        (*WEEKS[3:5], "A", 3),
        MERGED_VERSIONS[1],
    ]
    warehouse.load(make_events_df(*LATE_EVENTS, *FIRST_RUN_EVENTS))
    assert history(warehouse) == MERGED_VERSIONS
    assert values(warehouse.facts.read().groupBy("valid_from").count()) == [
        (None, 2),
        (WEEKS[0], 8),
        (WEEKS[4], 1),
    ]


def test_load_can_be_retried_after_failure_at_each_step(spark, tmp_path, monkeypatch):
    warehouse = Warehouse.at(spark, str(tmp_path))
    warehouse.load(make_events_df(*FIRST_RUN_EVENTS))
    for table, method in (
        (warehouse.versions, "upsert"),
        (warehouse.facts, "upsert"),
        (warehouse.facts, "append"),
    ):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(table, method, lambda df: 1 / 0)
            warehouse.load(make_events_df(*LATE_EVENTS))
    warehouse.load(make_events_df(*LATE_EVENTS))
    assert history(warehouse) == MERGED_VERSIONS


def test_validate_raises_on_dangling_version_reference(spark, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path))
    warehouse.versions.create()
    warehouse.facts.append(make_df(EVENT_FACT, [event(valid_from=WEEKS[0])]))
    with pytest.raises(DanglingReferenceError):
        warehouse.validate()
