import pyarrow.parquet as pq
import pytest

from cellmeter.filesystem import AtomicCounter
from cellmeter.sources import ChangeLogTable
from cellmeter.sources.layouts import SUBSCRIBER_STATES
from tests.builders import list_data_files, make_df
from tests.compare import values


def make_subscriber_states(msisdns, event_count: int):
    return make_df(
        SUBSCRIBER_STATES.schema,
        ({"msisdn": f"{msisdn}", "events": event_count} for msisdn in msisdns),
    )


@pytest.fixture
def table(spark, tmp_path) -> ChangeLogTable:
    return ChangeLogTable(spark, str(tmp_path), SUBSCRIBER_STATES, compact_every=3)


def test_upsert_writes_only_changed_rows(table):
    table.upsert(make_subscriber_states(range(20_000), 1))
    files_before = list_data_files(table.path)
    table.upsert(make_subscriber_states(range(100), 2))
    assert files_before <= list_data_files(table.path)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(table.path) - files_before
        )
        == 100
    )
    assert values(table.read().groupBy("events").count()) == [(1, 19_900), (2, 100)]
    assert values(
        table.look_up(make_subscriber_states([99, 100, -1], 0)), "msisdn", "events"
    ) == [("100", 1), ("99", 2)]


def test_uncommitted_versions_are_ignored_and_compaction_bounds_directory_count(
    table, tmp_path, monkeypatch
):
    expected = {}
    for version in range(8):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(AtomicCounter, "write", lambda *_: 1 / 0)
            table.upsert(make_subscriber_states([version, "never"], -1))
        assert dict(values(table.read(), "msisdn", "events")) == expected
        table.upsert(make_subscriber_states([version, version + 1], version))
        expected |= {f"{version}": version, f"{version + 1}": version}
    assert dict(values(table.read(), "msisdn", "events")) == expected
    assert len({file.parent for file in list_data_files(tmp_path)}) == 4
