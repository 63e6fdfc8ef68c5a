import datetime as dt

import pyarrow.parquet as pq
import pytest

from cellmeter.jobs import retention
from cellmeter.sources import table_in
from cellmeter.sources.layouts import EVENTS, EXPIRED_TOTALS
from tests.builders import (
    DAY,
    NEXT_DAY,
    at,
    make_anomaly,
    make_anomalies_df,
    list_data_files,
    event,
    make_events_df,
)
from tests.compare import assert_same, values
from tests.database import create_database

CUTOFF = dt.date(2025, 3, 3)
RETAINED_EVENTS = [
    event("2025-03-02", event_id="held", amount=1.0),
    event("2025-03-03"),
    event(None),
]
EXPIRING_EVENTS = [
    event("10:00", amount=2.0),
    event("2025-03-02", amount=4.0),
    event(None, amount=8.0, created_at=at("12:00")),
]
EXPECTED_OUTCOMES = [
    (None, "kept", 1, None),
    (DAY, "expired", 2, 10.0),
    (NEXT_DAY, "expired", 1, 4.0),
    (NEXT_DAY, "held", 1, 1.0),
    (CUTOFF, "kept", 1, None),
]


class RetentionJob:
    def __init__(self, spark, location: str, journal: str):
        self.store, self.summary = (
            table_in(spark, location, layout) for layout in (EVENTS, EXPIRED_TOTALS)
        )
        self.store.append(make_events_df(*RETAINED_EVENTS, *EXPIRING_EVENTS))
        self._journal = journal

    def run(self, cutoff: dt.date = CUTOFF) -> list[tuple]:
        retention.expire(
            self.store,
            make_anomalies_df(
                make_anomaly("held"), make_anomaly("held"), make_anomaly(None)
            ),
            self.summary,
            cutoff,
            self._journal,
        )
        report_df = retention.build_retention_report(
            self.store.read(), self.summary.read(), cutoff
        )
        return values(report_df, "date", "outcome", "events", "total_amount")


@pytest.fixture(params=["parquet", "jdbc"])
def job(request, spark, tmp_path) -> RetentionJob:
    return RetentionJob(
        spark,
        create_database() if request.param == "jdbc" else str(tmp_path),
        str(tmp_path / "journal"),
    )


def test_incremental_and_repeated_runs_match_single_run_and_purge_expired_events(
    job, tmp_path
):
    job.run(NEXT_DAY)
    assert job.run() == job.run() == EXPECTED_OUTCOMES
    assert_same(job.store.read(), make_events_df(*RETAINED_EVENTS))
    ids_on_disk = {
        row.get("event_id")
        for file in list_data_files(tmp_path)
        for row in pq.ParquetFile(file).read().to_pylist()
    }
    assert ids_on_disk.isdisjoint(row["event_id"] for row in EXPIRING_EVENTS)


def test_rerun_recovers_from_partial_delete(job, monkeypatch):
    def fail_after_partial_delete(df, original_delete=job.store.delete):
        original_delete(df.where("timestamp is not null"))
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(job.store, "delete", fail_after_partial_delete)
        job.run()
    assert job.run() == EXPECTED_OUTCOMES


def test_late_event_is_added_to_expired_day_totals(job):
    job.run()
    job.store.append(make_events_df(event("11:00", amount=16.0)))
    assert job.run()[1] == (DAY, "expired", 3, 26.0)
