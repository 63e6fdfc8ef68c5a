import shutil

import pytest
from pyspark.errors import AnalysisException

from cellmeter.sources import ParquetTable
from cellmeter.sources.layouts import EVENTS, METRICS
from tests.builders import (
    DAY,
    NEXT_DAY,
    at,
    list_data_files,
    event,
    make_events_df,
    make_metric,
    make_metrics_df,
    write_table,
)
from tests.compare import get_physical_plan, values


@pytest.fixture
def table(spark, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path / "minutes"), METRICS)


def test_reading_missing_table_raises(table):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read([DAY])


def test_read_by_day_prunes_partitions(table):
    table.append(make_metrics_df(make_metric(), make_metric("2025-03-02")))
    assert [f"day={DAY}" in file for file in table.read([DAY]).inputFiles()] == [True]


def test_read_span_prunes_partitions(table):
    table.append(
        make_metrics_df(*(make_metric(at("10:00", days=day)) for day in range(5)))
    )
    assert len(table.read_span(since=at("11:00", days=3)).inputFiles()) == 2
    assert len(table.read_span(NEXT_DAY, "2025-03-04").inputFiles()) == 2


def test_crash_during_partition_swap_loses_no_rows(table, tmp_path, monkeypatch):
    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "minutes" / f"day={DAY}")
        raise OSError("machine lost")

    table.append(
        make_metrics_df(
            make_metric("10:00", 1),
            make_metric("11:00", 2),
            make_metric("2025-03-02", 3),
        )
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr("cellmeter.sources.parquet.replacing", delete_partition_and_fail)
        table.upsert(make_metrics_df(make_metric("10:00", 10)))
    assert values(table.read(), "event_count") == [(2,), (3,), (10,)]
    assert values(table.read([DAY]), "event_count") == [(2,), (10,)]

    table.append(make_metrics_df(make_metric("12:00", 4)))
    assert values(table.spark.read.parquet(table.path), "event_count") == [
        (2,),
        (3,),
        (4,),
        (10,),
    ]


def test_missing_key_lookup_uses_broadcast_join_to_avoid_shuffle(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    events_table = ParquetTable(spark, str(tmp_path), EVENTS)
    events_table.append(make_events_df(event(event_id="a")))
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(
        events_table.missing(make_events_df(event(event_id="a"), event(event_id="b")))
    )


def test_stream_keeps_only_latest_batch_marker(table, tmp_path):
    for batch_id in (0, 1, 2):
        table.append_batch(make_metrics_df(make_metric()), f"stream-{batch_id}", 1)
    assert [
        marker.name for marker in (tmp_path / "minutes" / "_batches").glob("*/*")
    ] == ["2"]


def test_table_is_readable_as_plain_parquet_after_mixed_writes(spark, table):
    table.append_batch(
        make_metrics_df(make_metric(), make_metric("2025-03-02")), "stream-0", 2
    )
    table.upsert(make_metrics_df(make_metric("11:00")))
    table.append(make_metrics_df(make_metric("2025-03-02T11:00")))
    assert values(spark.read.parquet(table.path), "day") == [
        (DAY,),
        (DAY,),
        (NEXT_DAY,),
        (NEXT_DAY,),
    ]


def test_replay_completes_partial_batch_without_rewriting_files(table):
    rows = [make_metric(), make_metric("2025-03-02")]
    table.append_batch(make_metrics_df(rows[0]), "stream-0", 2)
    files_before = list_data_files(table.path)
    table.append_batch(make_metrics_df(*rows), "stream-0", 2)
    assert values(table.read(), "id") == [(row["id"],) for row in rows]
    assert files_before < list_data_files(table.path)


def test_stale_files_from_aborted_append_are_not_committed(table, tmp_path):
    table.append(make_metrics_df(make_metric()))
    stale_task_dir = (
        tmp_path
        / "minutes"
        / "_temporary"
        / "0"
        / "task_0_0001_m_000000"
        / f"day={DAY}"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(*list_data_files(table.path), stale_task_dir / "part-stale.parquet")
    table.append(make_metrics_df(make_metric("11:00")))
    assert table.read().count() == 2


def test_externally_written_files_can_be_read_but_not_overwritten(spark, tmp_path):
    table = ParquetTable(
        spark,
        write_table(tmp_path, METRICS, [make_metric(), make_metric("2025-03-02")]),
        METRICS,
    )
    assert table.read([DAY]).count() == 1
    with pytest.raises(ValueError, match="copy it to a new table"):
        table.replace_parts(make_metrics_df(make_metric()))
