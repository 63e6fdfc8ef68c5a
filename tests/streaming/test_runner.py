import logging
import os
import signal
import time
from dataclasses import replace

import pytest

from cellmeter.sources.layouts import MESSAGES, METRICS
from cellmeter.streaming import metrics, runner
from tests.builders import at, event, message


@pytest.fixture
def job(live_job):
    return live_job(metrics.start_minute_metrics, MESSAGES, METRICS)


def test_each_batch_logs_row_count_preview_and_dropped_late_rows(job, caplog):
    job.options = replace(job.options, preview=True)
    with caplog.at_level(logging.INFO, "cellmeter"):
        job.deliver(message(event(at("10:00", minutes=minute))) for minute in range(10))
        runner.run_until_stopped(job.start([message(event("09:00"))]))
    assert "batch 0: nothing to write" in caplog.text
    assert "batch 1: wrote 7 rows" in caplog.text
    assert caplog.text.count("window_start=") == 5
    assert caplog.text.count("batch 2: dropped 1 late rows") == 1


def test_sigint_stops_after_current_batch_and_restores_handler(live_job):
    row_counts = []

    def write_slowly(batch: runner.Batch) -> None:
        while signal.getsignal(signal.SIGINT) is original_handler:
            time.sleep(0.01)
        os.kill(os.getpid(), signal.SIGINT)
        time.sleep(2)
        row_counts.append(batch.rows.count())

    job = live_job(
        lambda stream, _, options: runner.start(stream, write_slowly, options),
        MESSAGES,
        METRICS,
    )
    job.options = replace(job.options, every_seconds=runner.TRIGGER_SECONDS)
    original_handler = signal.getsignal(signal.SIGINT)
    query = job.start([message(event())])
    runner.run_until_stopped(query)
    assert (query.isActive, query.lastProgress.batchId, row_counts) == (False, 0, [1])
    assert signal.getsignal(signal.SIGINT) is original_handler


def test_batch_name_includes_query_id(live_job):
    batches = []
    job = live_job(
        lambda stream, _, options: runner.start(stream, batches.append, options),
        MESSAGES,
        METRICS,
    )
    query = job.start([message(event())])
    query.awaitTermination()
    assert [batch.name for batch in batches] == [f"{query.id}-0"]


def test_stream_config_is_applied_without_modifying_session(spark, job):
    original_conf = spark.conf.getAll
    query = job.start([message(event())])
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert spark.conf.getAll == original_conf
