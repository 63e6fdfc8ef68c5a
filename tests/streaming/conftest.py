from collections.abc import Callable, Iterable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellmeter.sources import Layout, ParquetTable, Table, open_table
from cellmeter.streaming.metrics import start_daily_totals
from cellmeter.streaming.runner import StreamOptions
from tests.builders import write_table


class StreamingJobRunner:
    """Restart a streaming job from its checkpoint for each set of input rows and process all available data."""

    def __init__(
        self,
        base_dir: Path,
        start: Callable[..., StreamingQuery],
        source: Layout,
        target: Layout,
    ):
        self._folder, self._start = base_dir, start
        self.target = open_table(
            SparkSession.active(), str(base_dir / "target"), target
        )
        self.source = ParquetTable(
            self.target.spark, str(base_dir / f"{source.name}.parquet"), source
        )
        self.options = StreamOptions(str(base_dir / "checkpoint"), every_seconds=None)

    def start(
        self, rows: Iterable[dict] = (), target: Table | None = None
    ) -> StreamingQuery:
        write_table(self._folder, self.source.layout, rows)
        source = (
            self.source if self._start is start_daily_totals else self.source.stream()
        )
        return self._start(source, target or self.target, self.options)

    def deliver(self, rows: Iterable[dict] = (), target: Table | None = None) -> None:
        self.start(rows, target).awaitTermination()


@pytest.fixture
def live_job(tmp_path_factory, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return lambda *job_args: StreamingJobRunner(
        tmp_path_factory.mktemp("stream"), *job_args
    )
