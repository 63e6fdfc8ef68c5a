"""Start and stop streaming queries and write their micro-batches to tables."""

import logging
import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions import clock
from cellmeter.sources import Table
from cellmeter.workspace import cached, settings

log = logging.getLogger(__name__)

TRIGGER_SECONDS = 30
WATERMARK_DELAY_SECONDS = 2 * clock.MINUTE
PREVIEW_ROWS = 5
STOP_TIMEOUT_SECONDS = 20

# Spark's initial watermark is 1970, but an unset clock may report earlier times. This shifts even year 1 past it.
EVENT_TIME_LEAD_SECONDS = 720_000 * clock.DAY

# Adds the columns that depend on the write time to a DataFrame.
TimestampFn = Callable[[DataFrame, Column], DataFrame]

# Default streaming configuration. Values set on the session take precedence.
STREAMING_CONF = {
    # Keep state on executor disks rather than on the heap, and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle, so a high-volume subscriber shuffles sessions instead of individual events.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # A batch is only cached until it is written, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    ``checkpoint`` is a durable directory dedicated to this query. ``every_seconds`` is the trigger interval; None
    processes the available data and stops. ``wait_seconds`` is the event-time watermark delay for late events.
    ``preview`` logs the first rows of each write.
    """

    checkpoint: str
    every_seconds: int | None = TRIGGER_SECONDS
    wait_seconds: int = WATERMARK_DELAY_SECONDS
    preview: bool = False

    def when_closed(
        self, events_df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply an event-time window aggregation that emits each window once the watermark passes it."""
        shifted_df = events_df.withColumn(
            "timestamp", clock.add_seconds("timestamp", EVENT_TIME_LEAD_SECONDS)
        )
        agg_df = aggregate_fn(
            shifted_df.withWatermark(
                "timestamp", clock.format_interval(self.wait_seconds)
            )
        )
        timestamp_cols = [name for name, dtype in agg_df.dtypes if dtype == "timestamp"]
        return agg_df.withColumns(
            {
                name: clock.add_seconds(name, -EVENT_TIME_LEAD_SECONDS)
                for name in timestamp_cols
            }
        )


@dataclass(frozen=True)
class Batch:
    """A single micro-batch. Its ``name`` is stable across replays and unique across streams."""

    rows: DataFrame
    size: int
    number: int
    name: str
    preview: bool

    def append_to(self, target: Table) -> None:
        """Append the batch to a table, using the batch name as the idempotency key."""
        if self.size:
            target.append_batch(self.rows, self.name, self.size)
        self._report(target)

    def append_derived(self, derived_df: DataFrame, target: Table) -> None:
        """Append a DataFrame derived from this batch to a table, under this batch's name."""
        with cached(derived_df):
            replace(self, rows=derived_df, size=derived_df.count()).append_to(target)

    def stamped(self, timestamp_fn: TimestampFn) -> "Batch":
        """Return the batch with the current time added. On replay, Spark would reuse the first attempt's timestamp."""
        return replace(self, rows=timestamp_fn(self.rows, F.lit(clock.now())))

    def upsert_derived(self, derived_df: DataFrame, target: Table) -> None:
        """Upsert a DataFrame derived from this batch into a table."""
        with cached(derived_df):
            replace(self, rows=derived_df, size=derived_df.count()).upsert_into(target)

    def upsert_into(self, target: Table) -> None:
        """Upsert the batch into a table."""
        target.upsert(self.rows)
        self._report(target)

    def _report(self, target: Table) -> None:
        log.info(
            "batch %d: wrote %d rows to %s", self.number, self.size, target.layout.name
        )
        for row in self.rows.take(PREVIEW_ROWS) if self.preview else ():
            log.info("batch %d: %s", self.number, row)


def start(
    df: DataFrame,
    batch_handler: Callable[[Batch], None],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``batch_handler`` on each non-empty batch. If it raises, the query fails and a restart replays the batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so batches from a new checkpoint are not treated as replays.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        # The extra column also works around a Spark 4.1 failure when caching a sorted batch directly.
        with cached(
            batch_df.withColumn("batch_number", F.lit(batch_id).cast("long"))
        ) as cached_df:
            if row_count := cached_df.count():
                batch_handler(
                    Batch(
                        cached_df,
                        row_count,
                        batch_id,
                        f"{query_id}-{batch_id}",
                        options.preview,
                    )
                )
            else:
                log.info("batch %d: nothing to write", batch_id)

    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", options.checkpoint
    )
    if options.every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=clock.format_interval(options.every_seconds)
        )
    # A query copies the session configuration at startup, so the overrides are only needed while it starts.
    spark = df.sparkSession
    with settings(
        spark,
        {key: spark.conf.get(key, default) for key, default in STREAMING_CONF.items()},
    ):
        return writer.foreachBatch(process_batch).start()


def start_append_stream(
    df: DataFrame,
    target: Table,
    options: StreamOptions,
    timestamp_fn: TimestampFn = lambda df, now: df,
) -> StreamingQuery:
    """Append each row of a stream to a table once it is final."""
    target.create()
    return start(
        df, lambda batch: batch.stamped(timestamp_fn).append_to(target), options
    )


def start_upsert_stream(
    df: DataFrame, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Upsert a running aggregation into a table. Rows hold totals rather than deltas, so replays are idempotent."""
    target.create()
    return start(df, lambda batch: batch.upsert_into(target), options, "update")


def run_until_stopped(query: StreamingQuery) -> None:
    """Block the main thread until the query terminates, stopping it gracefully on SIGINT or SIGTERM.

    Logs a warning for each batch that drops late rows.
    """
    terminated, logged_counts = False, {}
    with _trap_stop_signals() as stop_requested:
        while not terminated and not stop_requested.is_set():
            terminated = query.awaitTermination(timeout=1)
            late_counts = get_late_row_counts(query)
            for batch_id in sorted(late_counts.keys() - logged_counts.keys()):
                log.warning(
                    "batch %d: dropped %d late rows", batch_id, late_counts[batch_id]
                )
            logged_counts = late_counts
    if not terminated:
        log.info("stopping; the next run goes on from the checkpoint")
        stop_between_batches(query)


def stop_between_batches(
    query: StreamingQuery, timeout_seconds: float = STOP_TIMEOUT_SECONDS
) -> None:
    """Stop a query after its current batch. On timeout, the batch is interrupted and replayed on restart."""
    deadline = time.monotonic() + timeout_seconds
    last_id = _get_last_batch_id(query)
    while (
        query.status["isTriggerActive"]
        and _get_last_batch_id(query) == last_id
        and time.monotonic() < deadline
    ):
        time.sleep(0.01)
    query.stop()


def get_late_row_counts(query: StreamingQuery) -> dict[int, int]:
    """Return non-zero counts of dropped late rows by recent batch ID. Events pre-aggregated by a task count as one."""
    dropped_counts = {
        progress.batchId: sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        for progress in query.recentProgress
    }
    return {batch_id: count for batch_id, count in dropped_counts.items() if count}


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress.batchId if progress else None


@contextmanager
def _trap_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that SIGINT or SIGTERM sets instead of terminating the process."""
    stop_event = threading.Event()
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)
