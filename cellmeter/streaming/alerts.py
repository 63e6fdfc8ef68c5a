"""Streaming jobs for alerting and fraud scoring."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellmeter.filesystem import HadoopDirectory
from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null
from cellmeter.models import fraud
from cellmeter.models.classifier import Model
from cellmeter.operators import alerts
from cellmeter.operators.alerts import BurstRule, SpikeRule
from cellmeter.operators.regions import filter_known_regions
from cellmeter.sources import ChangeLogTable, Table
from cellmeter.sources.layouts import RECENT_RUNS
from cellmeter.streaming.carry import StateTable
from cellmeter.streaming.runner import Batch, StreamOptions, start, start_append_stream
from cellmeter.workspace import cached


def start_burst_alerts(
    events: DataFrame,
    target: Table,
    options: StreamOptions,
    rule: BurstRule = BurstRule(),
) -> StreamingQuery:
    """Emit an alert for each closed window in which a subscriber has a burst of one event type."""
    valid_events = events.where(all_not_null("msisdn", "event_type", "timestamp"))
    bursts = options.when_closed(
        valid_events, lambda df: alerts.detect_bursts(df, rule)
    )
    return start_append_stream(bursts, target, options, _with_detected_at)


def start_spike_alerts(
    events: DataFrame,
    target: Table,
    options: StreamOptions,
    rule: SpikeRule = SpikeRule(),
) -> StreamingQuery:
    """Emit an alert for each closed hourly window in which a region's data traffic spikes.

    Windows close in order, so the state only needs the latest ``rule.baseline_hours`` windows per region.
    """
    state = StateTable(
        events.sparkSession,
        options,
        lambda df: _get_latest_n_per_key(
            df, rule.baseline_hours, ["region"], ["hour_start"]
        ),
    )

    def write_alerts(batch: Batch) -> None:
        spikes = alerts.detect_spikes(state.extend(batch), rule)
        batch.append_derived(
            _with_detected_at(spikes.where("is_new"), F.current_timestamp()), target
        )

    target.create()
    data_events = events.where(all_not_null("timestamp", "data_mb"))
    hourly_traffic = options.when_closed(
        data_events,
        lambda df: alerts.aggregate_hourly_traffic(df, "timestamp", "data_mb"),
    )
    return start(hourly_traffic, write_alerts, options)


def start_hop_alerts(
    events: DataFrame,
    regions: DataFrame,
    target: Table,
    options: StreamOptions,
    within_seconds: int = alerts.REGION_HOP_SECONDS,
) -> StreamingQuery:
    """Emit an alert when a subscriber appears in two known regions within ``within_seconds``.

    Events are buffered until their one-minute window closes, so micro-batches arrive in event-time order
    and the state only needs the latest event of each recently active subscriber.
    """

    def get_latest_sightings(df: DataFrame) -> DataFrame:
        max_timestamp = df.agg(F.max("timestamp")).scalar()
        recent_df = df.where(clock.within("timestamp", max_timestamp, within_seconds))
        return _get_latest_n_per_key(
            recent_df, 1, ["msisdn"], ["timestamp", "event_id"]
        )

    state = StateTable(events.sparkSession, options, get_latest_sightings)

    def write_alerts(batch: Batch) -> None:
        hops = alerts.region_hops(state.extend(batch), within_seconds)
        batch.append_derived(
            _with_detected_at(hops.where("is_new"), F.current_timestamp()), target
        )

    target.create()
    sightings = filter_known_regions(
        events.where(all_not_null("msisdn", "timestamp")), regions
    )
    return start(
        options.when_closed(sightings, _buffer_until_minute_closes),
        write_alerts,
        options,
    )


def start_fraud_scoring(
    events: DataFrame,
    train: Callable[[], Model],
    target: Table,
    options: StreamOptions,
    since: clock.TimestampLike,
) -> StreamingQuery:
    """Score events from ``since`` onward as they arrive, using each event and its recent history.

    The first run calls ``train`` for a model without look-ahead features and saves it with the checkpoint. Every run
    loads that model, so a replayed micro-batch gets the same scores. A subscriber's state depends only on
    their own events, and each micro-batch updates state only for the subscribers it contains.
    """
    spark = events.sparkSession
    model = Model.load(
        HadoopDirectory(spark, options.checkpoint).add_once(
            "model", lambda path: train().save(path)
        )
    )
    state = ChangeLogTable(spark, f"{options.checkpoint}/recent-runs", RECENT_RUNS)

    def score_batch(batch: Batch) -> None:
        with cached(
            state.look_up(batch.rows).select(*fraud.RUN_KEY, F.inline("recent"))
        ) as history_df:
            combined_df = batch.rows.withColumn("is_new", F.lit(True)).unionByName(
                history_df, allowMissingColumns=True
            )
            should_emit = F.col("is_new") & (
                F.col("timestamp") >= clock.as_instant(since)
            )
            # Write scores before state: if a replay finds its own events in the state, its scores are already written.
            batch.append_derived(
                fraud.score(combined_df, model, hindsight=False).where(should_emit),
                target,
            )
            state.upsert(_prune_recent_events(combined_df, options.wait_seconds))

    state.create()
    target.create()
    return start(fraud.select_scoring_input(events, since), score_batch, options)


def _prune_recent_events(events: DataFrame, lateness_seconds: int) -> DataFrame:
    """For each run key, collect the ``recent`` events that may fall in the lookback window of a later arrival.

    The model counts at most N preceding events. For each time bucket the size of the lookback window, keeping the
    first and last N events therefore gives the same features as keeping all of them, even for a hot key.
    """
    bucket_cols = [*fraud.RUN_KEY, "stretch"]
    order_cols = ["timestamp", "event_id"]
    n = max(fraud.RUN_LENGTHS)
    df = events.select(
        *fraud.RUN_KEY,
        *order_cols,
        clock.period_index("timestamp", fraud.CONTEXT_WINDOW_SECONDS).alias("stretch"),
    )
    boundary_events = _get_top_n_per_key(
        df, n, bucket_cols, [*map(F.asc, order_cols)]
    ).union(_get_latest_n_per_key(df, n, bucket_cols, order_cols))
    buckets = boundary_events.groupBy(*bucket_cols).agg(
        F.collect_set(F.struct(*order_cols)).alias("recent")
    )
    # Retain the latest bucket, those within the allowed lateness, one more for lookback, and one for clock skew.
    recent_buckets = _get_latest_n_per_key(
        buckets,
        math.ceil(lateness_seconds / fraud.CONTEXT_WINDOW_SECONDS) + 3,
        fraud.RUN_KEY,
        ["stretch"],
    )
    return recent_buckets.groupBy(*fraud.RUN_KEY).agg(
        F.flatten(F.collect_list("recent")).alias("recent")
    )


def _with_detected_at(found: DataFrame, now: Column) -> DataFrame:
    return found.withColumn("detected_at", now)


def _buffer_until_minute_closes(sightings: DataFrame) -> DataFrame:
    """Emit each event once its one-minute window closes. State is keyed by event to avoid skew from hot MSISDNs."""
    minute_window = F.window("timestamp", clock.format_interval(clock.MINUTE))
    grouped = sightings.groupBy(
        minute_window,
        "event_id",
        "msisdn",
        "region",
        F.unix_micros("timestamp").alias("micros"),
    )
    return grouped.count().select(
        "event_id", "msisdn", F.timestamp_micros("micros").alias("timestamp"), "region"
    )


def _get_latest_n_per_key(
    df: DataFrame, n: int, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    return _get_top_n_per_key(df, n, key_cols, [*map(F.desc, order_cols)])


def _get_top_n_per_key(
    df: DataFrame, n: int, key_cols: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark also applies this limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return (
        df.withColumn("position", row_number)
        .where(F.col("position") <= n)
        .drop("position")
    )
