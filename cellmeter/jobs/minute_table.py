"""Maintenance jobs for the per-minute metrics table."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.operators import decoding, windows
from cellmeter.sources import Table


def recompute_windows(
    messages: DataFrame, target: Table, since: clock.TimestampLike | None = None
) -> dt.datetime:
    """Recompute and upsert the windows covered by the messages, including late-arriving ones.

    Each window is rebuilt from these messages only. Windows that start before ``since`` are skipped, so they are not
    overwritten when the topic retains only their late events. Returns the ``processed_at`` of the new rows.
    """
    processed_at = clock.now()
    totals = windows.tumbling_totals(
        decoding.decode_timestamped_events(messages, windows.AGGREGATION_FIELDS)
    )
    if since is not None:
        totals = totals.where(F.col("window_start") >= clock.as_instant(since))
    target.upsert(windows.stamped(totals, F.lit(processed_at)))
    return processed_at


def compact(metrics: DataFrame, target: Table) -> None:
    """Write complete days of per-minute metrics to ``target``, dropping duplicates from replayed batches."""
    target.create()
    target.replace_parts(windows.deduplicate_metrics(metrics))
