"""Build the daily statistics table from minute metrics."""

import datetime as dt
import logging
from collections.abc import Iterable

from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.operators import daily, daily_health
from cellmeter.sources import Table
from cellmeter.workspace import cached

log = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """Raised when new rows would violate the daily table's unique key, e.g. if a real region is named ALL."""


def rebuild_daily_stats(
    source: Table, target: Table, days: Iterable[clock.DateLike] | None = None
) -> int:
    """Recompute and overwrite statistics for the given days (default: all) and return the number of rows written.

    Days without metrics are left unchanged.
    """
    days = None if days is None else [clock.as_day(day) for day in days]
    # Capture the timestamp before reading so a later backfill treats concurrently written metrics as newer.
    created_at = F.lit(clock.now())
    with cached(
        daily.stamped(daily.daily_stats(source.read(days)), created_at)
    ) as stats_df:
        row_count, duplicate_key = daily_health.check_key_uniqueness(stats_df).first()
        if not row_count:
            log.warning("no metrics to build from; %s is unchanged", target.layout.name)
            return 0
        if duplicate_key:
            raise DuplicateKeyError(
                f"nothing was written, because a key repeats: {duplicate_key}"
            )
        target.replace_parts(stats_df)
    log.info("wrote %d rows to %s", row_count, target.layout.name)
    return row_count


def backfill_daily_stats(source: Table, target: Table) -> dict[dt.date, str]:
    """Rebuild only the days that are missing or older than their metrics, and return the action taken per day."""
    target.create()
    actions = dict(
        daily_health.plan_catch_up_actions(target.read(), source.read()).collect()
    )
    if days_to_rebuild := [
        day for day, action in actions.items() if action != daily_health.KEPT
    ]:
        rebuild_daily_stats(source, target, days_to_rebuild)
    log.info("rebuilt %d of %d days", len(days_to_rebuild), len(actions))
    return actions
