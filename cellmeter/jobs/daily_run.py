"""Scheduled daily job: check for metrics, build the daily statistics, validate them and report."""

import datetime as dt
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from cellmeter.functions import clock
from cellmeter.jobs.daily_table import DuplicateKeyError, rebuild_daily_stats
from cellmeter.operators.daily_health import summarize_days
from cellmeter.sources import Table

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class NoMetricsError(RuntimeError):
    """Raised when the minute table has no rows for the requested day."""


class DayReport(NamedTuple):
    """The status of a daily run, with the source row count and counts read back from the daily table."""

    date: dt.date
    status: str
    metric_rows: int
    total_records: int | None = None
    event_types: int | None = None
    regions: int | None = None


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step and the delay between attempts."""

    times: int = 2
    pause_seconds: float = 5 * clock.MINUTE

    def attempt(self, step_name: str, step: Callable[[], Result]) -> Result:
        """Run a step until it succeeds or retries run out. ``DuplicateKeyError`` indicates bad data and is not retried."""
        for _ in range(self.times):
            try:
                return step()
            except DuplicateKeyError:
                raise
            except Exception:
                log.warning(
                    "%s failed; trying again in %g s",
                    step_name,
                    self.pause_seconds,
                    exc_info=True,
                )
                time.sleep(self.pause_seconds)
        return step()


def run_day(
    source: Table,
    target: Table,
    day: clock.DateLike,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> DayReport:
    """Build and validate one day's statistics. Raise ``NoMetricsError`` before writing if there are no metrics."""
    day = clock.as_day(day)
    metric_count = retry_policy.attempt(
        "the check for metrics", lambda: source.read([day]).count()
    )
    if not metric_count:
        raise NoMetricsError(f"{source.layout.name} has no rows for {day}")
    retry_policy.attempt(
        "the build", lambda: rebuild_daily_stats(source, target, [day])
    )
    summary = retry_policy.attempt(
        "the validation",
        lambda: summarize_days(target.read([day])).drop("date").first(),
    )
    if summary is None:
        log.warning("%s has no rows for %s after the build", target.layout.name, day)
    report = DayReport(day, "ok", metric_count, *(summary or (0, 0, 0)))
    log.info("daily run completed: %s", report)
    return report


def run_days(
    source: Table,
    target: Table,
    days: list[clock.DateLike],
    retry_policy: RetryPolicy = RetryPolicy(),
) -> list[DayReport]:
    """Process each distinct day in order. Days without metrics are reported as ``no_data`` and do not stop the run."""
    reports = []
    for day in dict.fromkeys(map(clock.as_day, days)):
        try:
            reports.append(run_day(source, target, day, retry_policy))
        except NoMetricsError as error:
            log.error("daily run failed: %s", error)
            reports.append(DayReport(day, "no_data", 0))
    return reports
