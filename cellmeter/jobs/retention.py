"""Data retention: roll up expired usage records into daily totals without subscriber identifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.filesystem import WriteAheadLog
from cellmeter.functions import clock
from cellmeter.operators.windows import TOTAL_COLUMNS
from cellmeter.schemas import EXPIRED_TOTALS
from cellmeter.sources import Table
from cellmeter.workspace import scratch

GROUP_KEY = ("date", "event_type", "region")


def expire(
    store: Table, cases: DataFrame, summary: Table, cutoff: clock.DateLike, wal_dir: str
) -> None:
    """Delete events older than ``cutoff`` that no case references, and append their totals to ``summary``.

    Totals and ids go to the write-ahead log before either table changes. Each run first recovers any interrupted
    run from the log rather than from the partially deleted store, so every event is counted exactly once.
    """
    spark, cutoff = store.spark, clock.as_day(cutoff)

    def prepare_entry(entry_path: str) -> None:
        timestamped = store.read_span(until=cutoff)
        candidates = timestamped.unionByName(store.read([None])).where(
            _retention_date() < clock.day_literal(cutoff)
        )
        with scratch(spark, "expired-events") as stage:
            expired = stage(
                candidates.drop("msisdn").join(
                    _get_referenced_event_ids(cases), "event_id", "left_anti"
                )
            )
            expired.select("event_id", "timestamp").write.parquet(f"{entry_path}/ids")
            _aggregate_totals(expired, *GROUP_KEY).write.parquet(f"{entry_path}/totals")

    def apply_entry(entry_path: str) -> None:
        totals = spark.read.schema(EXPIRED_TOTALS).parquet(f"{entry_path}/totals")
        summary.append_batch(
            totals, f"{WriteAheadLog.id_of(entry_path)}-0", totals.count()
        )
        store.delete(spark.read.parquet(f"{entry_path}/ids"))

    summary.create()
    WriteAheadLog(spark, wal_dir).run(prepare_entry, apply_entry)


def build_retention_report(
    remaining: DataFrame, summary: DataFrame, cutoff: clock.DateLike
) -> DataFrame:
    """Return event totals by day, type, region and outcome: ``kept``, ``held`` past the cutoff, or ``expired``."""
    outcome = F.when(
        _retention_date() < clock.day_literal(clock.as_day(cutoff)), "held"
    ).otherwise("kept")
    expired = summary.groupBy(*GROUP_KEY, F.lit("expired").alias("outcome")).agg(
        *(F.sum(name).alias(name) for name in ("events", *TOTAL_COLUMNS.values()))
    )
    return _aggregate_totals(
        remaining.withColumn("outcome", outcome), *GROUP_KEY, "outcome"
    ).unionByName(expired)


def _retention_date() -> Column:
    """Return the UTC event date, falling back to the ingestion date when the timestamp is null."""
    return clock.utc_date(F.coalesce("timestamp", "created_at"))


def _get_referenced_event_ids(cases: DataFrame) -> DataFrame:
    return cases.select("event_id").distinct()


def _aggregate_totals(events: DataFrame, *group_cols: str) -> DataFrame:
    sums = (F.sum(field).alias(total_col) for field, total_col in TOTAL_COLUMNS.items())
    return (
        events.withColumn("date", _retention_date())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("events"), *sums)
    )
