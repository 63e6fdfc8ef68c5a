"""Initialise a new store and backfill historical data, quarantining rows that violate its constraints."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null
from cellmeter.functions.timestamps import MICROSECONDS_FORMAT
from cellmeter.schemas import TEXT_WIDTHS
from cellmeter.sources import Layout, Table, table_in
from cellmeter.sources.layouts import (
    ANOMALIES,
    DAILY_STATS,
    EVENTS,
    METRICS,
    REJECTED_ROWS,
)

STORE_TABLES = (EVENTS, METRICS, DAILY_STATS, ANOMALIES)

# Default table names in a new store, where they differ from the layout name.
DEFAULT_TABLE_NAMES = {EVENTS.name: "events"}

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": MICROSECONDS_FORMAT,
}


def initialise_store(
    spark: SparkSession,
    source: str,
    target: str,
    table_names: Mapping[str, str] | None = None,
    source_options: Mapping[str, str] | None = None,
    target_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Copy the source store's tables to the target store and return the report from ``build_load_report``.

    Each store is a directory or a JDBC URL. ``table_names`` maps layout names to target table names. Rejected rows
    are quarantined in the target's ``refused_rows`` table.
    """
    table_names = (
        {layout.name: layout.name for layout in STORE_TABLES}
        | DEFAULT_TABLE_NAMES
        | dict(table_names or {})
    )
    if len(table_names) != len(STORE_TABLES) or len(
        {REJECTED_ROWS.name, *table_names.values()}
    ) <= len(table_names):
        raise ValueError(
            f"each of the store's tables needs a name of its own: {table_names}"
        )
    quarantine = table_in(
        spark, target, REJECTED_ROWS, target_options, REJECTED_ROWS.name
    )
    targets = {}
    for layout in STORE_TABLES:
        name = table_names[layout.name]
        # Match historical rows on the primary key only, so replayed metrics and repeated cases are loaded too.
        targets[name] = table_in(
            spark,
            target,
            replace(layout, key=(layout.primary_key,)),
            target_options,
            name,
        )
        load_history(
            table_in(spark, source, layout, source_options),
            targets[name],
            name,
            quarantine,
        )
    return build_load_report(targets, quarantine)


def load_history(
    source: Table, target: Table, table_name: str, quarantine: Table
) -> None:
    """Copy missing rows to ``target`` unchanged, quarantining those that violate length or unique constraints.

    Missing tables are created. Both writes skip existing rows, so the load is idempotent and resumable.
    """
    layout = source.layout
    checked = _with_quarantine_reason(source.read(), layout)
    rejected = checked.where(all_not_null("reason")).select(
        F.lit(table_name).alias("table_name"),
        F.col(layout.primary_key).cast("string").alias("row_key"),
        _partition_date(layout).alias("date"),
        "reason",
        F.to_json(F.struct(*layout.schema.names), _LOSSLESS_JSON_OPTIONS).alias(
            "content"
        ),
    )
    quarantine.insert_missing(rejected)
    target.insert_missing(checked.where(~all_not_null("reason")))


def build_load_report(targets: dict[str, Table], quarantine: Table) -> DataFrame:
    """Return ``row_count`` by table, day and ``outcome``, which is ``loaded`` or the quarantine reason."""
    outcomes = quarantine.read().select(
        "table_name", "date", F.col("reason").alias("outcome")
    )
    for name, table in targets.items():
        outcomes = outcomes.union(
            table.read().select(
                F.lit(name), _partition_date(table.layout), F.lit("loaded")
            )
        )
    return outcomes.groupBy("table_name", "date", "outcome").agg(
        F.count("*").alias("row_count")
    )


def _with_quarantine_reason(df: DataFrame, layout: Layout) -> DataFrame:
    length_violations = (
        F.length(name) > width
        for name, width in TEXT_WIDTHS.items()
        if name in layout.schema.names
    )
    reason = F.when(F.array_contains(F.array(*length_violations), True), "too_long")
    if layout.unique:
        first_ids = df.groupBy(*layout.unique).agg(
            F.min(layout.primary_key).alias("first_id")
        )
        df = df.join(first_ids, list(layout.unique), "left")
        reason = reason.when(
            F.col("first_id") < F.col(layout.primary_key), "duplicate_key"
        )
    return df.withColumn("reason", reason)


def _partition_date(layout: Layout) -> Column:
    return layout.division.part() if layout.division else clock.utc_date("detected_at")
