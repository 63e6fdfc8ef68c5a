"""The warehouse layer: an SCD Type 2 dimension of subscriber home regions, and the event facts that reference it."""

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null
from cellmeter.functions.measures import sum_or_zero
from cellmeter.schemas import EVENT_FIELDS
from cellmeter.sources import Table, table_in
from cellmeter.sources.layouts import EVENT_FACTS, SUBSCRIBER_VERSIONS, SUBSCRIBER_WEEKS
from cellmeter.workspace import MaterializeFn, broadcast_if_small, scratch

# Foreign key from a fact to its subscriber version.
VERSION_KEY = ["msisdn", "valid_from"]


class DanglingReferenceError(RuntimeError):
    """Raised when a fact references a subscriber version that does not exist."""


@dataclass(frozen=True)
class Warehouse:
    """The event fact table and its subscriber dimension.

    ``facts`` has one row per event, and ``versions`` one row per run of weeks with the same home region.
    ``weeks`` stores the home region per subscriber and active week, so a load only re-aggregates the affected weeks.
    """

    facts: Table
    versions: Table
    weeks: Table

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        location: str,
        options: Mapping[str, str] | None = None,
    ) -> "Warehouse":
        """Return the warehouse at a directory or JDBC URL."""
        layouts = (EVENT_FACTS, SUBSCRIBER_VERSIONS, SUBSCRIBER_WEEKS)
        return cls(*(table_in(spark, location, layout, options) for layout in layouts))

    def load(self, events: DataFrame) -> None:
        """Load new events incrementally, with the same result as a full load of all events so far.

        A late event can shift, split or merge existing versions, in which case their facts are re-keyed. Each step
        derives its rows from the previous steps, so a failed run is safe to retry.
        """
        for table in (self.facts, self.versions, self.weeks):
            table.create()
        with scratch(events.sparkSession, "warehouse") as stage:
            new_events = stage(self.facts.missing(events.select(*EVENT_FIELDS)))
            affected_weeks = [
                week
                for (week,) in new_events.where(all_not_null("timestamp"))
                .select(_event_week())
                .distinct()
                .collect()
            ]
            existing_events = self.facts.read(
                _expand_weeks_to_days(affected_weeks)
            ).select(*EVENT_FIELDS)
            self.weeks.replace_parts(
                _compute_home_regions(existing_events.unionByName(new_events))
            )

            versioned = stage(_with_valid_from(self.weeks.read()))
            self.versions.upsert(
                _build_scd2_versions(
                    versioned.join(
                        new_events.select("msisdn").distinct(), "msisdn", "left_semi"
                    )
                )
            )
            version_keys = versioned.select("msisdn", "week", "valid_from")
            self._tie_anew(version_keys, stage)
            self.facts.append(
                new_events.withColumn("week", _event_week()).join(
                    version_keys, ["msisdn", "week"], "left"
                )
            )
        self.validate()

    def validate(self) -> None:
        """Check referential integrity, raising ``DanglingReferenceError`` if a fact references a missing version."""
        references = (
            self.facts.read()
            .where(all_not_null("valid_from"))
            .select(*VERSION_KEY)
            .distinct()
        )
        if dangling_count := references.join(
            self.versions.read(), VERSION_KEY, "left_anti"
        ).count():
            raise DanglingReferenceError(
                f"facts refer to {dangling_count} versions that are not stored"
            )

    def usage_by_version(self) -> DataFrame:
        """Return each subscriber version with its event count and total ``data_mb`` and ``amount``."""
        usage = (
            self.facts.read()
            .groupBy(*VERSION_KEY)
            .agg(
                F.count("*").alias("events"),
                *(sum_or_zero(name).alias(name) for name in ("data_mb", "amount")),
            )
        )
        return self.versions.read().join(usage, VERSION_KEY)

    def _tie_anew(self, version_keys: DataFrame, stage: MaterializeFn) -> None:
        """Update facts that have a stale version key, reading full rows only for the affected weeks."""
        stored_keys = (
            self.facts.read()
            .select("msisdn", _event_week(), F.col("valid_from").alias("stored"))
            .distinct()
        )
        stale = stored_keys.join(version_keys, ["msisdn", "week"]).where(
            F.col("stored") != F.col("valid_from")
        )
        stale = stage(stale.drop("stored").distinct())
        if weeks := [week for (week,) in stale.select("week").distinct().collect()]:
            facts = self.facts.read(_expand_weeks_to_days(weeks)).select(
                *EVENT_FIELDS, _event_week()
            )
            self.facts.upsert(
                stage(facts.join(broadcast_if_small(stale), ["msisdn", "week"]))
            )


def _event_week() -> Column:
    return clock.week_start(clock.utc_date("timestamp")).alias("week")


def _expand_weeks_to_days(weeks: Iterable[dt.date]) -> list[dt.date]:
    return [
        week + dt.timedelta(days)
        for week in weeks
        for days in range(min(7, (dt.date.max - week).days + 1))
    ]


def _compute_home_regions(events: DataFrame) -> DataFrame:
    """Return the most frequent region per subscriber and week, or null if none. Ties go to the smallest value."""
    counts = (
        events.where(all_not_null("msisdn", "timestamp"))
        .groupBy("msisdn", _event_week(), "region")
        .count()
    )
    rank = F.when(all_not_null("region"), F.struct(-F.col("count"), "region"))
    return counts.groupBy("msisdn", "week").agg(
        F.min_by("region", rank).alias("home_region")
    )


def _with_valid_from(weeks: DataFrame) -> DataFrame:
    """Add ``valid_from``, the week each row's home region took effect. Window partitions have one row per week."""
    window = Window.partitionBy("msisdn").orderBy("week")
    is_new_version = F.lag("week").over(window).isNull() | ~F.lag("home_region").over(
        window
    ).eqNullSafe(F.col("home_region"))
    marked = weeks.withColumn("valid_from", F.when(is_new_version, F.col("week")))
    return marked.withColumn("valid_from", F.max("valid_from").over(window))


def _build_scd2_versions(weeks: DataFrame) -> DataFrame:
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("msisdn").orderBy("valid_from")
    )
    return weeks.where(F.col("week") == F.col("valid_from")).withColumn(
        "valid_to", valid_to
    )
