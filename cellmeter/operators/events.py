"""Looking up, masking and deduplicating single events."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import (
    earliest_sort_key,
    all_not_null,
    hash_bucket,
    null_safe_join_condition,
)
from cellmeter.functions.masking import mask_status, masked
from cellmeter.schemas import EVENT_FIELDS
from cellmeter.workspace import materialize

USAGE_FIELDS = tuple(name for name in EVENT_FIELDS if name != "event_id")

# The number of tasks over which the copies of one record can spread.
DUPLICATE_SALT_BUCKETS = 1024

# Fewer copies of a record than this are no burden to one task.
HOT_KEY_THRESHOLD = 10_000


def search_events(
    events: DataFrame,
    start: clock.TimestampLike,
    end: clock.TimestampLike,
    event_types: Iterable[str],
    regions: Iterable[str],
) -> DataFrame:
    """The events in ``[start, end)`` of the given types and regions; all three filters reach the scan."""
    wanted = F.col("event_type").isin(list(event_types)) & F.col("region").isin(
        list(regions)
    )
    return events.where(clock.in_range("timestamp", start, end) & wanted).select(
        *EVENT_FIELDS
    )


def mask_msisdns(events: DataFrame) -> DataFrame:
    """Mask the subscriber numbers that arrived in full, and say in ``status`` what form each had."""
    msisdn = F.col("msisdn")
    return events.withColumns({"msisdn": masked(msisdn), "status": mask_status(msisdn)})


def deduplicate_by_id(decoded: DataFrame) -> DataFrame:
    """One event per id, whole from the message with the earliest timestamp, and the number of ``copies``.

    Ties go to the earliest position in the topic. This is an aggregation and not a ranking window, so the
    copies of a much repeated id collapse before the shuffle.
    """
    first = F.min_by(
        F.struct(*USAGE_FIELDS),
        earliest_sort_key("timestamp", "topic_partition", "topic_offset"),
    )
    return (
        decoded.where(all_not_null("event_id"))
        .groupBy("event_id")
        .agg(first.alias("first"), F.count("*").alias("copies"))
        .select("event_id", "first.*", "copies")
    )


def repeated_usage(events: DataFrame) -> DataFrame:
    """Stored events that repeat an earlier-loaded one in everything but the id, each with that original.

    The original of a set comes from an aggregation. It is then sent to each lane in which the set has a
    member, so that one record stored a billion times is still joined by many tasks.
    """
    suspects = _find_duplicate_candidates(
        events.where(all_not_null("msisdn", "timestamp"))
    )
    in_lanes = suspects.withColumn(
        "lane", hash_bucket(DUPLICATE_SALT_BUCKETS, "event_id")
    )
    originals = (
        in_lanes.groupBy(*USAGE_FIELDS)
        .agg(
            F.min(earliest_sort_key("created_at", "event_id"))["event_id"].alias(
                "original_event_id"
            ),
            F.collect_set("lane").alias("lanes"),
        )
        .select(*USAGE_FIELDS, "original_event_id", F.explode("lanes").alias("lane"))
    )
    reported = [
        f"copy.{name}" for name in ("msisdn", "event_type", "timestamp", "amount")
    ]
    return (
        in_lanes.alias("copy")
        .join(
            originals.alias("original"),
            null_safe_join_condition("copy", "original", (*USAGE_FIELDS, "lane")),
        )
        .where(F.col("event_id") != F.col("original_event_id"))
        .select("event_id", "original_event_id", *reported)
    )


def _find_duplicate_candidates(events: DataFrame) -> DataFrame:
    """The events whose usage hashes like that of another. Finding the hashes shuffles eight bytes of each.

    The events of the hottest hashes are picked by a filter, so that the join for all others has no hot key.
    """
    marked = events.withColumn("fingerprint", F.xxhash64(*USAGE_FIELDS))
    shared = materialize(
        marked.groupBy("fingerprint").count().where(F.col("count") > 1),
        "shared-fingerprints",
    )
    hottest = (
        shared.where(F.col("count") >= HOT_KEY_THRESHOLD)
        .orderBy(F.desc("count"))
        .take(DUPLICATE_SALT_BUCKETS)
    )
    is_hot = F.col("fingerprint").isin([row["fingerprint"] for row in hottest])
    suspects = marked.where(is_hot).unionByName(
        marked.where(~is_hot).join(shared, "fingerprint", "left_semi")
    )
    return materialize(suspects.drop("fingerprint"), "suspected-repeats")


def build_manifest(events: DataFrame) -> DataFrame:
    """Counts and time ranges per day and type, by which two copies of the events can be compared."""
    return events.groupBy(clock.utc_date("timestamp").alias("date"), "event_type").agg(
        F.count("*").alias("events"),
        F.count_distinct("msisdn").alias("subscribers"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )
