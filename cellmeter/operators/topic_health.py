"""Topic health checks for problems the streaming job does not report: missing, late and changed messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from cellmeter.functions import clock
from cellmeter.functions.keys import all_not_null
from cellmeter.functions.measures import sum_or_zero
from cellmeter.operators.decoding import with_json_object
from cellmeter.schemas import EVENT_FIELDS
from cellmeter.workspace import broadcast_if_small, materialize

WORDS_PER_BLOCK = 4096

# Event fields required to compute late-data losses, in addition to the timestamp.
ACCOUNTED_FIELDS = ("region", "data_mb", "amount")

# Fields that must match between a message and the stored event with the same id.
COMPARED_FIELDS = ("msisdn", "event_type", "duration_seconds", "region", "timestamp")

# Maps Spark variant type name prefixes to JSON types; all other types are numbers.
JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}


def compute_throughput(messages: DataFrame) -> DataFrame:
    """Compute hourly message and byte counts per partition, and its ``share`` of the hour's messages."""
    size_bytes = F.octet_length("value")
    return (
        messages.groupBy(
            clock.floor_time("broker_time", clock.HOUR).alias("hour_start"),
            "topic_partition",
        )
        .agg(
            F.count("*").alias("messages"),
            sum_or_zero(size_bytes).alias("bytes"),
            F.max(size_bytes).alias("largest_bytes"),
        )
        .withColumn(
            "share",
            F.col("messages")
            / F.sum("messages").over(Window.partitionBy("hour_start")),
        )
    )


def find_offset_gaps(
    messages: DataFrame, words_per_block: int = WORDS_PER_BLOCK
) -> DataFrame:
    """Find missing offset ranges per partition, with the broker times of the adjacent messages.

    Offsets are packed into 64-bit bitmap words before any shuffle, and only messages in words that contain
    a gap are sorted. All other gaps fall between two words of a block or between two blocks, so no task
    sorts an entire topic partition.
    """
    offset = F.col("topic_offset")
    broker_time = F.col("broker_time")
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(offset, 64).cast("int")
    )
    message_ranges = messages.withColumns(
        {
            "word": F.shiftright(offset, 6),
            "first": _message_struct(offset, broker_time),
            "last": _message_struct(offset, broker_time),
        }
    )
    word_ranges = materialize(
        message_ranges.groupBy("topic_partition", "word").agg(
            *_boundary_aggs(), F.bit_count(F.bit_or(bitmask)).alias("present")
        ),
        "offset-words",
    ).withColumn("block", F.col("word") - F.pmod("word", words_per_block))
    block_ranges = word_ranges.groupBy("topic_partition", "block").agg(
        *_boundary_aggs()
    )
    words_with_gaps = word_ranges.where(
        F.col("present") <= F.col("last.offset") - F.col("first.offset")
    )
    join_keys = ["topic_partition", "word"]
    gap_candidates = message_ranges.join(
        broadcast_if_small(words_with_gaps.select(join_keys)), join_keys, "left_semi"
    )
    return (
        _find_gaps_between_runs(gap_candidates, "word")
        .union(_find_gaps_between_runs(word_ranges, "block"))
        .union(_find_gaps_between_runs(block_ranges))
    )


def _message_struct(offset: Column, broker_time: Column) -> Column:
    return F.struct(offset.alias("offset"), broker_time.alias("time"))


def _boundary_aggs() -> list[Column]:
    """Build aggregates for the ``first`` and ``last`` message in a group of offset ranges."""
    return [
        _message_struct(
            F.min("first.offset"), F.min_by("first.time", "first.offset")
        ).alias("first"),
        _message_struct(
            F.max("last.offset"), F.max_by("last.time", "last.offset")
        ).alias("last"),
    ]


def _find_gaps_between_runs(
    offset_ranges: DataFrame, *partition_cols: str
) -> DataFrame:
    """Find gaps between consecutive offset ranges, per topic partition and ``partition_cols``."""
    offset_window = Window.partitionBy("topic_partition", *partition_cols).orderBy(
        "first.offset"
    )
    prev_offset = F.col("before.offset")
    next_offset = F.col("first.offset")
    return (
        offset_ranges.withColumn("before", F.lag("last").over(offset_window))
        .where(next_offset - prev_offset > 1)
        .select(
            "topic_partition",
            (prev_offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - prev_offset - 1).alias("missing"),
            F.col("before.time").alias("before_time"),
            F.col("first.time").alias("after_time"),
        )
    )


def compute_late_data_losses(
    events: DataFrame, watermark_seconds: int, batch_seconds: int
) -> DataFrame:
    """Compute the late data dropped with a delay of ``watermark_seconds``, per arrival date and region.

    Decoded messages that arrive in the same ``batch_seconds`` interval form a micro-batch. A message is late
    if its minute window closed before its batch started, based on the max event time of all earlier batches.
    """
    return (
        _aggregate_arrivals(events, batch_seconds)
        .groupBy("date", "region")
        .agg(*_loss_aggs(F.lit(watermark_seconds)))
    )


def compute_losses_by_watermark(
    events: DataFrame, watermark_delays: Sequence[int], batch_seconds: int
) -> DataFrame:
    """Compute the total late data dropped for each candidate watermark delay, to help choose one."""
    return (
        _aggregate_arrivals(events, batch_seconds)
        .withColumn("wait_seconds", F.explode(F.lit(sorted(set(watermark_delays)))))
        .groupBy("wait_seconds")
        .agg(*_loss_aggs(F.col("wait_seconds")))
        .withColumn("late_share", F.col("late_events") / F.col("events"))
    )


def _aggregate_arrivals(events: DataFrame, batch_seconds: int) -> DataFrame:
    """Aggregate events per batch, minute and region.

    ``ahead`` is the number of seconds from the end of the minute to the max event time of earlier batches.
    """
    batch_totals = materialize(
        events.groupBy(
            clock.utc_date("broker_time").alias("date"),
            clock.period_index("broker_time", batch_seconds).alias("batch"),
            clock.add_seconds(
                clock.floor_time("timestamp", clock.MINUTE), clock.MINUTE
            ).alias("minute_end"),
            "region",
        ).agg(
            F.count("*").alias("events"),
            F.sum("data_mb").alias("data_mb"),
            F.sum("amount").alias("amount"),
            F.max("timestamp").alias("newest"),
        ),
        "batch-minutes",
    )
    # This unpartitioned window has one row per batch: a few thousand a day, regardless of traffic.
    earlier_batches = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    max_event_times = (
        batch_totals.groupBy("batch")
        .agg(F.max("newest").alias("newest"))
        .select("batch", F.max("newest").over(earlier_batches).alias("newest_before"))
    )
    lateness_seconds = (
        clock.micros_between("minute_end", "newest_before") / clock.MICROS_PER_SECOND
    )
    return batch_totals.join(max_event_times, "batch").withColumn(
        "ahead", lateness_seconds
    )


def _loss_aggs(watermark_seconds: Column) -> list[Column]:
    late_aggs = [
        sum_or_zero(F.when(F.col("ahead") >= watermark_seconds, F.col(name))).alias(
            f"late_{name}"
        )
        for name in ("events", "data_mb", "amount")
    ]
    return [F.sum("events").alias("events"), *late_aggs]


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages per top-level JSON key and value type, with first and last seen times.

    Missing event fields are reported with the kind ``absent``. Messages are first grouped by schema,
    so only the distinct schemas are exploded into fields.
    """
    schema_counts = (
        with_json_object(messages, MapType(StringType(), VariantType()))
        .where(all_not_null("body"))
        .groupBy(
            F.map_keys("body").alias("keys"),
            F.transform(F.map_values("body"), _json_type).alias("kinds"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    # Use the last value of a duplicate JSON key, consistent with decoding.
    position_from_end = F.array_position(F.reverse("keys"), F.col("field")).cast("int")
    json_type = F.when(position_from_end == 0, "absent").otherwise(
        F.element_at("kinds", -position_from_end)
    )
    return (
        schema_counts.withColumn(
            "field", F.explode(F.array_union("keys", F.lit(list(EVENT_FIELDS))))
        )
        .groupBy(
            "field",
            json_type.alias("kind"),
            F.col("field").isin(*EVENT_FIELDS).alias("expected"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _json_type(value: Column) -> Column:
    type_name = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    type_map = F.map_from_arrays(
        F.lit(list(JSON_TYPES)), F.lit(list(JSON_TYPES.values()))
    )
    return F.coalesce(F.try_element_at(type_map, type_name), F.lit("number"))


def reconcile_with_store(
    decoded_events: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Count event ids per day that are only in the topic, only in the store, matching, or mismatched.

    Uses a union and aggregation instead of a join, so heavily duplicated ids do not cause task skew.
    """
    columns = ("event_id", *COMPARED_FIELDS)
    topic_events = decoded_events.where(all_not_null("event_id")).select(
        *columns, F.lit(False).alias("stored")
    )
    versions = (
        topic_events.unionByName(
            stored_events.select(*columns, F.lit(True).alias("stored"))
        )
        .groupBy(*columns)
        .agg(
            F.count_if(~F.col("stored")).alias("messages"),
            F.bool_or("stored").alias("stored"),
        )
    )
    event_summaries = versions.groupBy("event_id").agg(
        F.sum("messages").alias("messages"),
        F.bool_or("stored").alias("stored"),
        F.bool_or(F.col("stored") & (F.col("messages") > 0)).alias("agreed"),
        F.min(F.when(F.col("stored"), F.col("timestamp"))).alias("stored_time"),
        F.min("timestamp").alias("earliest_time"),
    )
    event_time = F.when(F.col("stored"), F.col("stored_time")).otherwise(
        F.col("earliest_time")
    )
    status = (
        F.when(~F.col("stored"), "only_topic")
        .when(F.col("messages") == 0, "only_store")
        .when(F.col("agreed"), "same")
        .otherwise("differs")
    )
    return event_summaries.groupBy(
        clock.utc_date(event_time).alias("date"), status.alias("status")
    ).agg(F.count("*").alias("events"), F.sum("messages").alias("messages"))


def summarize_routing_outcomes(
    accepted: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Return message counts and offset ranges per partition and outcome (``accepted`` or quarantine reason)."""
    position_cols = ("topic_partition", "topic_offset")
    routed = accepted.select(
        *position_cols, F.lit("accepted").alias("outcome")
    ).unionByName(quarantined.select(*position_cols, F.col("reason").alias("outcome")))
    return routed.groupBy("topic_partition", "outcome").agg(
        F.count("*").alias("messages"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
    )
