"""Decode JSON messages into typed events and encode them back. Decoding never fails on malformed input."""

import secrets
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from cellmeter.functions import clock
from cellmeter.functions.timestamps import (
    MICROSECONDS_FORMAT,
    SECONDS_FORMAT,
    parse_timestamp,
)
from cellmeter.schemas import EVENT_FIELDS, TEXT_WIDTHS, WIRE_EVENT

COLUMN_WIDTHS = {
    name: width for name, width in TEXT_WIDTHS.items() if name in EVENT_FIELDS
}

# Randomized so that producers cannot guess it. Results do not depend on its value.
_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_WIRE_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "writeNonAsciiCharacterAsCodePoint": "true",
    "timeZone": "UTC",
}


def with_json_object(messages: DataFrame, body_type: DataType) -> DataFrame:
    """Parse ``value`` as the struct or map ``body_type`` into ``body``, null unless it is exactly one JSON object.

    Spark's parser ignores anything after the object's closing brace. To detect trailing content, the payload is
    wrapped in an array whose second and final element must be a sentinel. Input that closes the array early leaves
    the sentinel outside it, and cannot forge the sentinel or another wrapper array because both use a secret key.
    """
    payload = F.try_validate_utf8(F.col("value").cast("string"))
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), payload, F.lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )
    item_type = (
        StructType([*body_type, StructField(_SENTINEL_KEY, StringType())])
        if isinstance(body_type, StructType)
        else body_type
    )
    envelope_type = StructType(
        [
            StructField(_SENTINEL_KEY, ArrayType(item_type)),
            StructField("flawed", StringType()),
        ]
    )
    # Exploding a single-element array keeps the optimizer from repeating the parse in every downstream filter.
    parsed = messages.withColumn(
        "envelope",
        F.explode(F.array(F.from_json(wrapped, envelope_type, _STRICT_JSON_OPTIONS))),
    )
    # Type mismatches and syntax errors are both flagged as corrupt. Reparse only those records to tell them apart.
    is_well_formed = (
        F.col("envelope.flawed").isNull() | F.json_object_keys(payload).isNotNull()
    )
    items = F.col("envelope")[_SENTINEL_KEY]
    is_object = (
        (F.size(items) == 2)
        & F.get(items, 1)[_SENTINEL_KEY].isNotNull()
        & is_well_formed
    )
    return parsed.select(
        *messages.columns, F.when(is_object, F.get(items, 0)).alias("body")
    )


def decode(
    messages: DataFrame,
    fields: Collection[str] = EVENT_FIELDS,
    schema: StructType = WIRE_EVENT,
) -> DataFrame:
    """Parse the event ``fields`` of each message into columns. Requesting fewer fields is faster.

    A missing or mistyped field becomes null without affecting the others. Unknown keys are ignored.
    The output always includes ``timestamp``, the raw ``timestamp_text``, and ``is_object``, which indicates
    whether the message is a JSON object.
    """
    read_schema = StructType(
        [
            field
            for field in schema
            if field.name in fields and field.name != "timestamp"
        ]
    )
    event = F.struct(
        *(f"body.{name}" for name in read_schema.names),
        parse_timestamp(F.col("body.timestamp")).alias("timestamp"),
        F.col("body.timestamp").alias("timestamp_text"),
        F.col("body").isNotNull().alias("is_object"),
    )
    parsed = with_json_object(messages, read_schema.add("timestamp", StringType()))
    return parsed.select(*messages.columns, F.inline(F.array(event)))


def decode_timestamped_events(
    messages: DataFrame, fields: Collection[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode messages and keep those with a valid timestamp."""
    return decode(messages, fields).where(F.col("timestamp").isNotNull())


def unusable_reason() -> Column:
    """Return the reason a decoded message is not a usable event, or null if it is usable."""
    return (
        F.when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, "empty")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("event_id").isNull(), "no_event_id")
        .when(F.col("timestamp").isNull(), "bad_timestamp")
    )


def unstorable_reason() -> Column:
    """Return the reason the event store would reject a message (unusable, or a field is too long), or null."""
    length_errors = [
        F.when(F.length(name) > width, f"long_{name}")
        for name, width in COLUMN_WIDTHS.items()
    ]
    return F.coalesce(unusable_reason(), *length_errors)


def decode_and_validate(
    messages: DataFrame, reason: Column, fields: Collection[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode messages and add a rejection ``reason``. Only rejected messages retain their raw ``value``."""
    validated = (
        decode(messages, fields)
        .withColumn("reason", reason)
        .drop("timestamp_text", "is_object")
    )
    return validated.withColumn("value", F.when(~is_accepted(), F.col("value")))


def is_accepted() -> Column:
    """Return a predicate matching messages that passed ``decode_and_validate``."""
    return F.col("reason").isNull()


def encode(events: DataFrame) -> DataFrame:
    """Serialize each event into ``value`` as single-line ASCII JSON with all ten keys, including nulls."""

    def as_json(timestamp_format: str) -> Column:
        return F.to_json(
            F.struct(*EVENT_FIELDS),
            {**_WIRE_JSON_OPTIONS, "timestampFormat": timestamp_format},
        )

    is_whole_second = F.unix_micros("timestamp") % clock.MICROS_PER_SECOND == 0
    return events.withColumn(
        "value",
        F.when(is_whole_second, as_json(SECONDS_FORMAT)).otherwise(
            as_json(MICROSECONDS_FORMAT)
        ),
    )
