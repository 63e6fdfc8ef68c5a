"""Schemas for the topic and the tables, and constants for their predefined values."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event types reported by the network.
CALL = "call"
SMS = "sms"
DATA_SESSION = "data_session"
RECHARGE = "balance_recharge"
ACTIVATION = "service_activation"
EVENT_TYPES = (CALL, SMS, DATA_SESSION, RECHARGE, ACTIVATION)

# Call and SMS directions.
INCOMING = "incoming"
OUTGOING = "outgoing"

# Sentinel values in the daily table: the region of a per-type total row and the event type of the day's busiest row.
ALL_REGIONS = "ALL"
MOST_ACTIVE = "most_active"

# Maximum lengths, in characters, of the string columns in a store's tables.
TEXT_WIDTHS = {
    "event_id": 255,
    "msisdn": 50,
    "event_type": 50,
    "event_subtype": 50,
    "region": 100,
    "anomaly_type": 100,
}


def _build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and ``columns`` in order; a repeated name keeps its position but takes the later type."""
    column_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_ID = _build_schema(id=LongType())
_POSITION = _build_schema(
    topic_partition=LongType(), topic_offset=LongType(), broker_time=TimestampType()
)

EVENT = _build_schema(
    event_id=StringType(),
    msisdn=StringType(),
    event_type=StringType(),
    event_subtype=StringType(),
    duration_seconds=IntegerType(),
    data_mb=DoubleType(),
    amount=DoubleType(),
    region=StringType(),
    cell_tower_id=IntegerType(),
    timestamp=TimestampType(),
)
EVENT_FIELDS = tuple(EVENT.names)
WIRE_EVENT = _build_schema(EVENT, data_mb=FloatType(), amount=FloatType())
STORED_EVENT = _build_schema(EVENT, created_at=TimestampType())
POSITIONED_EVENT = _build_schema(_POSITION, WIRE_EVENT)

MESSAGE = _build_schema(_POSITION, value=BinaryType())
QUARANTINED_MESSAGE = _build_schema(MESSAGE, reason=StringType())

WINDOW_TOTALS = _build_schema(
    window_start=TimestampType(),
    window_end=TimestampType(),
    event_type=StringType(),
    event_count=LongType(),
    total_duration=LongType(),
    total_data_mb=DoubleType(),
    total_amount=DoubleType(),
    region=StringType(),
)
STORED_METRIC = _build_schema(_ID, WINDOW_TOTALS, processed_at=TimestampType())
COMPACTED_METRIC = _build_schema(STORED_METRIC, copies=LongType())

DAILY_STAT = _build_schema(
    date=DateType(),
    event_type=StringType(),
    region=StringType(),
    total_events=LongType(),
    total_duration_hours=DoubleType(),
    total_data_tb=DoubleType(),
    total_amount=DoubleType(),
    avg_duration_seconds=DoubleType(),
    avg_data_per_user_mb=DoubleType(),
)
STORED_DAILY_STAT = _build_schema(_ID, DAILY_STAT, created_at=TimestampType())

FINDING = _build_schema(
    event_id=StringType(),
    event_type=StringType(),
    anomaly_type=StringType(),
    anomaly_description=StringType(),
)
ANOMALY = _build_schema(_ID, FINDING, detected_at=TimestampType())

REJECTED_ROW = _build_schema(
    table_name=StringType(),
    row_key=StringType(),
    date=DateType(),
    reason=StringType(),
    content=StringType(),
)
EXPIRED_TOTALS = _build_schema(
    date=DateType(),
    event_type=StringType(),
    region=StringType(),
    events=LongType(),
    total_duration=LongType(),
    total_data_mb=DoubleType(),
    total_amount=DoubleType(),
)

EVENT_FACT = _build_schema(EVENT, valid_from=DateType())
SUBSCRIBER_VERSION = _build_schema(
    msisdn=StringType(),
    valid_from=DateType(),
    valid_to=DateType(),
    home_region=StringType(),
)
SUBSCRIBER_WEEK = _build_schema(
    week=DateType(), msisdn=StringType(), home_region=StringType()
)

REGION_WEIGHT = _build_schema(region=StringType(), weight=IntegerType())

HOURLY_AUDIENCE = _build_schema(
    hour_start=TimestampType(),
    region=StringType(),
    events=LongType(),
    subscribers=LongType(),
)
AUDIENCE_SKETCH = _build_schema(
    date=DateType(), region=StringType(), events=LongType(), sketch=BinaryType()
)

SPIKE_ALERT = _build_schema(
    region=StringType(),
    hour_start=TimestampType(),
    data_mb=DoubleType(),
    baseline_hours=LongType(),
    baseline_mean=DoubleType(),
    baseline_stddev=DoubleType(),
    detected_at=TimestampType(),
)
BURST_ALERT = _build_schema(
    msisdn=StringType(),
    event_type=StringType(),
    window_start=TimestampType(),
    window_end=TimestampType(),
    events=LongType(),
    total_amount=DoubleType(),
    detected_at=TimestampType(),
)
HOP_ALERT = _build_schema(
    event_id=StringType(),
    msisdn=StringType(),
    timestamp=TimestampType(),
    region=StringType(),
    previous_event_id=StringType(),
    previous_timestamp=TimestampType(),
    previous_region=StringType(),
    detected_at=TimestampType(),
)
FRAUD_SCORE = _build_schema(
    event_id=StringType(),
    msisdn=StringType(),
    timestamp=TimestampType(),
    fraud_score=DoubleType(),
)
RECENT_RUN = _build_schema(
    msisdn=StringType(),
    event_type=StringType(),
    event_subtype=StringType(),
    recent=ArrayType(_build_schema(timestamp=TimestampType(), event_id=StringType())),
)

ACTIVITY_SESSION = _build_schema(
    msisdn=StringType(),
    session_start=TimestampType(),
    last_event_at=TimestampType(),
    events=LongType(),
    data_mb=DoubleType(),
    amount=DoubleType(),
)
SUBSCRIBER_STATE = _build_schema(
    msisdn=StringType(),
    last_event_id=StringType(),
    last_seen=TimestampType(),
    last_event_type=StringType(),
    last_region=StringType(),
    events=LongType(),
    last_recharge_at=TimestampType(),
    recharge_amount=DoubleType(),
)
