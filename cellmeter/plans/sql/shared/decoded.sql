texts AS (
    SELECT *, try(decode(value)) AS text FROM topic_messages
),
objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
    FROM texts
),
decoded AS (
    SELECT
        topic_partition, topic_offset, broker_time, value, body,
        body ->> 'event_id' AS event_id,
        body ->> 'msisdn' AS msisdn,
        body ->> 'event_type' AS event_type,
        body ->> 'event_subtype' AS event_subtype,
        CASE WHEN json_type(body, 'duration_seconds') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'duration_seconds' AS INTEGER) END AS duration_seconds,
        CASE WHEN json_type(body, 'data_mb') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'data_mb' AS FLOAT) END AS data_mb,
        CASE WHEN json_type(body, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> 'amount' AS FLOAT) END AS amount,
        body ->> 'region' AS region,
        CASE WHEN json_type(body, 'cell_tower_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> 'cell_tower_id' AS INTEGER) END AS cell_tower_id,
        CASE WHEN regexp_full_match(
                body ->> 'timestamp',
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
            THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) END AS timestamp
    FROM objects
)
