WITH {{decoded}},
expecting AS (
    SELECT broker_time, body, [
        'event_id', 'msisdn', 'event_type', 'event_subtype', 'duration_seconds',
        'data_mb', 'amount', 'region', 'cell_tower_id', 'timestamp'
    ] AS event_fields
    FROM decoded
    WHERE body IS NOT NULL
),
fields AS (
    SELECT *, unnest(list_distinct(json_keys(body) || event_fields)) AS field FROM expecting
)
SELECT
    field,
    CASE coalesce(json_type(body, '/' || replace(replace(field, '~', '~0'), '/', '~1')), 'ABSENT')
        WHEN 'ABSENT' THEN 'absent'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array'
        WHEN 'OBJECT' THEN 'object'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS kind,
    list_contains(event_fields, field) AS expected,
    count(*) AS messages,
    min(broker_time) AS first_seen,
    max(broker_time) AS last_seen
FROM fields
GROUP BY ALL
