SELECT event_id, first_value(event_id) OVER same_usage AS original_event_id, msisdn, event_type, timestamp, amount
FROM subscriber_events
WHERE msisdn IS NOT NULL AND timestamp IS NOT NULL
WINDOW same_usage AS (
    PARTITION BY msisdn, event_type, event_subtype, duration_seconds, data_mb, amount, region, cell_tower_id,
        timestamp
    ORDER BY created_at, event_id
)
QUALIFY event_id <> original_event_id
