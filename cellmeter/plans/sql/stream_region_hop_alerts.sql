SELECT
    event_id, msisdn, timestamp, region,
    lag(event_id) OVER history AS previous_event_id,
    lag(timestamp) OVER history AS previous_timestamp,
    lag(region) OVER history AS previous_region
FROM subscriber_events
WHERE msisdn IS NOT NULL AND timestamp IS NOT NULL AND region IN (SELECT region FROM region_weights)
WINDOW history AS (PARTITION BY msisdn ORDER BY timestamp, event_id)
QUALIFY previous_region <> region
    AND timestamp <= previous_timestamp + INTERVAL 300 SECOND
    AND date_trunc('minute', timestamp) + INTERVAL 3 MINUTE <= max(timestamp) OVER ()
