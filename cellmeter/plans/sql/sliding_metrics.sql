SELECT
    window_start,
    window_start + INTERVAL 5 MINUTE AS window_end,
    event_type,
    count(*) AS event_count,
    sum(duration_seconds)::BIGINT AS total_duration,
    sum(data_mb) AS total_data_mb,
    sum(amount) AS total_amount,
    region
FROM (
    SELECT *, date_trunc('minute', timestamp) - to_minutes(unnest(range(5))) AS window_start
    FROM subscriber_events
    WHERE timestamp IS NOT NULL
)
GROUP BY window_start, event_type, region
