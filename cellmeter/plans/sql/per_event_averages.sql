SELECT
    timestamp::DATE AS date,
    event_type,
    region,
    count(*) AS events,
    avg(duration_seconds) AS avg_duration_seconds,
    avg(data_mb) AS avg_data_mb,
    avg(amount) AS avg_amount
FROM subscriber_events
WHERE timestamp IS NOT NULL
GROUP BY ALL
