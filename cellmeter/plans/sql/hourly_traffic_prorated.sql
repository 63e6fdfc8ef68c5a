WITH sessions AS (
    SELECT *, date_trunc('hour', timestamp) + to_hours(unnest(range(3))) AS hour_start
    FROM subscriber_events
    WHERE event_type = 'data_session' AND timestamp IS NOT NULL AND data_mb IS NOT NULL
        AND duration_seconds BETWEEN 1 AND 7200
),
parts AS (
    SELECT *, (
        least(epoch_us(timestamp) + duration_seconds::BIGINT * 1000000, epoch_us(hour_start + INTERVAL 1 HOUR))
        - epoch_us(greatest(timestamp, hour_start))
    ) / 1e6 AS overlap
    FROM sessions
)
SELECT
    region,
    hour_start,
    count(*) AS sessions,
    sum(overlap) AS session_seconds,
    sum(data_mb * overlap / duration_seconds) AS data_mb
FROM parts
WHERE overlap > 0
GROUP BY ALL
