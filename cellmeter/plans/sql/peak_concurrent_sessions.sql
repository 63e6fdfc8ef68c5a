WITH sessions AS (
    SELECT * FROM subscriber_events
    WHERE event_type IN ('call', 'data_session') AND timestamp IS NOT NULL AND duration_seconds > 0
),
starts AS (
    SELECT *, sum(step) OVER (PARTITION BY event_type, region ORDER BY instant)::BIGINT AS in_progress
    FROM (
        SELECT event_type, region, timestamp AS instant, 1 AS step FROM sessions
        UNION ALL
        SELECT event_type, region, timestamp + to_microseconds(duration_seconds::BIGINT * 1000000), -1 FROM sessions
    )
    QUALIFY step = 1
)
SELECT
    instant::DATE AS date,
    event_type,
    region,
    count(*) AS sessions,
    max(in_progress) AS peak,
    first(instant ORDER BY in_progress DESC, instant) AS peak_at
FROM starts
GROUP BY ALL
