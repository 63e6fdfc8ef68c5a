WITH used AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) - to_minutes(unnest([0, 5])) AS window_start
    FROM subscriber_events
    WHERE msisdn IS NOT NULL AND event_type IS NOT NULL AND timestamp IS NOT NULL
)
SELECT
    msisdn,
    event_type,
    window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    count(*) AS events,
    sum(amount) AS total_amount
FROM used
WHERE window_start + INTERVAL 12 MINUTE <= (SELECT max(timestamp) FROM used)
GROUP BY msisdn, event_type, window_start
HAVING count(*) >= 5
