WITH used AS (
    SELECT *,
        timestamp > lag(timestamp) OVER (PARTITION BY msisdn ORDER BY timestamp) + INTERVAL 30 MINUTE AS after_pause
    FROM subscriber_events
    WHERE msisdn IS NOT NULL AND timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY msisdn ORDER BY timestamp) AS session FROM used
)
SELECT
    msisdn,
    min(timestamp) AS session_start,
    max(timestamp) AS last_event_at,
    count(*) AS events,
    sum(data_mb) AS data_mb,
    sum(amount) AS amount
FROM numbered
GROUP BY msisdn, session
HAVING max(timestamp) + INTERVAL 32 MINUTE <= (SELECT max(timestamp) FROM used)
