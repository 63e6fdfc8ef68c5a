WITH used AS (SELECT * FROM subscriber_events WHERE timestamp IS NOT NULL AND data_mb IS NOT NULL),
hours AS (
    SELECT region, date_trunc('hour', timestamp) AS hour_start, sum(data_mb) AS data_mb FROM used GROUP BY ALL
),
{{spikes}}
SELECT * FROM spikes
WHERE hour_start + INTERVAL 62 MINUTE <= (SELECT max(timestamp) FROM used)
