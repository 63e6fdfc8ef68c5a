WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM daily_stats
)
SELECT
    date,
    count(id) AS total_records,
    count(DISTINCT event_type) AS event_types,
    count(DISTINCT region) AS regions,
    CASE WHEN count(id) > 0 THEN 'ok' ELSE 'warning' END AS status
FROM calendar
LEFT JOIN daily_stats USING (date)
GROUP BY date
