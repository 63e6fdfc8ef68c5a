WITH delays AS (
    SELECT timestamp::DATE AS date, created_at, (epoch_us(created_at) - epoch_us(timestamp)) / 1e6 AS delay
    FROM subscriber_events
    WHERE delay IS NOT NULL
)
SELECT
    date,
    count(*) AS events,
    list(delay ORDER BY delay)[(events * 50 + 99) // 100] AS median_seconds,
    list(delay ORDER BY delay)[(events * 95 + 99) // 100] AS p95_seconds,
    max(delay) AS max_seconds,
    count(*) FILTER (created_at >= date + INTERVAL 26 HOUR) AS missed_daily_run
FROM delays
GROUP BY date
