WITH delays AS (
    SELECT window_start::DATE AS date, processed_at, (epoch_us(processed_at) - epoch_us(window_end)) / 1e6 AS delay
    FROM real_time_metrics
),
ranked AS (
    SELECT *,
        count(*) OVER (PARTITION BY date ORDER BY delay) AS as_fast,
        count(*) OVER (PARTITION BY date) AS of_day
    FROM delays
)
SELECT
    date,
    count(*) AS metric_rows,
    min(delay) FILTER (as_fast * 100 >= of_day * 50) AS median_seconds,
    min(delay) FILTER (as_fast * 100 >= of_day * 95) AS p95_seconds,
    max(delay) AS max_seconds,
    count(*) FILTER (processed_at >= date + INTERVAL 26 HOUR) AS missed_daily_run
FROM ranked
GROUP BY date
