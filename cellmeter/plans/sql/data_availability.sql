WITH calendar AS (
    SELECT unnest(generate_series(min(window_start)::DATE, max(window_start)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM real_time_metrics
)
SELECT date, count(id) AS metric_rows, count(DISTINCT window_start) AS minutes, count(id) > 0 AS available
FROM calendar
LEFT JOIN real_time_metrics ON window_start::DATE = date
GROUP BY date
