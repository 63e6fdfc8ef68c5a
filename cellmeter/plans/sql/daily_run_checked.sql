WITH minute_rows AS (SELECT * FROM real_time_metrics),
{{daily_rows}},
runs (date) AS (VALUES (DATE '2025-03-12'), (DATE '2025-03-28'), (DATE '2025-03-29')),
found AS (SELECT window_start::DATE AS date, count(*) AS metric_rows FROM minute_rows GROUP BY ALL),
written AS (
    SELECT date, count(*) AS total_records, count(DISTINCT event_type) AS event_types,
        count(DISTINCT region) AS regions
    FROM daily_rows
    GROUP BY date
)
SELECT
    date,
    CASE WHEN metric_rows > 0 THEN 'ok' ELSE 'no_data' END AS status,
    coalesce(metric_rows, 0) AS metric_rows,
    total_records, event_types, regions
FROM runs
LEFT JOIN found USING (date)
LEFT JOIN written USING (date)
