WITH hours AS (
    SELECT region, date_trunc('hour', window_start) AS hour_start, sum(total_data_mb) AS data_mb
    FROM real_time_metrics
    WHERE total_data_mb IS NOT NULL
    GROUP BY ALL
),
{{spikes}}
SELECT * FROM spikes
