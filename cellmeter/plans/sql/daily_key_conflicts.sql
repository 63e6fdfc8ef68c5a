WITH minute_rows AS (SELECT * FROM real_time_metrics),
{{daily_rows}}
SELECT date, event_type, region, count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS new_rows
FROM (
    SELECT date, event_type, region, true AS is_stored FROM daily_stats
    UNION ALL
    SELECT date, event_type, region, false FROM daily_rows
)
WHERE event_type IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
