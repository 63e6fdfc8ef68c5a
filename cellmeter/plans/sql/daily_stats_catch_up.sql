WITH minute_rows AS (SELECT * FROM real_time_metrics),
{{daily_rows}},
actions AS (
    SELECT date, CASE WHEN built IS NULL THEN 'added' WHEN written > built THEN 'refreshed' ELSE 'kept' END AS action
    FROM (SELECT window_start::DATE AS date, max(processed_at) AS written FROM minute_rows GROUP BY ALL)
    LEFT JOIN (SELECT date, max(created_at) AS built FROM daily_stats GROUP BY ALL) USING (date)
),
afterwards AS (
    SELECT date, action, region, total_events FROM actions JOIN daily_stats USING (date) WHERE action = 'kept'
    UNION ALL
    SELECT date, action, region, total_events FROM actions JOIN daily_rows USING (date) WHERE action <> 'kept'
)
SELECT date, action, count(*) AS stored_rows, sum(total_events) FILTER (region = 'ALL')::BIGINT AS total_events
FROM afterwards
GROUP BY date, action
