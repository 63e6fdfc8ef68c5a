WITH minute_rows AS (SELECT * FROM real_time_metrics),
{{daily_rows}}
SELECT * FROM daily_rows
UNION ALL
SELECT * EXCLUDE (id, created_at) FROM daily_stats WHERE date NOT IN (SELECT date FROM daily_rows)
