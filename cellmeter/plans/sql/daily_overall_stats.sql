WITH minute_rows AS (SELECT * FROM real_time_metrics),
{{daily_rows}}
SELECT * FROM overall
