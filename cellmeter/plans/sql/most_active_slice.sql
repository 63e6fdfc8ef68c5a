WITH minute_rows AS (SELECT * FROM real_time_metrics),
{{daily_rows}}
SELECT * FROM regional
QUALIFY row_number() OVER (PARTITION BY date ORDER BY total_events DESC, region, event_type) = 1
