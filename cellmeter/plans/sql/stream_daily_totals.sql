SELECT window_start::DATE AS date, event_type, region, {{daily_figures}}
FROM real_time_metrics
GROUP BY ALL
