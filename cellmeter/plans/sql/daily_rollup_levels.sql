SELECT
    window_start::DATE AS date,
    ['type_region', 'type', 'region', 'day'][grouping(event_type, region) + 1] AS level,
    event_type, region, {{daily_figures}}
FROM real_time_metrics
GROUP BY date, CUBE (event_type, region)
