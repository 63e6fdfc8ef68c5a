SELECT
    event_type,
    count(*) AS windows,
    sum(event_count)::BIGINT AS total_events,
    row_number() OVER (ORDER BY sum(event_count) DESC, event_type)::INTEGER AS rank
FROM real_time_metrics
WHERE window_start >= (SELECT max(window_start) - INTERVAL 1 HOUR FROM real_time_metrics)
GROUP BY event_type
