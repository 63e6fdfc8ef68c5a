WITH judged AS (
    SELECT 'events' AS table_name, timestamp::DATE AS date,
        length(event_id) > 255 OR greatest(length(msisdn), length(event_type), length(event_subtype)) > 50
            OR length(region) > 100 AS too_long,
        false AS repeated
    FROM subscriber_events
    UNION ALL
    SELECT 'real_time_metrics', window_start::DATE, length(event_type) > 50 OR length(region) > 100, false
    FROM real_time_metrics
    UNION ALL
    SELECT 'daily_stats', date, length(event_type) > 50 OR length(region) > 100,
        event_type IS NOT NULL AND region IS NOT NULL AND id > min(id) OVER (PARTITION BY date, event_type, region)
    FROM daily_stats
    UNION ALL
    SELECT 'anomalies', detected_at::DATE,
        length(event_id) > 255 OR length(event_type) > 50 OR length(anomaly_type) > 100, false
    FROM anomalies
)
SELECT table_name, date,
    CASE WHEN too_long THEN 'too_long' WHEN repeated THEN 'duplicate_key' ELSE 'loaded' END AS outcome,
    count(*) AS row_count
FROM judged
GROUP BY ALL
