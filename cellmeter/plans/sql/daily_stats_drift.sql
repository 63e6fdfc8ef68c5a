WITH stored AS (
    SELECT date, event_type, region, sum(total_events)::BIGINT AS stored_events
    FROM daily_stats
    WHERE region IS DISTINCT FROM 'ALL' AND event_type IS DISTINCT FROM 'most_active'
        AND date IN (SELECT window_start::DATE FROM real_time_metrics)
    GROUP BY ALL
),
counted AS (
    SELECT window_start::DATE AS date, event_type, region, sum(event_count)::BIGINT AS metric_events
    FROM real_time_metrics
    WHERE window_start::DATE IN (SELECT date FROM daily_stats)
    GROUP BY ALL
)
SELECT
    coalesce(stored.date, counted.date) AS date,
    coalesce(stored.event_type, counted.event_type) AS event_type,
    coalesce(stored.region, counted.region) AS region,
    stored_events,
    metric_events,
    CASE
        WHEN counted.date IS NULL THEN 'only_stored'
        WHEN stored.date IS NULL THEN 'only_metrics'
        WHEN stored_events = metric_events THEN 'equal'
        ELSE 'differs'
    END AS status
FROM stored
FULL JOIN counted
    ON counted.date = stored.date
    AND counted.event_type IS NOT DISTINCT FROM stored.event_type
    AND counted.region IS NOT DISTINCT FROM stored.region
