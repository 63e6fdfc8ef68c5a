SELECT date, event_type, region,
    CASE
        WHEN date IS NULL OR date >= DATE '2025-03-01' THEN 'kept'
        WHEN is_named THEN 'held'
        ELSE 'expired'
    END AS outcome,
    count(*) AS events, sum(duration_seconds)::BIGINT AS total_duration, sum(data_mb) AS total_data_mb,
    sum(amount) AS total_amount
FROM (
    SELECT *, coalesce(timestamp, created_at)::DATE AS date, event_id IN (SELECT event_id FROM anomalies) AS is_named
    FROM subscriber_events
)
GROUP BY ALL
