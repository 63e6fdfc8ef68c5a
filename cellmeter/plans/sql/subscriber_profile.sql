WITH used AS (
    SELECT *, count(*) OVER (PARTITION BY msisdn, region) AS in_region
    FROM subscriber_events
    WHERE timestamp IS NOT NULL AND msisdn IS NOT NULL
)
SELECT
    msisdn,
    min(timestamp) AS first_seen,
    max(timestamp) AS last_seen,
    count(DISTINCT timestamp::DATE) AS active_days,
    count(*) AS events,
    count(*) FILTER (event_type = 'call' AND event_subtype = 'incoming') AS incoming_calls,
    count(*) FILTER (event_type = 'call' AND event_subtype = 'outgoing') AS outgoing_calls,
    count(*) FILTER (event_type = 'service_activation') AS activations,
    coalesce(sum(data_mb) FILTER (event_type = 'data_session'), 0) AS data_mb,
    coalesce(sum(amount) FILTER (event_type = 'balance_recharge'), 0) AS recharge_amount,
    count(DISTINCT cell_tower_id) AS towers,
    first(region ORDER BY in_region DESC, region) FILTER (region IS NOT NULL) AS home_region
FROM used
GROUP BY msisdn
