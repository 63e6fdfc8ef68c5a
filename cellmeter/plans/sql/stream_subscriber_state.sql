SELECT
    msisdn,
    event_id AS last_event_id,
    timestamp AS last_seen,
    event_type AS last_event_type,
    region AS last_region,
    count(*) OVER subscriber AS events,
    max(timestamp) FILTER (event_type = 'balance_recharge') OVER subscriber AS last_recharge_at,
    coalesce(sum(amount) FILTER (event_type = 'balance_recharge') OVER subscriber, 0) AS recharge_amount
FROM subscriber_events
WHERE msisdn IS NOT NULL AND timestamp IS NOT NULL
WINDOW subscriber AS (PARTITION BY msisdn)
QUALIFY row_number() OVER (subscriber ORDER BY timestamp DESC, event_id DESC) = 1
