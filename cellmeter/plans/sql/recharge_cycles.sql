WITH numbered AS (
    SELECT *,
        event_type IS NOT DISTINCT FROM 'balance_recharge' AS is_recharge,
        count(*) FILTER (event_type = 'balance_recharge')
            OVER (PARTITION BY msisdn ORDER BY timestamp, event_id) AS cycle
    FROM subscriber_events
    WHERE timestamp IS NOT NULL AND msisdn IS NOT NULL
)
SELECT
    min(event_id) FILTER (is_recharge) AS event_id,
    msisdn,
    min(amount) FILTER (is_recharge) AS amount,
    min(timestamp) AS recharged_at,
    lead(min(timestamp)) OVER (PARTITION BY msisdn ORDER BY cycle) AS next_recharge_at,
    count(*) - 1 AS events,
    coalesce(sum(duration_seconds) FILTER (event_type = 'call'), 0)::BIGINT AS call_seconds,
    coalesce(sum(data_mb) FILTER (event_type = 'data_session'), 0) AS data_mb
FROM numbered
WHERE cycle > 0
GROUP BY msisdn, cycle
