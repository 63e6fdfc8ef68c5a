SELECT
    timestamp::DATE AS date,
    msisdn,
    count(*) AS events,
    count(*) FILTER (event_type = 'call') AS calls,
    count(*) FILTER (event_type = 'sms') AS sms,
    coalesce(sum(duration_seconds) FILTER (event_type = 'call'), 0)::BIGINT AS call_seconds,
    coalesce(sum(data_mb) FILTER (event_type = 'data_session'), 0) AS data_mb,
    coalesce(sum(amount) FILTER (event_type = 'balance_recharge'), 0) AS recharge_amount
FROM subscriber_events
WHERE timestamp IS NOT NULL AND msisdn IS NOT NULL
GROUP BY ALL
