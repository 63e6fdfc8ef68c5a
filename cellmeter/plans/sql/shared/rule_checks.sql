rule_checks AS (
    SELECT event_id, event_type, timestamp, unnest([
        {'name': 'msisdn', 'holds': regexp_full_match(msisdn, '[0-9]{7}\*{4}')},
        {'name': 'event_type', 'holds': known_type},
        {'name': 'region', 'holds': region IN (SELECT region FROM region_weights)},
        {'name': 'timestamp', 'holds': timestamp IS NOT NULL},
        {'name': 'event_subtype', 'holds': CASE
            WHEN event_type IN ('call', 'sms') THEN event_subtype IN ('incoming', 'outgoing')
            ELSE event_subtype IS NULL OR NOT known_type END},
        {'name': 'duration_seconds', 'holds': CASE event_type
            WHEN 'call' THEN duration_seconds BETWEEN 10 AND 600
            WHEN 'data_session' THEN duration_seconds BETWEEN 60 AND 7200
            ELSE duration_seconds IS NULL OR NOT known_type END},
        {'name': 'data_mb', 'holds': CASE event_type
            WHEN 'data_session' THEN data_mb BETWEEN 1 AND 500
            ELSE data_mb IS NULL OR NOT known_type END},
        {'name': 'amount', 'holds': CASE event_type
            WHEN 'balance_recharge' THEN amount IN (500, 1000, 2000, 3000, 5000, 10000)
            ELSE amount IS NULL OR NOT known_type END},
        {'name': 'cell_tower_id', 'holds': CASE
            WHEN event_type IN ('call', 'sms', 'data_session') THEN cell_tower_id BETWEEN 1000 AND 9999
            ELSE cell_tower_id IS NULL OR NOT known_type END}
    ], recursive := true)
    FROM (
        SELECT *, coalesce(
            event_type IN ('call', 'sms', 'data_session', 'balance_recharge', 'service_activation'), false
        ) AS known_type
        FROM subscriber_events
    )
)
