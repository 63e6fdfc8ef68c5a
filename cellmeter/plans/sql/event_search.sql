SELECT {{event_fields}}
FROM subscriber_events
WHERE timestamp >= '2025-03-03 00:00:00+00' AND timestamp < '2025-03-17 00:00:00+00'
    AND event_type IN ('call', 'data_session')
    AND region IN ('Velmora', 'Korvath')
