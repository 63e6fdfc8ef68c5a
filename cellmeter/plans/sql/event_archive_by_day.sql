SELECT
    timestamp::DATE AS date,
    event_type,
    count(*) AS events,
    count(DISTINCT msisdn) AS subscribers,
    min(timestamp) AS first_event,
    max(timestamp) AS last_event
FROM subscriber_events
GROUP BY ALL
