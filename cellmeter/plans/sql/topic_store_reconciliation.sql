WITH {{decoded}},
ids AS (
    SELECT
        CASE
            WHEN count(stored.event_id) = 0 THEN 'only_topic'
            WHEN count(sent.event_id) = 0 THEN 'only_store'
            WHEN bool_or(
                sent.msisdn IS NOT DISTINCT FROM stored.msisdn
                AND sent.event_type IS NOT DISTINCT FROM stored.event_type
                AND sent.duration_seconds IS NOT DISTINCT FROM stored.duration_seconds
                AND sent.region IS NOT DISTINCT FROM stored.region
                AND sent.timestamp IS NOT DISTINCT FROM stored.timestamp
            ) THEN 'same'
            ELSE 'differs'
        END AS status,
        CASE WHEN count(stored.event_id) > 0 THEN min(stored.timestamp) ELSE min(sent.timestamp) END AS time,
        count(sent.event_id) AS messages
    FROM (SELECT * FROM decoded WHERE event_id IS NOT NULL) AS sent
    FULL JOIN subscriber_events AS stored ON sent.event_id = stored.event_id
    GROUP BY coalesce(sent.event_id, stored.event_id)
)
SELECT time::DATE AS date, status, count(*) AS events, sum(messages)::BIGINT AS messages
FROM ids
GROUP BY ALL
