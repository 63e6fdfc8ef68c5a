WITH {{decoded}}
SELECT {{event_fields}}, false AS inserted
FROM subscriber_events
UNION ALL
SELECT {{event_fields}}, true AS inserted
FROM decoded
WHERE timestamp IS NOT NULL
    AND length(event_id) <= 255
    AND coalesce(greatest(length(msisdn), length(event_type), length(event_subtype)), 0) <= 50
    AND coalesce(length(region), 0) <= 100
    AND event_id NOT IN (SELECT event_id FROM subscriber_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY timestamp, topic_partition, topic_offset) = 1
