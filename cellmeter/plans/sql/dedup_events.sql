WITH {{decoded}}
SELECT {{event_fields}}, count(*) OVER (PARTITION BY event_id) AS copies
FROM decoded
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY timestamp, topic_partition, topic_offset) = 1
