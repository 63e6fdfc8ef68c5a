WITH {{outcomes}}
SELECT topic_partition, topic_offset, broker_time, outcome AS reason, octet_length(value) AS n_bytes
FROM outcomes
WHERE outcome <> 'accepted'
