WITH {{decoded}}
SELECT topic_partition, topic_offset, {{event_fields}}
FROM decoded
