WITH {{outcomes}}
SELECT
    topic_partition,
    outcome,
    count(*) AS messages,
    min(topic_offset) AS first_offset,
    max(topic_offset) AS last_offset
FROM outcomes
GROUP BY ALL
