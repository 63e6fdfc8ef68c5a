SELECT
    topic_partition,
    lag(topic_offset) OVER positions + 1 AS first_missing,
    topic_offset - 1 AS last_missing,
    topic_offset - lag(topic_offset) OVER positions - 1 AS missing,
    lag(broker_time) OVER positions AS before_time,
    broker_time AS after_time
FROM topic_messages
WINDOW positions AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing > 0
