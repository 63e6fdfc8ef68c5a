SELECT
    date_trunc('hour', broker_time) AS hour_start,
    topic_partition,
    count(*) AS messages,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes,
    max(octet_length(value))::INTEGER AS largest_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
FROM topic_messages
GROUP BY hour_start, topic_partition
