SELECT
    anomaly_type,
    event.event_id IS NOT NULL AS matched,
    region,
    sum(cases)::BIGINT AS cases,
    count(event.event_id) AS events,
    count(DISTINCT msisdn) AS subscribers,
    coalesce(sum(data_mb), 0) AS data_mb,
    coalesce(sum(amount), 0) AS amount
FROM (SELECT event_id, anomaly_type, count(*) AS cases FROM anomalies GROUP BY ALL) AS filed
LEFT JOIN subscriber_events AS event ON event.event_id = filed.event_id
GROUP BY ALL
