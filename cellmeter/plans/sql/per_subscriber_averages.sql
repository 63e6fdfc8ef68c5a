SELECT
    timestamp::DATE AS date,
    grouping(region) = 1 AS all_regions,
    region,
    count(DISTINCT msisdn) AS subscribers,
    sum(data_mb) / count(DISTINCT msisdn) AS avg_data_per_user_mb,
    sum(amount) / count(DISTINCT msisdn) AS avg_amount_per_user
FROM subscriber_events
WHERE timestamp IS NOT NULL AND msisdn IS NOT NULL
GROUP BY date, ROLLUP (region)
