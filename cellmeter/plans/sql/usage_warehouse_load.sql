WITH regional AS (
    SELECT msisdn, date_trunc('week', timestamp::DATE)::DATE AS week, region,
        count(*) AS events, sum(data_mb) AS data_mb, sum(amount) AS amount
    FROM subscriber_events
    WHERE msisdn IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
), weekly AS (
    SELECT msisdn, week, first(region ORDER BY region IS NULL, events DESC, region) AS home_region,
        sum(events) AS events, sum(data_mb) AS data_mb, sum(amount) AS amount
    FROM regional
    GROUP BY msisdn, week
), marked AS (
    SELECT *, lag(week) OVER history IS NULL OR home_region IS DISTINCT FROM lag(home_region) OVER history AS begins
    FROM weekly
    WINDOW history AS (PARTITION BY msisdn ORDER BY week)
), versioned AS (
    SELECT *, max(week) FILTER (begins) OVER (PARTITION BY msisdn ORDER BY week) AS valid_from FROM marked
)
SELECT msisdn, valid_from, lead(valid_from) OVER (PARTITION BY msisdn ORDER BY valid_from) AS valid_to, home_region,
    sum(events)::BIGINT AS events, coalesce(sum(data_mb), 0) AS data_mb, coalesce(sum(amount), 0) AS amount
FROM versioned
GROUP BY msisdn, valid_from, home_region
