WITH {{arrivals}},
judged AS (SELECT *, minute_end <= newest_before - INTERVAL 2 MINUTE AS late FROM arrivals)
SELECT broker_time::DATE AS date, region, {{late_figures}}
FROM judged
GROUP BY ALL
