WITH {{arrivals}},
waiting AS (SELECT *, unnest([0, 60, 120, 300, 900, 3600, 86400]) AS wait_seconds FROM arrivals),
judged AS (SELECT *, minute_end <= newest_before - to_seconds(wait_seconds) AS late FROM waiting)
SELECT wait_seconds, {{late_figures}}, late_events / events AS late_share
FROM judged
GROUP BY wait_seconds
