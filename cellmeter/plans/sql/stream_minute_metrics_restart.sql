WITH {{decoded}},
first_run AS (SELECT * FROM decoded WHERE broker_time < '2025-04-01 00:00:00+00'),
counted AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT * FROM decoded
    WHERE broker_time >= '2025-04-01 00:00:00+00'
        AND (
            date_trunc('minute', timestamp) + INTERVAL 1 MINUTE
            <= (SELECT max(timestamp) - INTERVAL 2 MINUTE FROM first_run)
        ) IS NOT TRUE
),
{{minute_totals}}
SELECT * FROM closed_minutes
