{{decoded}},
-- Each timed message with the newest event time of the half minutes of receipt before its own.
arrivals AS (
    SELECT *,
        date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS minute_end,
        max(timestamp) OVER (
            ORDER BY time_bucket(INTERVAL 30 SECOND, broker_time)
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
        ) AS newest_before
    FROM decoded
    WHERE timestamp IS NOT NULL
)
