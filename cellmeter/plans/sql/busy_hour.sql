WITH candidates AS (
    SELECT
        (window_start + INTERVAL 6 HOUR)::DATE AS local_date,
        region,
        window_start AS busy_start,
        sum(event_count) OVER (
            PARTITION BY region ORDER BY epoch_us(window_start) RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING
        )::BIGINT AS events
    FROM real_time_metrics
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY local_date, region ORDER BY events DESC, busy_start) = 1
