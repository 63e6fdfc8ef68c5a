SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS minutes
FROM (
    SELECT
        region,
        lag(window_start) OVER (PARTITION BY region ORDER BY window_start) + INTERVAL 1 MINUTE AS gap_start,
        window_start AS gap_end
    FROM real_time_metrics
    WHERE region IN (SELECT region FROM region_weights)
)
WHERE minutes >= 15
