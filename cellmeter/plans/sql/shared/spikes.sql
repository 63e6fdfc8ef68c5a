-- The spikes among the rows of the relation `hours`.
spikes AS (
    SELECT region, hour_start, data_mb,
        count(*) OVER baseline AS baseline_hours,
        avg(data_mb) OVER baseline AS baseline_mean,
        stddev_samp(data_mb) OVER baseline AS baseline_stddev
    FROM hours
    WINDOW baseline AS (PARTITION BY region ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
    QUALIFY baseline_hours >= 6 AND data_mb > baseline_mean + 3 * baseline_stddev
)
