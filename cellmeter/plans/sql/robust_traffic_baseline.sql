WITH RECURSIVE loads AS (
    SELECT event_type, region, sum(event_count)::DOUBLE AS events
    FROM real_time_metrics
    GROUP BY event_type, region, window_start
),
passes AS (
    SELECT event_type, region, count(*) AS minutes, list(events) AS remaining, 0 AS rounds FROM loads GROUP BY ALL
    UNION ALL
    SELECT event_type, region, minutes, inside, rounds + 1
    FROM (
        SELECT *, list_filter(remaining, lambda events: abs(events - mean) <= 3 * spread + 0.000001) AS inside
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS spread FROM passes)
    )
    WHERE spread IS NOT NULL AND len(inside) < len(remaining)
)
SELECT
    event_type, region, minutes,
    len(remaining) AS kept,
    list_avg(remaining) AS baseline_mean,
    list_stddev_samp(remaining) AS baseline_stddev,
    rounds
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY event_type, region)
