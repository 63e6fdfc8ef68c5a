SELECT *, total_events / nullif(sum(total_events) OVER (PARTITION BY date), 0) AS share
FROM (
    SELECT window_start::DATE AS date, region, sum(event_count)::BIGINT AS total_events
    FROM real_time_metrics
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY date ORDER BY total_events DESC, region) = 1
