WITH weeks AS (
    SELECT
        date_trunc('week', window_start)::DATE AS week_start,
        event_type,
        region,
        count(DISTINCT window_start::DATE) AS days,
        sum(event_count)::BIGINT AS total_events,
        sum(total_data_mb) / 1048576 AS total_data_tb,
        sum(total_amount) AS total_amount
    FROM real_time_metrics
    GROUP BY ALL
)
SELECT this.*, this.total_events / nullif(earlier.total_events, 0) AS events_ratio
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.week_start = this.week_start - 7
    AND earlier.event_type IS NOT DISTINCT FROM this.event_type
    AND earlier.region IS NOT DISTINCT FROM this.region
