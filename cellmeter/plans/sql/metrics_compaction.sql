SELECT *, count(*) OVER replays AS copies
FROM real_time_metrics
WINDOW replays AS (
    PARTITION BY window_start, window_end, event_type, region, event_count, total_duration, total_data_mb,
        total_amount
)
QUALIFY row_number() OVER (replays ORDER BY processed_at, id) = 1
