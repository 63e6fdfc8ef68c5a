-- Totals of the relation `counted`.
minute_totals AS (
    SELECT
        date_trunc('minute', timestamp) AS window_start,
        date_trunc('minute', timestamp) + INTERVAL 1 MINUTE AS window_end,
        event_type,
        count(*) AS event_count,
        sum(duration_seconds)::BIGINT AS total_duration,
        sum(data_mb::DOUBLE) AS total_data_mb,
        sum(amount::DOUBLE) AS total_amount,
        region
    FROM counted
    WHERE timestamp IS NOT NULL
    GROUP BY ALL
),
closed_minutes AS (
    SELECT * FROM minute_totals WHERE window_end <= (SELECT max(timestamp) - INTERVAL 2 MINUTE FROM counted)
)
