SELECT
    date, event_type, region, total_events,
    round(total_data_tb, 4) AS data_tb,
    round(total_amount, 2) AS amount,
    row_number() OVER (PARTITION BY date ORDER BY total_events DESC, region, event_type, id)::INTEGER AS rank
FROM daily_stats
WHERE region IS DISTINCT FROM 'ALL' AND event_type IS DISTINCT FROM 'most_active'
