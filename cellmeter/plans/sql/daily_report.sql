SELECT
    date, event_type, region, total_events,
    round(total_data_tb, 4) AS data_tb,
    round(total_amount, 2) AS amount,
    row_number() OVER (ORDER BY total_events DESC, region, event_type, id)::INTEGER AS rank
FROM daily_stats
WHERE date = DATE '2025-03-29' AND region <> 'ALL'
