sum(event_count)::BIGINT AS total_events,
sum(total_duration) / 3600 AS total_duration_hours,
sum(total_data_mb) / 1048576 AS total_data_tb,
sum(total_amount) AS total_amount,
avg(total_duration) AS avg_duration_seconds,
avg(total_data_mb) AS avg_data_per_user_mb
