SELECT * FROM real_time_metrics WHERE window_start::DATE = DATE '2025-03-29'
