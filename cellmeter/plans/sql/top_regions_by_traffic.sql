SELECT *, row_number() OVER (ORDER BY data_tb DESC NULLS LAST, region)::INTEGER AS rank
FROM (
    SELECT region, round(sum(total_data_mb) / 1048576, 4) AS data_tb
    FROM real_time_metrics
    WHERE window_start::DATE = (SELECT max(window_start)::DATE FROM real_time_metrics)
    GROUP BY region
)
QUALIFY rank <= 5
