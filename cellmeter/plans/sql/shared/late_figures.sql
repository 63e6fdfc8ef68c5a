count(*) AS events,
count(*) FILTER (late) AS late_events,
coalesce(sum(data_mb::DOUBLE) FILTER (late), 0) AS late_data_mb,
coalesce(sum(amount::DOUBLE) FILTER (late), 0) AS late_amount
