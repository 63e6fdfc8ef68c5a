WITH {{decoded}},
counted AS (SELECT * FROM decoded),
{{minute_totals}}
SELECT *, NULL::BIGINT AS kept_id FROM minute_totals
UNION ALL
SELECT stored.* EXCLUDE (id, processed_at), id AS kept_id
FROM real_time_metrics AS stored
ANTI JOIN minute_totals AS computed
    ON computed.window_start = stored.window_start
    AND computed.event_type IS NOT DISTINCT FROM stored.event_type
    AND computed.region IS NOT DISTINCT FROM stored.region
