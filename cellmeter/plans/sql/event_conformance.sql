WITH {{rule_checks}}
SELECT
    timestamp::DATE AS date,
    event_type,
    count(DISTINCT event_id) AS events,
    count(DISTINCT event_id) FILTER (holds IS NOT TRUE) AS bad_events,
    count(*) FILTER (holds IS NOT TRUE) AS violations
FROM rule_checks
GROUP BY ALL
