WITH expected (event_type, weight) AS (
    VALUES ('call', 20), ('sms', 15), ('data_session', 50), ('balance_recharge', 10), ('service_activation', 5)
)
SELECT *, observed_share - expected_share AS difference
FROM (
    SELECT
        event_type,
        coalesce(seen, 0) AS events,
        coalesce(seen, 0) / sum(seen) OVER () AS observed_share,
        coalesce(weight, 0) / sum(weight) OVER () AS expected_share
    FROM (SELECT event_type, count(*) AS seen FROM subscriber_events GROUP BY ALL)
    FULL JOIN expected USING (event_type)
)
