SELECT event_id, CASE status WHEN 'masked' THEN left(msisdn, 7) || '****' ELSE msisdn END AS msisdn, status
FROM (
    SELECT *,
        CASE
            WHEN msisdn IS NULL THEN 'missing'
            WHEN regexp_full_match(msisdn, '[0-9]{11}') THEN 'masked'
            WHEN regexp_full_match(msisdn, '[0-9]{7}\*{4}') THEN 'already_masked'
            ELSE 'unrecognised'
        END AS status
    FROM subscriber_events
)
