{{decoded}},
outcomes AS (
    SELECT *,
        CASE
            WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
            WHEN body IS NULL THEN 'not_object'
            WHEN event_id IS NULL THEN 'no_event_id'
            WHEN timestamp IS NULL THEN 'bad_timestamp'
            ELSE 'accepted'
        END AS outcome
    FROM decoded
)
