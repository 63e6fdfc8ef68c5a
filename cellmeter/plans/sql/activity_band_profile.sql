WITH day AS (
    SELECT local_hour, unnest(CASE
        WHEN local_hour BETWEEN 0 AND 5 THEN {'band': 'night', 'multiplier': 0.3::DOUBLE}
        WHEN local_hour BETWEEN 8 AND 9 THEN {'band': 'morning', 'multiplier': 1.5}
        WHEN local_hour BETWEEN 12 AND 13 THEN {'band': 'lunch', 'multiplier': 1.3}
        WHEN local_hour BETWEEN 18 AND 21 THEN {'band': 'evening', 'multiplier': 2.0}
        ELSE {'band': 'normal', 'multiplier': 1.0}
    END)
    FROM range(24) AS hours (local_hour)
),
bands AS (
    SELECT band, count(DISTINCT local_hour)::INTEGER AS hours, multiplier, count(event_id) AS events
    FROM day
    LEFT JOIN subscriber_events ON (hour(timestamp) + 6) % 24 = local_hour
    GROUP BY ALL
)
SELECT *,
    events / nullif(sum(events) OVER (), 0) AS observed_share,
    hours * multiplier / sum(hours * multiplier) OVER () AS expected_share
FROM bands
