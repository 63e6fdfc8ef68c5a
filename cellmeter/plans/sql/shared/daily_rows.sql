-- The daily statistics of the relation `minute_rows`.
regional AS (
    SELECT window_start::DATE AS date, event_type, region, {{daily_figures}}
    FROM minute_rows
    GROUP BY ALL
),
overall AS (
    SELECT window_start::DATE AS date, event_type, 'ALL' AS region, {{daily_figures}}
    FROM minute_rows
    GROUP BY 1, 2
),
most_active AS (
    SELECT * REPLACE ('most_active' AS event_type)
    FROM (
        SELECT * FROM regional
        QUALIFY row_number() OVER (PARTITION BY date ORDER BY total_events DESC, region, event_type) = 1
    )
),
daily_rows AS (
    SELECT * FROM regional UNION ALL SELECT * FROM overall UNION ALL SELECT * FROM most_active
)
