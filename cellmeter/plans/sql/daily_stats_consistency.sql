WITH kinds AS (
    SELECT *,
        CASE WHEN event_type = 'most_active' THEN 'top' WHEN region = 'ALL' THEN 'overall' ELSE 'regional' END AS kind
    FROM daily_stats
),
types AS (
    SELECT
        date,
        coalesce(sum(total_events) FILTER (kind = 'regional'), 0) AS regional,
        coalesce(sum(total_events) FILTER (kind = 'overall'), 0) AS overall
    FROM kinds
    GROUP BY date, event_type
),
leaders AS (
    SELECT * FROM kinds WHERE kind = 'regional' QUALIFY total_events = max(total_events) OVER (PARTITION BY date)
),
single_tops AS (
    SELECT * FROM kinds WHERE kind = 'top' QUALIFY count(*) OVER (PARTITION BY date) = 1
)
SELECT
    date,
    sum(regional)::BIGINT AS regional_events,
    sum(overall)::BIGINT AS overall_events,
    count(*) FILTER (regional <> overall) AS mismatched_types,
    date IN (
        SELECT top.date
        FROM single_tops AS top
        JOIN leaders AS leader
            ON leader.date = top.date
            AND leader.total_events = top.total_events
            AND leader.region IS NOT DISTINCT FROM top.region
    ) AS most_active_ok
FROM types
GROUP BY date
