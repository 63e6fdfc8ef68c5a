WITH RECURSIVE steps AS (
    SELECT
        cell_tower_id AS tower,
        lag(cell_tower_id) OVER history AS other,
        timestamp <= lag(timestamp) OVER history + INTERVAL 30 MINUTE AS is_close
    FROM subscriber_events
    WHERE msisdn IS NOT NULL AND timestamp IS NOT NULL AND cell_tower_id IS NOT NULL
    WINDOW history AS (PARTITION BY msisdn ORDER BY timestamp, event_id)
),
links AS (
    SELECT tower, other
    FROM (SELECT tower, other FROM steps WHERE is_close UNION ALL SELECT other, tower FROM steps WHERE is_close)
    WHERE tower <> other
    GROUP BY tower, other
    QUALIFY row_number() OVER (PARTITION BY tower ORDER BY count(*) DESC, other) = 1
),
edges AS MATERIALIZED (
    SELECT tower, other FROM links UNION SELECT other, tower FROM links
),
reached (tower, origin) AS (
    SELECT DISTINCT tower, tower FROM steps
    UNION
    SELECT other, origin FROM reached JOIN edges USING (tower) WHERE origin < other
)
SELECT tower AS cell_tower_id, min(origin) AS zone_id, count(*) OVER (PARTITION BY min(origin)) AS zone_size
FROM reached
GROUP BY tower
