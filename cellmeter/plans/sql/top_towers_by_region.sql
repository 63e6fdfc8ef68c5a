SELECT
    region,
    cell_tower_id,
    row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, cell_tower_id)::INTEGER AS rank,
    count(*) AS events,
    count(DISTINCT msisdn) AS subscribers,
    sum(data_mb) AS data_mb,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM subscriber_events
WHERE cell_tower_id IS NOT NULL
GROUP BY region, cell_tower_id
QUALIFY rank <= 10
