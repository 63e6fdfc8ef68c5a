SELECT *, observed_share - expected_share AS difference
FROM (
    SELECT
        region,
        coalesce(seen, 0) AS events,
        coalesce(seen, 0) / sum(seen) OVER () AS observed_share,
        coalesce(weight / nullif(sum(weight) OVER (), 0), 0) AS expected_share
    FROM (SELECT region, count(*) AS seen FROM subscriber_events GROUP BY ALL)
    FULL JOIN region_weights USING (region)
)
