WITH activity AS (
    SELECT msisdn, date_trunc('week', timestamp)::DATE AS week
    FROM subscriber_events
    WHERE timestamp IS NOT NULL AND msisdn IS NOT NULL
),
members AS (
    SELECT msisdn, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM activity
    GROUP BY msisdn
)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS weeks_since,
    cohort_size,
    count(DISTINCT msisdn) AS active,
    count(DISTINCT msisdn) / cohort_size AS retention
FROM activity
JOIN members USING (msisdn)
GROUP BY cohort_week, weeks_since, cohort_size
