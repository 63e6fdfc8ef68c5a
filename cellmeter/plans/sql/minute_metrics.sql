WITH counted AS (SELECT * FROM subscriber_events),
{{minute_totals}}
SELECT * FROM minute_totals
